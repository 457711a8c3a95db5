"""Cleaned layer: one typed, standardised row per in-scope raw row.

The build is narrow -- a union, one filter and one projection -- so Spark
runs it as a single scan stage with no shuffle; scope filtering happens on
the raw text column so it reaches the Parquet reader as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, SILVER_COLUMNS, SOURCE_COLUMNS, Scope
from paymart.functions.ages import age_band
from paymart.functions.labels import known_label, normalize_category, trim_spaces, upper_label
from paymart.functions.money import amount_text, parse_count, parse_locale_amount, plain_decimal
from paymart.functions.periods import within
from paymart.operators.setops import stack_roles, union_extracts
from paymart.sources.extracts import require_columns

Rules = Sequence[tuple[str, str]]

#: The cleaned table's columns and types.
SILVER_SCHEMA = ", ".join(f"{c} {dict(amount='decimal(18,2)', txn_count='long').get(c, 'string')}" for c in SILVER_COLUMNS)


def scoped_rows(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Raw rows whose month text lies in scope, compared as text without trimming."""
    return raw.where(within("AnoMes", scope.first, scope.last))


def clean_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Project raw extract rows onto the 14 cleaned columns (no filtering).

    Texts are trimmed in a projection of their own, because the rules read each of them several times.
    """
    labels = {
        "payer_region": "PAG_REGIAO",
        "receiver_region": "REC_REGIAO",
        "channel": "FORMAINICIACAO",
        "nature": "NATUREZA",
        "purpose": "FINALIDADE",
    }
    trimmed = raw.select(
        F.col("AnoMes").cast("string").alias("period"),
        F.col("PAG_PFPJ").cast("string").alias("payer_type"),
        F.col("REC_PFPJ").cast("string").alias("receiver_type"),
        trim_spaces("PAG_IDADE").alias("payer_age_raw"),
        trim_spaces("REC_IDADE").alias("receiver_age_raw"),
        *[upper_label(source).alias(name) for name, source in labels.items()],
        amount_text("VALOR").alias("amount"),
        "QUANTIDADE",
    )
    cleaned = {name: known_label(name) for name in labels}
    cleaned |= {f"{side}_age_group": age_band(f"{side}_age_raw", rules) for side in ("payer", "receiver")}
    cleaned |= {"amount": plain_decimal("amount"), "txn_count": parse_count("QUANTIDADE")}
    return trimmed.select(*[cleaned[name].alias(name) if name in cleaned else F.col(name) for name in SILVER_COLUMNS])


def silver_table(extracts: Sequence[DataFrame], rules: Rules, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The whole cleaned-layer build over any number of extracts.

    Extracts are appended by name with repeated rows kept; only in-scope
    months stay; unparsable money or count texts become nulls and their rows
    stay, so quality checks can count them.  Rows are not deduplicated.
    """
    raw = union_extracts(*[require_columns(e).select(*SOURCE_COLUMNS) for e in extracts])
    return clean_rows(scoped_rows(raw, scope), rules)


def tagged_union(extracts: Mapping[str, DataFrame], columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """All extracts appended by name, each row tagged with its extract name."""
    parts = [
        require_columns(df).select(F.lit(name).alias("extract"), *[F.col(c) for c in columns])
        for name, df in extracts.items()
    ]
    return union_extracts(*parts)


def age_band_mapping(raw: DataFrame, coded: Rules, documented: Rules) -> DataFrame:
    """Every distinct trimmed raw age label with its band under both rule sets.

    Labels come from both roles; distinct values are found with one
    partially aggregated shuffle before banding, so each label is banded once.
    """
    labels = stack_roles(raw, {"payer": {"age_raw": "PAG_IDADE"}, "receiver": {"age_raw": "REC_IDADE"}})
    distinct = labels.select(trim_spaces("age_raw").alias("age_raw")).distinct()
    return distinct.select(
        "age_raw",
        age_band("age_raw", coded).alias("band_as_coded"),
        age_band("age_raw", documented).alias("band_as_documented"),
    )


# Raw columns feeding each standardised category field.
LABEL_FIELDS: dict[str, tuple[str, ...]] = {
    "region": ("PAG_REGIAO", "REC_REGIAO"),
    "channel": ("FORMAINICIACAO",),
    "nature": ("NATUREZA",),
    "purpose": ("FINALIDADE",),
}


def label_normalization(raw: DataFrame) -> DataFrame:
    """How every distinct raw category label maps to its standardised value.

    One row per (field, raw label) with the number of occurrences; a row
    holding a value in both region columns counts twice.
    """
    pairs = [F.struct(F.lit(field).alias("field"), F.col(c).alias("raw")) for field, cols in LABEL_FIELDS.items() for c in cols]
    stacked = raw.select(F.inline(F.array(*pairs)))
    counted = stacked.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("field", "raw", normalize_category("raw").alias("normalized"), "rows")


def amount_parsing(raw: DataFrame) -> DataFrame:
    """The decimal each distinct money text parses to, with its row count."""
    counted = raw.groupBy(F.col("VALOR").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", parse_locale_amount("raw").alias("amount"), "rows")


def count_parsing(raw: DataFrame) -> DataFrame:
    """The integer each distinct count text parses to, with its row count."""
    counted = raw.groupBy(F.col("QUANTIDADE").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", parse_count("raw").alias("txn_count"), "rows")


def unparsed_rows(tagged: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope raw rows whose money or count text does not parse, with the reason."""
    bad_amount = parse_locale_amount("VALOR").isNull()
    bad_count = parse_count("QUANTIDADE").isNull()
    reason = (
        F.when(bad_amount & bad_count, F.lit("both"))
        .when(bad_amount, F.lit("amount"))
        .when(bad_count, F.lit("count"))
    )
    flagged = scoped_rows(tagged, scope).withColumn("reason", reason)
    return flagged.where(F.col("reason").isNotNull()).select("extract", *SOURCE_COLUMNS, "reason")


def category_review(silver: DataFrame) -> DataFrame:
    """Distinct cleaned values of region (per role), nature and purpose with row counts."""
    fields = ("payer_region", "receiver_region", "nature", "purpose")
    stacked = silver.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    )
    return stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
