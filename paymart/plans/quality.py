"""Data-quality checks of every layer, each returning a small lazy DataFrame.

Checks read stored tables and never mutate them.  Counting checks use
``count_if``, which is 0 (never null) on empty input, and fold many
predicates into one pass; the key checks deduplicate before joining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.config import AGE_BANDS, AGE_NOT_INFORMED, DEFAULT_SCOPE, NOT_INFORMED, SHARE_TOLERANCE, Scope
from paymart.functions.periods import is_six_digits, is_valid_month, month_before, period_month, period_year, within
from paymart.plans.star import DIMENSIONS, FACT_KEYS

# The twelve columns of the cleaned table that must not be null.
CRITICAL_COLUMNS = (
    "period",
    "payer_type",
    "receiver_type",
    "payer_region",
    "receiver_region",
    "payer_age_group",
    "receiver_age_group",
    "channel",
    "nature",
    "purpose",
    "amount",
    "txn_count",
)

# Allowed types of the cleaned table's contract columns, in Spark SQL form.
TYPE_CONTRACT = {
    "period": ("string", ("string",)),
    "amount": ("decimal(18,2)", ("decimal(18,2)",)),
    "txn_count": ("int or bigint", ("int", "bigint")),
}


class ScopeGuardError(RuntimeError):
    """Raised when the cleaned table fails the scope guard."""


def _unpivot_counts(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).alias(value_col)) for n in names]))
    )


def measured(silver: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row of figures about the cleaned table.

    Rows are counted per month first, so that each month's text is judged once.
    """
    p = F.col("period")
    counts = {"rows": F.count(F.lit(1)), "negative_amount": F.count_if(F.col("amount") < 0), "negative_txn_count": F.count_if(F.col("txn_count") < 0)}
    counts |= {f"null_{c}": F.count_if(F.col(c).isNull()) for c in CRITICAL_COLUMNS}
    months = silver.groupBy("period").agg(
        *[count.alias(name) for name, count in counts.items()], F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")
    )
    faults = {
        "out_of_scope": F.coalesce(~within(p, scope.first, scope.last), F.lit(True)) & p.isNotNull(),
        "bad_format": ~is_six_digits(p),
        "bad_month": ~is_valid_month(p),
    }

    def total(name: str, rows: Column | str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(name)

    return months.agg(
        total("rows", "rows"),
        F.min(p).alias("first_period"),
        F.max(p).alias("last_period"),
        *[total(name, F.when(fault, F.col("rows"))) for name, fault in faults.items()],
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        *[total(name, name) for name in counts if name != "rows"],
    )


def scope_guard(profile: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row: rows, first and last period, and whether the star may be built.

    Like the other checks of the cleaned table it reads its ``profile``, the row of :func:`measured`.
    """
    prof = profile.select("rows", "first_period", "last_period")
    passed = F.coalesce(
        (F.col("rows") > 0)
        & (F.col("first_period") >= F.lit(scope.first))
        & (F.col("last_period") <= F.lit(scope.last)),
        F.lit(False),
    )
    return prof.withColumn("passed", passed)


def check_guard(profile: Mapping, scope: Scope = DEFAULT_SCOPE) -> dict:
    """Guard verdict from an already measured profile (rows, first and last period)."""
    rows, first, last = profile.get("rows") or 0, profile.get("first_period"), profile.get("last_period")
    passed = bool(rows > 0 and first is not None and last is not None and first >= scope.first and last <= scope.last)
    row = {"rows": rows, "first_period": first, "last_period": last, "passed": passed}
    if not row["passed"]:
        if row["rows"] == 0:
            raise ScopeGuardError("scope guard failed: the cleaned table is empty")
        raise ScopeGuardError(
            f"scope guard failed: periods {row['first_period']}..{row['last_period']} "
            f"are not within {scope.first}..{scope.last}"
        )
    return row


def dq_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of many tables, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dq_period_validity(profile: DataFrame) -> DataFrame:
    """Period range, rows out of scope, rows not six digits, rows not a real month."""
    return profile.select(F.col("first_period").alias("min_period"), F.col("last_period").alias("max_period"), "out_of_scope", "bad_format", "bad_month")


def dq_period_coverage(dim_period: DataFrame) -> DataFrame:
    """First and last month of the month dimension and its number of distinct months."""
    return dim_period.agg(
        F.min("period").alias("min_period"),
        F.max("period").alias("max_period"),
        F.count_distinct("period").alias("distinct_months"),
    )


def dq_type_contract(spark: SparkSession, schema: T.StructType, contract=TYPE_CONTRACT) -> DataFrame:
    """Compare the stored types of the contract columns with the allowed ones (no scan)."""
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for col, (expected, allowed) in contract.items():
        got = actual.get(col)
        rows.append((col, expected, got, got in allowed))
    out_schema = "column_name string, expected string, actual string, passed boolean"
    return spark.createDataFrame(rows, out_schema)


def dq_null_counts(profile: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Null rows per critical column."""
    return _unpivot_counts(profile.select(*[F.col(f"null_{c}").alias(c) for c in cols]), cols, "column_name", "null_rows")


def dq_negative_counts(profile: DataFrame) -> DataFrame:
    """Rows with a negative amount and with a negative count; zero is allowed."""
    return profile.select("negative_amount", "negative_txn_count")


def quality_drift(silver: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Each month's share of missing or invalid values per column, with an alert where it rose sharply.

    A value is faulty when it is null, blank, a sentinel for missing data or
    negative.  One grouping counts all columns; months are compared only then.
    """
    fields = CRITICAL_COLUMNS[1:]

    def faulty(field: str) -> Column:
        c = F.col(field)
        return c.isNull() | (c < 0 if field in ("amount", "txn_count") else F.trim(c).isin("") | c.isin(NOT_INFORMED, AGE_NOT_INFORMED))

    months = silver.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(faulty(f)).alias(f) for f in fields])
    rows = months.select("period", "rows", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("faulty_rows")) for f in fields])))
    rows = rows.withColumn("faulty_share", F.col("faulty_rows") / F.col("rows"))
    previous = rows.select(F.col("period").alias("_before"), "field", F.col("faulty_share").alias("previous_share"))
    joined = rows.withColumn("_before", month_before(period_year("period"), period_month("period"))).join(previous, ["_before", "field"], "left")
    risen = F.coalesce(F.col("faulty_share") - F.col("previous_share") > threshold, F.lit(False))
    return joined.select("period", "field", "rows", "faulty_rows", "faulty_share", "previous_share", risen.alias("alert")).orderBy("period", "field")


def dq_domain_nulls(dim_party: DataFrame) -> DataFrame:
    return dim_party.agg(F.count_if(F.col("age_group").isNull()).alias("null_age_groups"))


def dq_domain_violations(dim_party: DataFrame, allowed: Sequence[str] = AGE_BANDS) -> DataFrame:
    """Distinct non-null age groups outside the allowed bands (exact code points)."""
    return (
        dim_party.select("age_group")
        .where(F.col("age_group").isNotNull() & ~F.col("age_group").isin(list(allowed)))
        .distinct()
    )


def dq_domain_distribution(dim_party: DataFrame) -> DataFrame:
    return dim_party.groupBy("age_group").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("age_group").asc_nulls_first())


def dq_fact_measures(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("txn_count").isNull()).alias("null_txn_count"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("txn_count") < 0).alias("negative_txn_count"),
    )


def dq_null_keys(fact: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    one = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    return _unpivot_counts(one, keys, "key_column", "null_rows")


def dq_orphan_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct fact key values without a dimension row, per foreign key.

    All eight keys are stacked in one scan of the fact and deduplicated with
    a partial aggregate; one join against the union of dimension ids then
    finds every orphan at once.  A null key counts as one orphan value.
    """
    fk_dim = [(fk, dim) for dim, (_, fks) in DIMENSIONS.items() for fk in fks]
    stacked = fact.select(
        F.inline(
            F.array(*[F.struct(F.lit(fk).alias("key_column"), F.lit(dim).alias("dim"), F.col(fk).alias("value")) for fk, dim in fk_dim])
        )
    ).distinct()
    ids = reduce(
        DataFrame.unionByName,
        [dims[d].select(F.lit(d).alias("dim"), F.col(key).alias("value")) for d, (key, _) in DIMENSIONS.items()],
    ).distinct().withColumn("_found", F.lit(True))
    joined = stacked.join(ids, on=["dim", "value"], how="left")
    counts = joined.groupBy("key_column").agg(F.count_if(F.col("_found").isNull()).alias("orphan_values"))
    spark = fact.sparkSession
    all_keys = spark.createDataFrame([(fk,) for fk, _ in fk_dim], "key_column string")
    return all_keys.join(counts, on="key_column", how="left").select(
        "key_column", F.coalesce(F.col("orphan_values"), F.lit(0)).cast("bigint").alias("orphan_values")
    )


def dq_share_sums(view: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Per (period, role): share sums, national totals, region count and both verdicts."""
    sums = view.groupBy("period", "role").agg(
        F.sum("value_share").alias("sum_value_share"),
        F.sum("transaction_share").alias("sum_transaction_share"),
        F.max("national_amount").alias("national_amount"),
        F.max("national_txn_count").alias("national_txn_count"),
        F.count_distinct("region").alias("regions"),
    )

    def verdict(share, total):
        return F.coalesce((F.abs(F.col(share) - 1.0) <= tolerance) | (F.col(total) == 0), F.lit(False))

    return sums.withColumns(
        {
            "value_ok": verdict("sum_value_share", "national_amount"),
            "transaction_ok": verdict("sum_transaction_share", "national_txn_count"),
        }
    )


def dq_share_violations(share_sums: DataFrame) -> DataFrame:
    return share_sums.where(~F.col("value_ok") | ~F.col("transaction_ok"))


def dq_duplicate_keys(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per dimension (null keys are one value)."""
    parts = []
    for name, (key, _) in DIMENSIONS.items():
        dupes = dims[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(
            dupes.agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dq_fact_grain(fact: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Number of eight-key tuples held by more than one fact row."""
    dupes = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("duplicate_groups"))


# Shape of the assembled quality report.
REPORT_SCHEMA = "check string, subject string, metric string, observed string, passed boolean"


def finding(df: DataFrame, check: str, subject, metric, observed, passed) -> DataFrame:
    """Project one check's rows into the report's shape."""

    def lit_or(c):
        return F.col(c) if isinstance(c, str) and c in df.columns else (c if not isinstance(c, str) else F.lit(c))

    return df.select(
        F.lit(check).alias("check"),
        lit_or(subject).cast("string").alias("subject"),
        lit_or(metric).cast("string").alias("metric"),
        lit_or(observed).cast("string").alias("observed"),
        passed.alias("passed") if not isinstance(passed, bool) else F.lit(passed).alias("passed"),
    )


def cleaned_table_findings(profile: DataFrame) -> DataFrame:
    """Period validity, null counts and negative counts of the cleaned table, from its stored profile."""
    names = {f"period_validity|{n}": n for n in ("out_of_scope", "bad_format", "bad_month")}
    names |= {f"null_count|{c}": f"null_{c}" for c in CRITICAL_COLUMNS}
    names |= {f"negative_count|{c}": f"negative_{c}" for c in ("amount", "txn_count")}
    return _findings_from_counts(profile, {n: F.first(c) for n, c in names.items()}, "payments")


def fact_findings(fact: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Null and negative measures and null keys of the fact from one scan."""
    counts = {
        "fact_measures|null_amount": F.count_if(F.col("amount").isNull()),
        "fact_measures|null_txn_count": F.count_if(F.col("txn_count").isNull()),
        "fact_measures|negative_amount": F.count_if(F.col("amount") < 0),
        "fact_measures|negative_txn_count": F.count_if(F.col("txn_count") < 0),
    }
    counts.update({f"null_keys|{k}": F.count_if(F.col(k).isNull()) for k in keys})
    return _findings_from_counts(fact, counts, "fact_payments")


def _findings_from_counts(df: DataFrame, counts: Mapping, table: str) -> DataFrame:
    names = list(counts)
    one = df.agg(*[expr.alias(f"c{i}") for i, expr in enumerate(counts.values())])
    rows = F.array(
        *[
            F.struct(
                F.lit(n.split("|")[0]).alias("check"),
                F.lit(f"{table}.{n.split('|')[1]}").alias("subject"),
                F.lit("rows").alias("metric"),
                F.col(f"c{i}").alias("n"),
            )
            for i, n in enumerate(names)
        ]
    )
    return one.select(F.inline(rows)).select(
        "check", "subject", "metric", F.col("n").cast("string").alias("observed"), (F.col("n") == 0).alias("passed")
    )
