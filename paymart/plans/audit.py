"""Audits of the raw deliveries: overlapping months and months outside declared ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, SOURCE_COLUMNS, Scope
from paymart.functions.keys import null_default
from paymart.functions.money import parse_count, parse_locale_amount
from paymart.functions.periods import within
from paymart.sources.extracts import ExtractSpec


def packed(columns: Sequence[str]) -> Column:
    """One text that two rows share exactly when all their ``columns`` are equal, nulls included.

    Each value follows its length in bytes, so no two rows run together.  Grouping
    by it moves about half of what grouping by many text columns does.
    """
    return F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns])


def extract_overlap(tagged: DataFrame, first: str, second: str) -> DataFrame:
    """Months delivered in both extracts, with how many rows of ``second`` repeat one of ``first``.

    ``tagged`` has all rows with their extract.  Months are counted first, from
    one column; only rows of months that both extracts deliver are then
    compared, in all twelve source columns, with a null equal to a null.
    """
    copies = [F.count_if(F.col("extract") == name).alias(side) for name, side in ((first, "rows_a"), (second, "rows_b"))]
    months = tagged.where(F.col("AnoMes").isNotNull()).groupBy(F.col("AnoMes").alias("period")).agg(*copies).where("rows_a > 0 AND rows_b > 0")
    shared = tagged.withColumnRenamed("AnoMes", "period").join(F.broadcast(months.select("period")), "period", "left_semi")
    rows = shared.groupBy("period", packed(SOURCE_COLUMNS[1:]).alias("row")).agg(*copies)
    identical = rows.where("rows_a > 0").groupBy("period").agg(F.sum("rows_b").alias("identical_rows"))
    return months.join(identical, "period", "left").select("period", "rows_a", "rows_b", F.coalesce("identical_rows", F.lit(0)).cast("bigint").alias("identical_rows"))


def delivery_revisions(cleaned: DataFrame, first: str, second: str) -> DataFrame:
    """What a re-delivered month changes: combinations added, withdrawn, changed or unchanged, with both totals.

    ``cleaned`` has cleaned rows with their extract.  Rows of both extracts
    are summed side by side in one grouping, so a combination that only one
    of them has stays, and each month's rows add up to both deliveries.  The
    short list of shared months goes to every task, so rows are not dealt by month.
    """
    sides = {"a": F.col("extract") == first, "b": F.col("extract") == second}
    months = cleaned.groupBy("period").agg(*[F.max(is_side).alias(side) for side, is_side in sides.items()]).where("a AND b").select("period")
    keys = [F.col("period"), *[null_default(c).alias(c) for c in ("payer_type", "receiver_type")]]
    keys += [F.col(c) for c in ("payer_age_group", "receiver_age_group", "payer_region", "receiver_region", "nature", "purpose", "channel")]
    sums = [F.count_if(is_side).alias(f"rows_{side}") for side, is_side in sides.items()]
    sums += [F.sum(F.when(is_side, F.col(c))).alias(f"{c}_{side}") for side, is_side in sides.items() for c in ("txn_count", "amount")]
    groups = cleaned.join(F.broadcast(months), "period", "left_semi").groupBy(*keys).agg(*sums)
    same = F.col("txn_count_a").eqNullSafe(F.col("txn_count_b")) & F.col("amount_a").eqNullSafe(F.col("amount_b"))
    change = F.when(F.col("rows_a") == 0, "added").when(F.col("rows_b") == 0, "withdrawn").when(same, "unchanged").otherwise("changed")

    def total(column: str, kind: str, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(name)

    return groups.groupBy("period", change.alias("change")).agg(
        F.count(F.lit(1)).alias("combinations"),
        *[total(f"txn_count_{side}", "bigint", f"transactions_{side}") for side in sides],
        *[total(f"amount_{side}", "decimal(28,2)", f"value_{side}") for side in sides],
    ).orderBy("period", "change")


def repeated_row_impact(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each month's totals over all raw rows, and with every repeated row counted once.

    Rows are the same when all twelve source columns are, nulls included.
    One grouping counts the copies, so both totals come from it.
    """
    read = ("AnoMes", "QUANTIDADE", "VALOR")
    others = packed([c for c in SOURCE_COLUMNS if c not in read]).alias("others")
    rows = raw.where(within("AnoMes", scope.first, scope.last)).groupBy(*read, others).agg(F.count(F.lit(1)).alias("copies"))
    parsed = rows.select(F.col("AnoMes").alias("period"), "copies", parse_count("QUANTIDADE").alias("txn_count"), parse_locale_amount("VALOR").alias("amount"))
    return parsed.groupBy("period").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("txn_count") * F.col("copies")).cast("bigint").alias("total_transactions"),
        F.sum(F.col("amount") * F.col("copies").cast("decimal(18,0)")).cast("decimal(28,2)").alias("total_value_brl"),
        F.sum("txn_count").cast("bigint").alias("once_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("once_value_brl"),
    ).orderBy("period")


#: Money whose dots group thousands: 1.234 or 1.234,56.  Any other dot is taken for a decimal point here.
GROUPED_THOUSANDS = r"^[+-]?[0-9]{1,3}([.][0-9]{3})+(,[0-9]*)?\z"


def misread_rows(tagged: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Raw rows in scope with their amount, and whether its dot looks like a decimal point.

    The cleaning rules drop every dot, so ``1234.56`` is read a hundredfold.
    """
    text = F.translate("VALOR", " \t\n\r\x0b\f", "")
    amount = parse_locale_amount("VALOR")
    suspect = amount.isNotNull() & text.contains(".") & ~text.rlike(GROUPED_THOUSANDS)
    return tagged.where(within("AnoMes", scope.first, scope.last)).withColumns({"amount": amount, "suspect": suspect})


def misread_amounts(rows: DataFrame) -> DataFrame:
    """How many rows of :func:`misread_rows` are suspect per extract and month, and their weight in its value."""

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    return rows.groupBy("extract", F.col("AnoMes").alias("period")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("suspect").alias("suspect_rows"),
        total(F.when(F.col("suspect"), F.col("amount"))).alias("suspect_value_brl"),
        total(F.col("amount")).alias("total_value_brl"),
    ).orderBy("extract", "period")


def extract_period_audit(
    tagged: DataFrame, manifest: Sequence[ExtractSpec], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rows per (extract, raw month), flagged against the declared range and the scope."""
    spark = tagged.sparkSession
    declared = spark.createDataFrame(
        [(m.name, m.first_period, m.last_period) for m in manifest],
        "extract string, first_period string, last_period string",
    )
    counts = tagged.groupBy("extract", F.col("AnoMes").alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    joined = counts.join(declared, on="extract", how="left")
    return joined.select(
        "extract",
        "period",
        "rows",
        F.coalesce(F.col("period").between(F.col("first_period"), F.col("last_period")), F.lit(False)).alias("declared"),
        F.coalesce(within("period", scope.first, scope.last), F.lit(False)).alias("in_scope"),
    )


def land(extracts: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Landed rows of all extracts tagged with their extract; missing optional columns are null."""
    parts = []
    for name, df in extracts.items():
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(df.select(F.lit(name).alias("extract"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
