"""Monthly totals kept up to date while extract rows stream in.

Rows of every extract stream are cleaned with the same column rules as the
batch build, filtered to the scope and summed per month in a stateful
streaming aggregation.  The state store lives in the checkpoint, so a
restarted query resumes with its running totals and counts no row twice.
Each micro-batch replaces the (one row per month) totals table with the
complete current result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, Scope
from paymart.functions.money import parse_count, parse_locale_amount
from paymart.functions.periods import within
from paymart.streaming.landing import extract_stream


def monthly_totals_stream(streams: Sequence[DataFrame], scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Streaming per-month sums of parsed counts and amounts over all extract streams."""
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    scoped = rows.where(within("AnoMes", scope.first, scope.last))
    cleaned = scoped.select(
        F.col("AnoMes").alias("period"),
        parse_locale_amount("VALOR").alias("amount"),
        parse_count("QUANTIDADE").alias("txn_count"),
    )
    return cleaned.groupBy("period").agg(
        F.sum("txn_count").cast("bigint").alias("total_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_value_brl"),
    )


def run_monthly_trend(
    spark: SparkSession,
    folder: str,
    file_globs: Sequence[str],
    target: str,
    checkpoint: str,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Process every arrived row, keep the totals table current, and return it."""
    streams = [extract_stream(spark, folder, g).drop("_file") for g in file_globs]
    totals = monthly_totals_stream(streams, scope)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).orderBy("period")
