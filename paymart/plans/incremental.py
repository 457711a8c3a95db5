"""Months kept up to date: each newly landed extract replaces the months it delivers.

An extract's cleaned rows and fact rows are written once, by month, into
folders of their own; then a log entry names them and the months they hold.
Only that entry makes them count: the maintained tables are, for every month,
the rows of the extract that landed last among those holding it.  So a job
that stops anywhere leaves whole tables, other months are never rewritten,
and a later run reads only extracts that are new or were delivered again.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, Scope
from paymart.plans import silver as silver_plan
from paymart.plans import star as star_plan
from paymart.sources.extracts import ExtractSpec
from paymart.sources.warehouse import Warehouse

SILVER, FACT, LOG = "months/payments", "months/fact_payments", "months/log"
_LOG_SCHEMA = "applied long, extract string, landed_at timestamp, version string, load string, period string"


class MaintainedMonths:
    """The maintained cleaned table and fact of a warehouse."""

    def __init__(self, warehouse: Warehouse, rules, scope: Scope = DEFAULT_SCOPE):
        self.warehouse = warehouse
        self.rules = rules
        self.scope = scope

    def log(self) -> DataFrame:
        """One row per month of each extract's last application (one with a null month if it held none)."""
        spark = self.warehouse.spark
        if not self.warehouse.has_folder(LOG):
            return spark.createDataFrame([], _LOG_SCHEMA)
        entries = spark.read.schema(_LOG_SCHEMA).parquet(f"{self.warehouse.root}/{LOG}")
        last = F.max("applied").over(Window.partitionBy("extract"))
        return entries.withColumn("_last", last).where("applied = _last").drop("_last")

    def applied_versions(self) -> dict[str, str]:
        """The version of each extract that was applied last."""
        return {row["extract"]: row["version"] for row in self.log().select("extract", "version").distinct().collect()}

    def apply(self, extract: DataFrame, spec: ExtractSpec, version: str) -> None:
        """Replace the months that ``extract`` delivers, in the cleaned table and in the fact."""
        spark, root = self.warehouse.spark, self.warehouse.root
        load = self.warehouse.new_folder("load").rsplit("/", 1)[1]
        self._write_months(silver_plan.silver_table([extract], self.rules, self.scope), f"{root}/{SILVER}/load={load}")
        rows = self._read(SILVER, silver_plan.SILVER_SCHEMA).where(F.col("load") == load)
        # The replaced months hold this extract's rows only, so their fact rows come from it alone.
        self._write_months(star_plan.fact_payments(rows, keep=("period",)), f"{root}/{FACT}/load={load}")
        found = rows.select("period").distinct()
        # An extract without months in scope is logged too, so that it isn't read again.
        months = spark.range(1).select(F.lit(version).alias("version")).join(found, how="left", on=F.lit(True))
        entry = months.select(
            F.lit(time.time_ns()).alias("applied"), F.lit(spec.name).alias("extract"), F.lit(spec.landed_at).cast("timestamp").alias("landed_at"), "version", F.lit(load).alias("load"), "period"
        )
        entry.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")

    def payments(self) -> DataFrame:
        """The maintained cleaned table, with the extract each month comes from."""
        return self._current(SILVER, silver_plan.SILVER_SCHEMA)

    def fact(self) -> DataFrame:
        """The fact rows of the maintained months."""
        return self._current(FACT, f"{', '.join(f'{k} long' for k in star_plan.FACT_KEYS)}, txn_count long, amount decimal(18,2), period string")

    def _current(self, table: str, schema: str) -> DataFrame:
        latest = F.max_by(F.struct("load", "extract"), F.struct("landed_at", "extract")).alias("from")
        owners = self.log().where("period IS NOT NULL").groupBy("period").agg(latest)
        owners = owners.select("period", "from.load", F.col("from.extract").alias("source_extract"))
        return self._read(table, schema).join(owners, ["load", "period"]).drop("load")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.warehouse.spark.read.schema(f"{schema}, load string").parquet(f"{self.warehouse.root}/{table}")

    @staticmethod
    def _write_months(df: DataFrame, path: str) -> None:
        df.hint("rebalance", F.col("period")).write.partitionBy("period").parquet(path)


def incremental_refresh(months: MaintainedMonths, extracts: Mapping[str, DataFrame], specs: Sequence[ExtractSpec], versions: Mapping[str, str]) -> DataFrame:
    """Apply the extracts whose version is new, in landing order; return each month's source and totals."""
    applied = months.applied_versions()
    for spec in sorted(specs, key=lambda s: (s.landed_at, s.name)):
        if applied.get(spec.name) != versions[spec.name]:
            months.apply(extracts[spec.name], spec, versions[spec.name])
    return (
        months.payments()
        .groupBy("period", "source_extract")
        .agg(F.sum("txn_count").cast("bigint").alias("total_transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_value_brl"))
        .orderBy("period")
    )
