"""Full refresh of the warehouse: land, clean, gate, model, check.

Each step writes whole tables in overwrite mode and the next step reads
the stored result back, so the lineage is cut at every layer and a rerun
(including one restarted after a stop at any step) ends with the same
tables as an uninterrupted run.  The scope guard runs before any star
table is written, so a failed guard leaves the earlier star untouched.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce
from pathlib import Path
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, NOTE_COLUMN, SOURCE_COLUMNS, Scope
from paymart.plans import lineage, quality
from paymart.plans.audit import land
from paymart.plans.catalog import column_catalog
from paymart.plans import silver as silver_plan
from paymart.plans import star as star_plan
from paymart.plans.star import Star
from paymart.sources.extracts import ExtractSpec, require_columns
from paymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD, QUALITY = "bronze", "silver", "gold", "quality"
SILVER_TABLE = "payments"
PROFILE_TABLE = "payments_profile"
REPORTS = "reports"
# Part of every stored layer's version: raise it when rules or columns change, so that layers are built again.
LAYOUT = 2
CONCENTRATION_VIEW = "regional_concentration"
CATALOG = "column_catalog"
# Layers of the star under the documented age rules.
RESTATED_SILVER, RESTATED_GOLD = "silver_restated", "gold_restated"
LINEAGE = "fact_lineage"


@dataclass
class RefreshResult:
    """What a refresh wrote and measured."""

    warehouse: Warehouse
    landed: dict[str, str]
    silver_profile: dict = field(default_factory=dict)
    guard: dict = field(default_factory=dict)
    _star: Star | None = field(default=None, repr=False)

    def silver(self) -> DataFrame:
        return self.warehouse.table(SILVER, SILVER_TABLE)

    def profile(self) -> DataFrame:
        """One row of figures about the cleaned table, saved when it was written."""
        return self.warehouse.table(SILVER, PROFILE_TABLE)

    def star(self) -> Star:
        """The stored star, in the version that the refresh of this result wrote."""
        if self._star is None:
            self._star = stored_star(self.warehouse)
        return self._star

    def landed_tables(self) -> dict[str, DataFrame]:
        return {table: self.warehouse.table(BRONZE, table) for table in self.landed.values()}

    def catalog(self) -> DataFrame:
        """Figures of every stored column, saved when its table was written."""
        return self.warehouse.table(QUALITY, CATALOG)

    def concentration_view_name(self) -> str:
        return f"`{self.warehouse.namespace(GOLD)}`.`{CONCENTRATION_VIEW}`"


def publish_all(warehouse: Warehouse, layer: str, frames: Mapping[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
    """Publish independent tables as concurrent Spark jobs; returns them read back.

    Small writes mostly wait on job scheduling and file commits, so running
    them side by side keeps the executors busy; any failure is raised after
    the others finish.
    """
    warehouse.namespace(layer)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        futures = {name: pool.submit(warehouse.publish, df, layer, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def land_extracts(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame], specs: list[ExtractSpec]
) -> dict[str, str]:
    """Write each extract unchanged (every column as text) to its own table."""
    frames = {spec.table_name: require_columns(extracts[spec.name], what=f"extract {spec.name!r}") for spec in specs}
    publish_all(warehouse, BRONZE, frames)
    return {spec.name: spec.table_name for spec in specs}


def publish_silver(warehouse: Warehouse, silver: DataFrame, scope: Scope = DEFAULT_SCOPE) -> dict:
    """Write the cleaned table without allowing a schema change, and its profile.

    The profile is stored beside the table, so that checks of ranges, nulls
    and faults are answered without reading the table again.
    """
    stored = warehouse.publish(silver, SILVER, SILVER_TABLE, replace_schema=False)
    profile = warehouse.publish(quality.measured(stored, scope).coalesce(1), SILVER, PROFILE_TABLE).first().asDict()
    log.info("cleaned table profile: %s", profile)
    return profile


def build_star(warehouse: Warehouse, silver: DataFrame, layer: str = GOLD) -> Star:
    """Write the six dimensions (from one persisted member scan) and the fact."""
    members = star_plan.dimension_members(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        builders = star_plan.build_dimensions(members)
        stored = publish_all(warehouse, layer, {name: df.coalesce(1) for name, df in builders.items()})
    finally:
        members.unpersist()
    warehouse.publish(star_plan.monthly_fact(silver), layer, "fact_payments", partition_by=["period_id"], clustered=True)
    fact = stored_fact(warehouse, layer)
    return Star(fact=fact, **stored)


def stored_fact(warehouse: Warehouse, layer: str = GOLD) -> DataFrame:
    """The stored fact in table column order.

    It is stored partitioned by ``period_id``, so month-filtered star joins
    read only the months they keep (dynamic partition pruning through the
    filtered month dimension).
    """
    return warehouse.table(layer, "fact_payments").select(*star_plan.FACT_COLUMNS)


def stored_star(warehouse: Warehouse, layer: str = GOLD) -> Star:
    return Star(fact=stored_fact(warehouse, layer), **{d: warehouse.table(layer, d) for d in star_plan.DIMENSIONS})


# Spark SQL of the stored concentration view; it mirrors star.regional_concentration.
CONCENTRATION_VIEW_SQL = (Path(__file__).with_name("concentration_view.sql")).read_text(encoding="utf-8")


def define_concentration_view(result: RefreshResult) -> DataFrame:
    """Create or replace the concentration view in the star's catalog namespace.

    The view is SQL text over the versions of the fact and dimensions that
    belong together; every read computes it from their files.
    """
    tables = {name: f"parquet.`{result.warehouse.path(GOLD, name)}`" for name in ("fact_payments", "dim_region", "dim_period")}
    body = "\n".join(line for line in CONCENTRATION_VIEW_SQL.splitlines() if not line.startswith("--"))
    spark = result.warehouse.spark
    result.warehouse.namespace(GOLD)
    spark.sql(f"CREATE OR REPLACE VIEW {result.concentration_view_name()} AS {body.format(**tables)}")
    return spark.table(result.concentration_view_name())


def quality_findings(result: RefreshResult, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every check of the stored layers as rows of (check, subject, metric, observed, passed)."""
    spark = result.warehouse.spark
    silver = result.silver()
    star = result.star()
    dims = star.dims()
    guard = quality.scope_guard(result.profile(), scope)
    bands = quality.dq_domain_distribution(star.dim_party)
    counts = quality.dq_row_counts({**result.landed_tables(), SILVER_TABLE: silver, **dims, "fact_payments": star.fact})
    coverage = quality.dq_period_coverage(star.dim_period)
    types = quality.dq_type_contract(spark, silver.schema)
    domain_nulls = quality.dq_domain_nulls(star.dim_party)
    violations = quality.dq_domain_violations(star.dim_party)
    orphans = quality.dq_orphan_keys(star.fact, dims)
    shares = quality.dq_share_sums(spark.table(result.concentration_view_name()))
    dup_keys = quality.dq_duplicate_keys(dims)
    grain = quality.dq_fact_grain(star.fact)
    f = quality.finding
    parts = [
        f(counts, "row_count", "table_name", F.lit("rows"), "row_count", F.col("row_count") > 0),
        f(guard, "scope_guard", F.lit(SILVER_TABLE), F.lit("first_period,last_period"), F.concat_ws(",", "first_period", "last_period"), F.col("passed")),
        quality.cleaned_table_findings(result.profile()),
        quality.fact_findings(star.fact),
        f(coverage, "period_coverage", F.lit("dim_period"), F.lit("distinct_months"), "distinct_months", F.col("distinct_months") > 0),
        f(types, "type_contract", "column_name", "expected", "actual", F.col("passed")),
        f(domain_nulls, "domain_nulls", F.lit("dim_party.age_group"), F.lit("null_rows"), "null_age_groups", F.col("null_age_groups") == 0),
        f(violations, "domain_violation", F.lit("dim_party.age_group"), F.lit("value"), "age_group", F.lit(False)),
        f(bands, "domain_distribution", F.concat(F.lit("dim_party.age_group="), F.coalesce("age_group", F.lit("null"))), F.lit("rows"), "rows",
          F.col("age_group").isNotNull()),
        f(orphans, "orphan_keys", "key_column", F.lit("orphan_values"), "orphan_values", F.col("orphan_values") == 0),
        f(shares.withColumn("_s", F.concat_ws("/", "period", "role")), "share_sums", "_s", F.lit("value_ok,transaction_ok"),
          F.concat_ws(",", F.col("sum_value_share").cast("string"), F.col("sum_transaction_share").cast("string")),
          F.col("value_ok") & F.col("transaction_ok")),
        f(dup_keys, "duplicate_keys", "table_name", "key_column", "duplicate_keys", F.col("duplicate_keys") == 0),
        f(grain, "fact_grain", F.lit("fact_payments"), F.lit("duplicate_groups"), "duplicate_groups", F.col("duplicate_groups") == 0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_columns(result: RefreshResult) -> DataFrame:
    """The catalog of the landed tables, the cleaned table and the star, with the version that each row describes."""
    star = result.star()
    layers = {
        BRONZE: result.landed_tables(),
        SILVER: {SILVER_TABLE: result.silver()},
        GOLD: {**star.dims(), "fact_payments": star.fact},
    }
    tables = {name: df for frames in layers.values() for name, df in frames.items()}
    versions = {name: result.warehouse.path(layer, name).rsplit("/", 1)[-1] for layer, frames in layers.items() for name in frames}
    return column_catalog(tables, versions)


def months_in_several_extracts(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Months (period, count) delivered by more than one extract -- the usual cause of double-counted totals."""
    months = [df.select(F.col("AnoMes").alias("period")).where(F.col("period").isNotNull()).distinct() for df in landed.values()]
    union = months[0]
    for m in months[1:]:
        union = union.unionAll(m)
    return union.groupBy("period").count().where(F.col("count") > 1)


def declared_rows(df: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Rows of one extract whose month lies in the range its manifest entry declares."""
    return df.where(F.col("AnoMes").between(F.lit(spec.first_period), F.lit(spec.last_period)))


def refresh(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    specs: list[ExtractSpec],
    rules,
    scope: Scope = DEFAULT_SCOPE,
    declared_months_only: bool = False,
    snapshot: str | None = None,
) -> RefreshResult:
    """Rebuild every layer from the raw extracts and store the quality report.

    Readers of the snapshot named by ``snapshot`` switch to the new layers
    once all of them are complete.

    Months delivered by several extracts are stored as a table and their number is logged.  With
    ``declared_months_only`` each extract contributes only the months its
    manifest entry declares, which removes such double deliveries from the
    cleaned table; by default every row is kept.
    """
    landed = land_extracts(warehouse, extracts, specs)
    result = RefreshResult(warehouse, landed)
    by_name = {spec.name: warehouse.table(BRONZE, landed[spec.name]) for spec in specs}
    overlap = warehouse.publish(months_in_several_extracts(by_name), QUALITY, "repeated_months").count()
    if overlap:
        log.warning("%d months are delivered by more than one extract; see %s.repeated_months", overlap, QUALITY)
    if declared_months_only:
        by_name = {spec.name: declared_rows(by_name[spec.name], spec) for spec in specs}
    cleaned = silver_plan.silver_table(list(by_name.values()), rules, scope)
    result.silver_profile = publish_silver(warehouse, cleaned, scope)
    result.guard = quality.check_guard(result.silver_profile, scope)
    build_star(warehouse, result.silver())
    define_concentration_view(result)
    publish_all(warehouse, QUALITY, {"report": quality_findings(result, scope).coalesce(1), CATALOG: stored_columns(result).coalesce(1)})
    if snapshot:
        warehouse.save_snapshot(snapshot)
    return result


def landed_rows(result: RefreshResult) -> DataFrame:
    """The landed rows of all extracts, tagged with their extract name."""
    tables = {name: result.warehouse.table(BRONZE, t) for name, t in result.landed.items()}
    return land(tables, list(SOURCE_COLUMNS) + [NOTE_COLUMN])


def input_version(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """A short digest of the names, sizes and times of the tables' files; it changes with the input."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    seen: list[tuple] = [("layout", LAYOUT)]
    for table in sorted(tables):
        path = paths(f"{data_dir}/{table}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            seen.append((table, file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen, key=repr)).encode()).hexdigest()[:10]


def stored_refresh(warehouse: Warehouse, specs: list[ExtractSpec], snapshot: str) -> RefreshResult | None:
    """The latest refresh that ended with this snapshot, or None."""
    pinned = warehouse.snapshot(snapshot)
    return pinned and RefreshResult(pinned, {spec.name: spec.table_name for spec in specs})


def store_restated(warehouse: Warehouse, cleaned: DataFrame, rules: silver_plan.Rules) -> None:
    """Store the cleaned table and the star once more, with age groups by ``rules``, beside the published ones."""
    restated = warehouse.publish(lineage.restated_ages(cleaned, rules), RESTATED_SILVER, SILVER_TABLE)
    build_star(warehouse, restated, RESTATED_GOLD)


def store_lineage(warehouse: Warehouse, landed: Sequence[tuple[str, DataFrame]], rules: silver_plan.Rules, scope: Scope = DEFAULT_SCOPE) -> None:
    """Store which files feed each fact row, by month like the fact."""
    warehouse.publish(lineage.fact_sources(landed, rules, scope), GOLD, LINEAGE, partition_by=["period_id"], clustered=True)


def store_reports(result: RefreshResult, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Store reports of one version of the star, each as its own table, and return an index of them.

    The index has a row per report: report, rows, and the sums of its columns
    total_transactions and total_value_brl (null without such a column).
    """
    stored = publish_all(result.warehouse, REPORTS, reports)

    def total(df: DataFrame, column: str, kind: str):
        return (F.sum(column) if column in df.columns else F.lit(None)).cast(kind).alias(column)

    entries = [
        df.agg(F.count(F.lit(1)).alias("rows"), total(df, "total_transactions", "bigint"), total(df, "total_value_brl", "decimal(38,2)")).select(F.lit(name).alias("report"), "*")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, entries)
