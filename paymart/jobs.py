"""Every job of the warehouse as a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw extracts (``payment_extract_a``,
``payment_extract_b``), the extract manifest and the age-band rule table as
Parquet.  Jobs over the cleaned table and the star read the layers stored for
the folder, which are built again when its files have changed.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import profile as profiles
from paymart.operators.setops import union_extracts
from paymart.plans import audit, insights, lineage, quality, reports
from paymart.plans import refresh as refresh_plan
from paymart.plans import silver as silver_plan
from paymart.plans.incremental import MaintainedMonths, incremental_refresh
from paymart.plans.model import model_for
from paymart.sources.extracts import read_extracts
from paymart.sources.warehouse import SNAPSHOTS, Warehouse, warehouse_for
from paymart.streaming.landing import land_all
from paymart.streaming.monthly_trend import run_monthly_trend


def _star(spark: SparkSession, data_dir: str):
    return _refresh(spark, data_dir).star()


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transactions and value per month in scope."""
    return reports.monthly_trend(_star(spark, data_dir))


def payer_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer age groups ranked by transactions."""
    return reports.payer_age_ranking(_star(spark, data_dir))


def receiver_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver age groups ranked by transactions."""
    return reports.receiver_age_ranking(_star(spark, data_dir))


def age_pair_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 payer/receiver age-group pairs."""
    return reports.age_pair_ranking(_star(spark, data_dir))


def purpose_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot purpose mix per payer age group with small purposes folded."""
    return reports.purpose_mix_by_age(_star(spark, data_dir))


def top_natures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot top natures by value per payer region."""
    return reports.top_natures_by_region(_star(spark, data_dir))


def usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 (payer age, nature, purpose) patterns."""
    return reports.usage_patterns(_star(spark, data_dir))


def role_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot payer vs receiver counts per region for ages 30-39."""
    return reports.role_comparison(_star(spark, data_dir))


def concentration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional concentration shares and ranks in scope."""
    return reports.concentration_report(_star(spark, data_dir))


def regional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per payer region and receiver region."""
    return reports.regional_flows(_star(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per initiation method."""
    return reports.channel_mix(_star(spark, data_dir))


def quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per calendar quarter."""
    return reports.quarterly_totals(_star(spark, data_dir))


def average_ticket_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ticket per month and payer age group."""
    return reports.average_ticket_by_age(_star(spark, data_dir))


def person_type_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per payer and receiver person type."""
    return reports.person_type_flows(_star(spark, data_dir))


def region_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer age mix of each payer region."""
    return reports.region_age_profile(_star(spark, data_dir))


def receiver_region_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver age mix of each receiver region."""
    return reports.region_age_profile(_star(spark, data_dir), side="receiver")


def interregional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of flows crossing regions."""
    return reports.interregional_share(_star(spark, data_dir))


def top_purposes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three purposes of each month."""
    return reports.top_purposes_per_month(_star(spark, data_dir))


def nature_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly nature shares."""
    return reports.nature_share_by_month(_star(spark, data_dir))


def channel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly initiation-method shares."""
    return reports.channel_share_by_month(_star(spark, data_dir))


def concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of regional concentration."""
    return reports.concentration_index(_star(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals with month-over-month change."""
    return reports.month_over_month_growth(_star(spark, data_dir))


def channel_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transactions per initiation method with month-over-month change."""
    return reports.channel_growth_by_month(_star(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly totals."""
    return reports.running_totals(_star(spark, data_dir))


def volume_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-region months far from their trailing six-month average."""
    return reports.volume_anomaly_alerts(_star(spark, data_dir))


# ---------------------------------------------------------------------------
# Landing, cleaning and audits of the raw deliveries.
# ---------------------------------------------------------------------------

_REFRESHES: dict = {}  # refreshes already looked up, by application and snapshot
_REFRESHING = threading.RLock()
_STREAMING = threading.Lock()
_MAINTAINING = threading.Lock()


def _warehouse(spark: SparkSession, data_dir: str):
    return warehouse_for(spark, data_dir)


def _version(spark: SparkSession, data_dir: str) -> str:
    """The state of all input files behind the stored layers."""
    m = model_for(spark, data_dir)
    return refresh_plan.input_version(spark, data_dir, [*(s.table_name for s in m.manifest), "extract_manifest", "age_band_rules"])


def _refresh(spark: SparkSession, data_dir: str, force: bool = False):
    """The stored layers of ``data_dir``, built when they are missing, out of date or ``force`` asks for it.

    A finished refresh is kept as a snapshot named for the state of the input
    files, so all its tables belong together, whatever is written meanwhile,
    and later applications use them as long as the input stays.
    """
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    with _REFRESHING:
        version = _version(spark, data_dir)
        if force or not w.exists(SNAPSHOTS, version):
            refresh_plan.refresh(w, m.extracts, m.manifest, m.coded_rules, m.scope, snapshot=version)
        latest = (spark.sparkContext.applicationId, w.path(SNAPSHOTS, version))
        if latest not in _REFRESHES:
            _REFRESHES[latest] = refresh_plan.stored_refresh(w, m.manifest, version)
        return _REFRESHES[latest]


def _beside(spark: SparkSession, data_dir: str, kind: str, store: Callable[[Warehouse], None]) -> Warehouse:
    """Tables that ``store`` writes beside the stored layers, once for each state of the input files."""
    w = _warehouse(spark, data_dir)
    with _REFRESHING:
        label = f"{_version(spark, data_dir)}_{kind}"
        if not w.exists(SNAPSHOTS, label):
            store(w)
            w.save_snapshot(label)
        return w.snapshot(label)


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw extract unchanged as its own table; return the landed rows tagged by extract."""
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    landed = refresh_plan.land_extracts(w, m.extracts, m.manifest)
    return refresh_plan.landed_rows(refresh_plan.RefreshResult(w, landed))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts, clean them and publish the cleaned table; return it read back."""
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    landed = refresh_plan.land_extracts(w, m.extracts, m.manifest)
    bronze = [w.table(refresh_plan.BRONZE, t) for t in landed.values()]
    refresh_plan.publish_silver(w, silver_plan.silver_table(bronze, m.coded_rules, m.scope))
    return w.table(refresh_plan.SILVER, refresh_plan.SILVER_TABLE)


def age_band_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trimmed raw age label with its band under both rule sets."""
    m = model_for(spark, data_dir)
    return silver_plan.age_band_mapping(m.raw, m.coded_rules, m.documented_rules)


def label_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw category label is standardised, with row counts."""
    return silver_plan.label_normalization(model_for(spark, data_dir).raw)


def amount_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount each distinct money text parses to."""
    return silver_plan.amount_parsing(model_for(spark, data_dir).raw)


def count_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count each distinct count text parses to."""
    return silver_plan.count_parsing(model_for(spark, data_dir).raw)


def category_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned region, nature and purpose values with row counts."""
    return silver_plan.category_review(_refresh(spark, data_dir).silver())


def unparsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine in-scope raw rows whose money or count text does not parse."""
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    return w.publish(silver_plan.unparsed_rows(m.tagged, m.scope), "quality", "unparsed_rows")


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months delivered by both extracts and how many rows repeat exactly."""
    m = model_for(spark, data_dir)
    names = [s.name for s in m.manifest]
    return audit.extract_overlap(m.tagged, names[0], names[1])


def extract_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per extract and raw month, flagged against declared range and scope."""
    m = model_for(spark, data_dir)
    return audit.extract_period_audit(m.tagged, m.manifest, m.scope)


def scope_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cleaned table may feed the star build."""
    try:
        profile = _refresh(spark, data_dir).profile()
    except quality.ScopeGuardError:  # the refresh stopped there, after it stored the profile
        profile = _warehouse(spark, data_dir).table(refresh_plan.SILVER, refresh_plan.PROFILE_TABLE)
    return quality.scope_guard(profile)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten cleaned rows."""
    return profiles.preview_rows(_refresh(spark, data_dir).silver(), 10)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and ordered column names of the cleaned table."""
    r = _refresh(spark, data_dir)
    return r.profile().select("rows", F.array(*[F.lit(c) for c in r.silver().columns]).alias("columns"))


def raw_age_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty distinct raw payer/receiver age-label pairs."""

    raw = model_for(spark, data_dir).raw.select(
        F.col("PAG_IDADE").alias("payer_age_raw"), F.col("REC_IDADE").alias("receiver_age_raw")
    )
    return profiles.distinct_values(raw, ["payer_age_raw", "receiver_age_raw"], 20)


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last period and row count of the cleaned rows."""
    return _refresh(spark, data_dir).profile().select("first_period", "last_period", "rows")


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, unparsed amounts and amount range of the cleaned rows."""
    return _refresh(spark, data_dir).profile().select("rows", F.col("null_amount").alias("null_amounts"), "min_amount", "max_amount")


# ---------------------------------------------------------------------------
# Star build and stored layers.
# ---------------------------------------------------------------------------


def period_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored month dimension."""
    return _refresh(spark, data_dir).star().dim_period


def party_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored role-playing party dimension."""
    return _refresh(spark, data_dir).star().dim_party


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored region dimension (role is part of the key)."""
    return _refresh(spark, data_dir).star().dim_region


def nature_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored nature dimension."""
    return _refresh(spark, data_dir).star().dim_nature


def purpose_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purpose dimension."""
    return _refresh(spark, data_dir).star().dim_purpose


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored initiation-method dimension."""
    return _refresh(spark, data_dir).star().dim_channel


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored additive fact."""
    return _refresh(spark, data_dir).star().fact


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The concentration view over the stored star."""
    result = _refresh(spark, data_dir)
    with _REFRESHING:
        return refresh_plan.define_concentration_view(result).orderBy("period", "role", "region")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer, gate and check it, and return the monthly trend of the stored star."""
    result = _refresh(spark, data_dir, force=True)
    return reports.monthly_trend(result.star(), model_for(spark, data_dir).scope)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report of every quality check."""
    return _refresh(spark, data_dir).warehouse.table(refresh_plan.QUALITY, "report")


# ---------------------------------------------------------------------------
# Quality checks.
# ---------------------------------------------------------------------------


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ten stored tables."""
    r = _refresh(spark, data_dir)
    star = r.star()
    tables = {**r.landed_tables(), refresh_plan.SILVER_TABLE: r.silver(), **star.dims(), "fact_payments": star.fact}
    return quality.dq_row_counts(tables)


def dq_period_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_period_validity(_refresh(spark, data_dir).profile())


def dq_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_period_coverage(_star(spark, data_dir).dim_period)


def dq_type_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_type_contract(spark, _refresh(spark, data_dir).silver().schema)


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_null_counts(_refresh(spark, data_dir).profile())


def dq_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_negative_counts(_refresh(spark, data_dir).profile())


def dq_domain_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_domain_nulls(_star(spark, data_dir).dim_party)


def dq_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_domain_violations(_star(spark, data_dir).dim_party)


def dq_domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_domain_distribution(_star(spark, data_dir).dim_party)


def dq_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_fact_measures(_refresh(spark, data_dir).star().fact)


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_null_keys(_refresh(spark, data_dir).star().fact)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _refresh(spark, data_dir).star()
    return quality.dq_orphan_keys(star.fact, star.dims())


def dq_share_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_share_sums(regional_concentration(spark, data_dir))


def dq_share_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_share_violations(dq_share_sums(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_keys(_refresh(spark, data_dir).star().dims())


def dq_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_fact_grain(_refresh(spark, data_dir).star().fact)


# ---------------------------------------------------------------------------
# Streaming, incremental refresh, sketches and models.
# ---------------------------------------------------------------------------


def streaming_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land extract files as a resumable stream; return all landed rows tagged by extract."""
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    specs = [(s.name, s.table_name + ".parquet") for s in m.manifest]
    # A stream knows its files by name: replaced ones are a new stream's.
    root = f"{w.root}/streams/{_version(spark, data_dir)}"
    with _STREAMING:
        return land_all(spark, data_dir, specs, f"{root}/bronze", f"{root}/progress/landing")


def streaming_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly totals kept by a resumable streaming aggregation."""
    m = model_for(spark, data_dir)
    w = _warehouse(spark, data_dir)
    globs = [s.table_name + ".parquet" for s in m.manifest]
    root = f"{w.root}/streams/{_version(spark, data_dir)}"
    with _STREAMING:
        return run_monthly_trend(spark, data_dir, globs, f"{root}/monthly_trend", f"{root}/progress/monthly_trend", m.scope)


def incremental_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new or changed extracts in landing order, each replacing the months it delivers."""
    m = model_for(spark, data_dir)
    versions = {s.name: refresh_plan.input_version(spark, data_dir, [s.table_name, "age_band_rules"]) for s in m.manifest}
    with _MAINTAINING:
        return incremental_refresh(MaintainedMonths(_warehouse(spark, data_dir), m.coded_rules, m.scope), m.extracts, m.manifest, versions)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the average ticket per nature."""
    return reports.approx_ticket_quantiles(_refresh(spark, data_dir).silver())


def approx_pattern_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct usage patterns per month."""
    return reports.approx_pattern_count(_star(spark, data_dir))


def region_flow_stationary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of value reaching each region along the observed flows."""
    return reports.region_flow_stationary_share(_star(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month linear-trend forecast per payer region."""
    return reports.volume_forecast(_star(spark, data_dir))


def usage_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of payer region and age-group segments by usage mix."""
    return reports.usage_segment_clusters(_star(spark, data_dir))


def age_group_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payer age-group shares of transactions and value."""
    return reports.age_group_share_by_month(_star(spark, data_dir))


def regional_flow_matrix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payer-to-receiver region totals."""
    return reports.regional_flow_matrix_by_month(_star(spark, data_dir))


# ---------------------------------------------------------------------------
# Explanations, dashboards and deliveries.
# ---------------------------------------------------------------------------


def business_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight business reports of one version of the star and return an index of them."""
    result = _refresh(spark, data_dir)
    book = [
        reports.monthly_trend, reports.payer_age_ranking, reports.age_pair_ranking, reports.purpose_mix_by_age,
        reports.top_natures_by_region, reports.usage_patterns, reports.role_comparison, reports.concentration_report,
    ]
    return refresh_plan.store_reports(result, {report.__name__: report(result.star()) for report in book})


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both totals by month, payer region, payer age group and nature, with all subtotals."""
    return insights.dashboard_cube(_star(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each region, age group, nature, purpose and channel adds to the growth from 2023 to 2024."""
    return insights.growth_drivers(_star(spark, data_dir))


def usage_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, value and transactions per inhabitant by year and income band."""
    return insights.usage_by_income_band(_star(spark, data_dir), model_for(spark, data_dir).table("income_reference"))


def essential_spending_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expense class's share of monthly transactions and value."""
    return insights.essential_spending_share(_star(spark, data_dir), model_for(spark, data_dir).table("purpose_classes"))


def regional_purpose_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which purposes are typical of a payer region, against the whole country."""
    return insights.regional_purpose_profile(_star(spark, data_dir))


def quality_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing or invalid values per month and column, with alerts where it rose."""
    return quality.quality_drift(_refresh(spark, data_dir).silver())


def delivery_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the second extract changes in months that the first one delivered too."""
    m = model_for(spark, data_dir)
    cleaned = [silver_plan.silver_table([df], m.coded_rules, m.scope).withColumn("extract", F.lit(name)) for name, df in m.extracts.items()]
    first, second = (s.name for s in m.manifest[:2])
    return audit.delivery_revisions(union_extracts(*cleaned), first, second)


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated raw rows inflate each month's transactions and value."""
    m = model_for(spark, data_dir)
    return audit.repeated_row_impact(m.raw, m.scope)


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts whose dot is a decimal point: stored for review as delivered, and their weight per extract and month."""
    m = model_for(spark, data_dir)
    rows = audit.misread_rows(m.tagged, m.scope)
    _warehouse(spark, data_dir).publish(rows.where("suspect").drop("suspect", "amount"), refresh_plan.QUALITY, "misread_amounts")
    return audit.misread_amounts(rows)


def age_rule_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the documented age rules, which know people over 60, change each age group's totals."""
    result = _refresh(spark, data_dir)
    rules = model_for(spark, data_dir).documented_rules
    restated = _beside(spark, data_dir, "restated", lambda w: refresh_plan.store_restated(w, result.silver(), rules))
    return lineage.age_restatement(result.star(), refresh_plan.stored_star(restated, refresh_plan.RESTATED_GOLD))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's rows, transactions and value from the landed tables to the reports, and whether they agree."""
    r = _refresh(spark, data_dir)
    return lineage.layer_reconciliation(list(r.landed_tables().values()), r.silver(), r.star())


def data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, distinct values and range of every stored column, as saved with its table."""
    return _refresh(spark, data_dir).catalog().drop("version")


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered files behind every fact row, with what each adds to it."""
    result = _refresh(spark, data_dir)
    m = model_for(spark, data_dir)
    landed = [(s.file_name, result.warehouse.table(refresh_plan.BRONZE, s.table_name)) for s in m.manifest]
    stored = _beside(spark, data_dir, "lineage", lambda w: refresh_plan.store_lineage(w, landed, m.coded_rules, m.scope))
    return lineage.fact_lineage(stored.table(refresh_plan.GOLD, refresh_plan.LINEAGE), result.star())


def csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the CSV files that the manifest of ``data_dir`` names; return the cleaned table.

    A file may be a folder of part files.  Only the manifest and the age-band
    rules are Parquet.
    """
    m = model_for(spark, data_dir)
    result = refresh_plan.refresh(_warehouse(spark, data_dir), read_extracts(spark, data_dir, fmt="csv"), m.manifest, m.coded_rules, m.scope)
    return result.silver()
