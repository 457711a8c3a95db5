"""Business reports on the star schema.

Every report joins the fact to the dimensions it needs (broadcast within
their size bound), filters months on the period dimension, and sums with a
partial aggregate before its single shuffle.  Windows, top-k and re-ranking
run only on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, REPORT_ROLE_PAYER, REPORT_ROLE_RECEIVER, Scope
from paymart.functions.periods import is_valid_month, month_before, month_index, within
from paymart.operators.clustering import cluster_segments
from paymart.operators.forecast import linear_trend_forecast
from paymart.operators.graph import stationary_share
from paymart.operators.ranking import top_k, top_k_with_other
from paymart.operators.setops import stack_roles
from paymart.operators.sketches import approx_distinct, approx_quantiles
from paymart.operators.windows import share_of_total, top_n_per_group
from paymart.plans.star import Star, regional_concentration, star_join

TOTALS = {"total_transactions": "txn_count", "total_value_brl": "amount"}


def _in_scope(scope: Scope):
    return within("period", scope.first, scope.last)


def _snapshot(scope: Scope):
    return F.col("period") == F.lit(scope.snapshot)


def _totals(df: DataFrame, keys, measures=TOTALS) -> DataFrame:
    aggs = []
    for out, src in measures.items():
        agg = F.sum(src)
        aggs.append((agg.cast("bigint") if src == "txn_count" else agg.cast("decimal(28,2)")).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def scoped_totals(star: Star, attrs, keys, scope: Scope = DEFAULT_SCOPE, measures=TOTALS) -> DataFrame:
    """Both totals per ``keys`` over the star rows of months in scope."""
    return _totals(star_join(star, attrs, _in_scope(scope)), keys, measures)


def monthly_trend(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Total transactions and value per month in scope, by month."""
    return scoped_totals(star, [], ["period"], scope).orderBy("period")


def payer_age_ranking(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Payer age groups by transaction count, with both totals."""
    out = scoped_totals(star, ["payer_party"], ["payer_age_group"], scope)
    return out.orderBy(F.col("total_transactions").desc_nulls_last(), F.col("payer_age_group").asc_nulls_last())


def receiver_age_ranking(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Receiver age groups by transaction count, with both totals."""
    out = scoped_totals(star, ["receiver_party"], ["receiver_age_group"], scope)
    return out.orderBy(F.col("total_transactions").desc_nulls_last(), F.col("receiver_age_group").asc_nulls_last())


def age_pair_ranking(star: Star, scope: Scope = DEFAULT_SCOPE, k: int = 25) -> DataFrame:
    """The ``k`` payer/receiver age-group pairs with the most transactions."""
    keys = ["payer_age_group", "receiver_age_group"]
    out = scoped_totals(star, ["payer_party", "receiver_party"], keys, scope)
    return top_k(out, "total_transactions", k, keys)


def purpose_mix_by_age(star: Star, scope: Scope = DEFAULT_SCOPE, k: int = 6) -> DataFrame:
    """Snapshot-month transactions per payer age group and purpose, folding small purposes into 'Other'."""
    rows = star_join(star, ["payer_party", "purpose"], _snapshot(scope))
    per_purpose = rows.groupBy("payer_age_group", "purpose").agg(F.sum("txn_count").alias("txn_count"))
    folded = top_k_with_other(
        per_purpose, ["payer_age_group"], "purpose", "txn_count", k, "purpose_group", "total_transactions"
    )
    return folded.select(
        "payer_age_group", "purpose_group", F.col("total_transactions").cast("bigint").alias("total_transactions")
    ).orderBy(
        F.col("payer_age_group").asc_nulls_last(),
        F.col("total_transactions").desc_nulls_last(),
        F.col("purpose_group").asc_nulls_last(),
    )


def top_natures_by_region(star: Star, scope: Scope = DEFAULT_SCOPE, n: int = 4) -> DataFrame:
    """Snapshot-month value per payer region and nature, natures of dense rank n or better."""
    rows = star_join(star, ["payer_region", "nature"], _snapshot(scope))
    sums = _totals(rows, ["payer_region", "nature"], {"total_value_brl": "amount"})
    kept = top_n_per_group(sums, ["payer_region"], "total_value_brl", n)
    return kept.select("payer_region", "nature", "total_value_brl").orderBy(
        F.col("payer_region").asc_nulls_last(),
        F.col("total_value_brl").desc_nulls_last(),
        F.col("nature").asc_nulls_last(),
    )


def usage_patterns(star: Star, scope: Scope = DEFAULT_SCOPE, k: int = 30) -> DataFrame:
    """The ``k`` (payer age group, nature, purpose) combinations with the most transactions."""
    keys = ["payer_age_group", "nature", "purpose"]
    out = scoped_totals(star, ["payer_party", "nature", "purpose"], keys, scope)
    return top_k(out, "total_transactions", k, keys)


def role_comparison(star: Star, scope: Scope = DEFAULT_SCOPE, age_group: str = "30–39") -> DataFrame:
    """Snapshot-month transactions per region for payers and for receivers of one age group.

    Each role uses its own region and age group; both roles are stacked in
    one scan of the joined rows.
    """
    rows = star_join(star, ["payer_party", "receiver_party", "payer_region", "receiver_region"], _snapshot(scope))
    stacked = stack_roles(
        rows,
        {
            REPORT_ROLE_PAYER: {"region": "payer_region", "age_group": "payer_age_group"},
            REPORT_ROLE_RECEIVER: {"region": "receiver_region", "age_group": "receiver_age_group"},
        },
        keep=("txn_count",),
    )
    kept = stacked.where(F.col("age_group") == F.lit(age_group))
    out = _totals(kept, ["region", "role"], {"total_transactions": "txn_count"})
    return out.orderBy(F.col("region").asc_nulls_last(), F.col("role").asc_nulls_last())


def concentration_report(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Shares, dense ranks and running shares per month, role and region in scope."""
    view = regional_concentration(star)
    return (
        view.where(_in_scope(scope))
        .select(
            "period",
            "role",
            "region",
            "value_share",
            "transaction_share",
            "value_rank",
            "transaction_rank",
            "cumulative_value_share",
            "cumulative_transaction_share",
        )
        .orderBy("period", "role", "value_rank", "region")
    )


def regional_flows(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals per payer region and receiver region."""
    keys = ["payer_region", "receiver_region"]
    return scoped_totals(star, keys, keys, scope).orderBy(*keys)


def channel_mix(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals per initiation method."""
    out = scoped_totals(star, ["channel"], ["channel"], scope)
    return out.orderBy(F.col("total_transactions").desc_nulls_last(), F.col("channel").asc_nulls_last())


def quarterly_totals(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals per calendar quarter of the month dimension."""
    return scoped_totals(star, [], ["year", "quarter"], scope).orderBy("year", "quarter")


def average_ticket_by_age(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Average value per transaction per month and payer age group."""
    out = scoped_totals(star, ["payer_party"], ["period", "payer_age_group"], scope)
    ticket = F.when(
        (F.col("total_transactions") == 0) | F.col("total_transactions").isNull() | F.col("total_value_brl").isNull(),
        F.lit(None).cast("double"),
    ).otherwise(F.col("total_value_brl").cast("double") / F.col("total_transactions").cast("double"))
    return out.withColumn("average_ticket", ticket).orderBy("period", "payer_age_group")


def person_type_flows(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals per payer and receiver person type (raw types, null its own group)."""
    keys = ["payer_type", "receiver_type"]
    return scoped_totals(star, ["payer_party", "receiver_party"], keys, scope).orderBy(*keys)


def region_age_profile(star: Star, scope: Scope = DEFAULT_SCOPE, side: str = "payer") -> DataFrame:
    """Transactions per region and age group of one side, with the age group's share of its region."""
    region, age_group = f"{side}_region", f"{side}_age_group"
    out = scoped_totals(star, [f"{side}_party", region], [region, age_group], scope, {"total_transactions": "txn_count"})
    region_total = F.sum("total_transactions").over(Window.partitionBy(region))
    return out.withColumn("region_share", share_of_total(F.col("total_transactions"), region_total)).orderBy(region, age_group)


def interregional_share(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per month, the share of transactions and value whose payer and receiver regions differ."""
    rows = star_join(star, ["payer_region", "receiver_region"], _in_scope(scope))
    cross = ~F.col("payer_region").eqNullSafe(F.col("receiver_region"))
    out = rows.groupBy("period").agg(
        F.sum("txn_count").cast("bigint").alias("total_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_value_brl"),
        F.sum(F.when(cross, F.col("txn_count"))).cast("bigint").alias("cross_transactions"),
        F.sum(F.when(cross, F.col("amount"))).cast("decimal(28,2)").alias("cross_value_brl"),
    )
    return out.withColumns(
        {
            "cross_transaction_share": share_of_total(F.coalesce("cross_transactions", F.lit(0)), "total_transactions"),
            "cross_value_share": share_of_total(F.coalesce("cross_value_brl", F.lit(0)), "total_value_brl"),
        }
    ).orderBy("period")


def top_purposes_per_month(star: Star, scope: Scope = DEFAULT_SCOPE, n: int = 3) -> DataFrame:
    """Purposes of dense rank ``n`` or better by transactions in each month."""
    sums = scoped_totals(star, ["purpose"], ["period", "purpose"], scope, {"total_transactions": "txn_count"})
    kept = top_n_per_group(sums, ["period"], "total_transactions", n, rank_col="purpose_rank")
    return kept.select("period", "purpose", "total_transactions", "purpose_rank").orderBy("period", "purpose_rank", "purpose")


def _monthly_shares(star: Star, attr: str, scope: Scope, measures: dict) -> DataFrame:
    sums = scoped_totals(star, [attr], ["period", attr], scope, measures)
    w = Window.partitionBy("period")
    shares = {}
    if "total_transactions" in measures:
        shares["transaction_share"] = share_of_total(F.col("total_transactions"), F.sum("total_transactions").over(w))
    if "total_value_brl" in measures:
        shares["value_share"] = share_of_total(F.col("total_value_brl"), F.sum("total_value_brl").over(w))
    return sums.withColumns(shares).orderBy("period", attr)


def nature_share_by_month(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each nature's share of the month's transactions and value."""
    return _monthly_shares(star, "nature", scope, TOTALS)


def channel_share_by_month(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each initiation method's share of the month's transactions."""
    return _monthly_shares(star, "channel", scope, {"total_transactions": "txn_count"})


def concentration_index(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Herfindahl index of regional value and count shares per month and role."""
    view = regional_concentration(star).where(_in_scope(scope))
    return (
        view.groupBy("period", "role")
        .agg(
            F.sum(F.col("value_share") * F.col("value_share")).alias("value_hhi"),
            F.sum(F.col("transaction_share") * F.col("transaction_share")).alias("transaction_hhi"),
            F.count(F.lit(1)).alias("regions"),
        )
        .orderBy("period", "role")
    )


def _monthly(star: Star, scope: Scope) -> DataFrame:
    return scoped_totals(star, [], ["period", "year", "month"], scope)


def month_over_month_growth(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly totals with the relative change from the calendar month before.

    The month before is found from the month dimension's year and month and
    looked up by its ``YYYYMM`` text among the in-scope months; the lookup is
    a join of the per-month aggregate (one row per month) to itself.
    """
    months = _monthly(star, scope)
    cur = months.withColumn("_prev", month_before(F.col("year"), F.col("month")))
    prev = months.select(
        F.col("period").alias("_prev"),
        F.col("total_transactions").alias("_prev_tx"),
        F.col("total_value_brl").alias("_prev_value"),
    )
    joined = cur.join(prev, on="_prev", how="left")

    def growth(now, before):
        return F.when(F.col(before).isNull() | (F.col(before) == 0), F.lit(None).cast("double")).otherwise(
            F.col(now).cast("double") / F.col(before).cast("double") - 1.0
        )

    return joined.select(
        "period",
        "total_transactions",
        "total_value_brl",
        growth("total_transactions", "_prev_tx").alias("transaction_growth"),
        growth("total_value_brl", "_prev_value").alias("value_growth"),
    ).orderBy("period")


def channel_growth_by_month(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each initiation method's monthly transactions with the change from the calendar month before.

    A month in which the method does not occur is not bridged: the month
    after it has no change.
    """
    sums = scoped_totals(star, ["channel"], ["period", "year", "month", "channel"], scope, {"total_transactions": "txn_count"})
    before = sums.select(
        F.col("period").alias("_period"), F.col("channel").alias("_channel"), F.col("total_transactions").alias("previous_transactions")
    )
    same = (month_before(F.col("year"), F.col("month")) == F.col("_period")) & F.col("channel").eqNullSafe(F.col("_channel"))
    change = F.col("total_transactions") - F.col("previous_transactions")
    growth = F.when(F.col("previous_transactions") != 0, change.cast("double") / F.col("previous_transactions"))
    return sums.join(before, same, "left").select(
        "period",
        "channel",
        "total_transactions",
        "previous_transactions",
        change.alias("transaction_change"),
        growth.alias("transaction_growth"),
    ).orderBy("period", "channel")


def running_totals(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Cumulative transactions and value from the first month in scope.

    The running window sees the per-month aggregate only (one row per
    month), so its single ordered partition stays tiny at any data size.
    """
    months = scoped_totals(star, [], ["period"], scope)
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumns(
        {
            "cumulative_transactions": F.sum("total_transactions").over(w).cast("bigint"),
            "cumulative_value_brl": F.sum("total_value_brl").over(w).cast("decimal(38,2)"),
        }
    ).orderBy("period")


def volume_anomaly_alerts(star: Star, window_months: int = 6, threshold: float = 3.0) -> DataFrame:
    """Payer-region months whose count departs sharply from the trailing six-month average.

    Only months that read as valid ``YYYYMM`` are used, with no scope
    filter.  A month is judged only when all six preceding calendar months
    are present for its region; mean and population standard deviation come
    from a range window over the month index of the per-region aggregate.
    """
    rows = star_join(star, ["payer_region"], is_valid_month(F.col("period")))
    sums = rows.groupBy("payer_region", "period").agg(F.sum("txn_count").cast("bigint").alias("total_transactions"))
    sums = sums.withColumn("_idx", month_index("period"))
    w = Window.partitionBy("payer_region").orderBy("_idx").rangeBetween(-window_months, -1)
    stats = sums.withColumns(
        {
            "_present": F.count(F.lit(1)).over(w),
            "mean": F.avg("total_transactions").over(w),
            "sd": F.stddev_pop("total_transactions").over(w),
        }
    )
    flagged = stats.where(
        (F.col("_present") == window_months)
        & (F.col("sd") > 0)
        & (F.abs(F.col("total_transactions") - F.col("mean")) > threshold * F.col("sd"))
    )
    return flagged.select(
        "payer_region",
        "period",
        "total_transactions",
        "mean",
        "sd",
        ((F.col("total_transactions") - F.col("mean")) / F.col("sd")).alias("z"),
    ).orderBy("payer_region", "period")


def approx_ticket_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the per-row average ticket, per nature."""
    rows = silver.where((F.col("txn_count") > 0) & F.col("amount").isNotNull())
    ticket = F.col("amount").cast("double") / F.col("txn_count").cast("double")
    return approx_quantiles(rows, ["nature"], ticket, [0.5, 0.9], ["p50", "p90"], accuracy).orderBy("nature")


def approx_pattern_count(star: Star, rsd: float = 0.01) -> DataFrame:
    """Fact rows and an estimate of distinct usage patterns per month (HyperLogLog++)."""
    rows = star_join(star, [])
    ids = ["payer_party_id", "receiver_party_id", "payer_region_id", "receiver_region_id", "nature_id", "purpose_id", "channel_id"]
    return approx_distinct(rows, ["period"], ids, "approx_patterns", rsd).orderBy("period")


def region_flow_stationary_share(star: Star, scope: Scope = DEFAULT_SCOPE, damping: float = 0.85) -> DataFrame:
    """Long-run share of value reaching each region when money keeps following the observed flows."""
    flows = regional_flows(star, scope)
    edges = flows.select(
        F.col("payer_region").alias("src"), F.col("receiver_region").alias("dst"), F.col("total_value_brl").alias("weight")
    )
    shares = stationary_share(edges, damping)
    return shares.select(F.col("node").alias("region"), F.col("s").alias("stationary_share")).orderBy("region")


def volume_forecast(star: Star, scope: Scope = DEFAULT_SCOPE, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the next months' transactions and value per payer region.

    The history is each region's per-month totals over valid ``YYYYMM``
    months in scope; the forecast months follow the region's last month.
    """
    rows = star_join(star, ["payer_region"], _in_scope(scope) & is_valid_month(F.col("period")))
    monthly = rows.groupBy("payer_region", "period").agg(
        F.sum("txn_count").cast("double").alias("transactions"), F.sum("amount").cast("double").alias("value_brl")
    ).withColumn("_idx", month_index("period"))
    fc = linear_trend_forecast(monthly, ["payer_region"], "_idx", ["transactions", "value_brl"], horizon)
    period = F.format_string("%04d%02d", F.floor(F.col("_idx") / 12).cast("int"), (F.pmod(F.col("_idx"), F.lit(12)) + 1).cast("int"))
    return fc.select(
        "payer_region",
        period.alias("period"),
        F.col("step").alias("horizon"),
        "fitted_points",
        F.col("forecast_transactions").alias("forecast_transactions"),
        F.col("forecast_value_brl").alias("forecast_value_brl"),
    ).orderBy("payer_region", "horizon")


def usage_segment_clusters(star: Star, scope: Scope = DEFAULT_SCOPE, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster (payer region, payer age group) segments by their nature, purpose and channel mix."""
    rows = star_join(star, ["payer_region", "payer_party", "nature", "purpose", "channel"], _in_scope(scope))
    segment = ["payer_region", "payer_age_group"]
    assigned, _ = cluster_segments(rows, segment, ["nature", "purpose", "channel"], "txn_count", k, seed)
    totals = rows.groupBy(*segment).agg(F.sum("txn_count").cast("bigint").alias("total_transactions"))
    return assigned.drop("features").join(totals, on=segment, how="inner").orderBy("cluster", *segment)


def age_group_share_by_month(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each payer age group's share of the month's transactions and value."""
    sums = scoped_totals(star, ["payer_party"], ["period", "payer_age_group"], scope)
    w = Window.partitionBy("period")
    return sums.withColumns(
        {
            "transaction_share": share_of_total(F.col("total_transactions"), F.sum("total_transactions").over(w)),
            "value_share": share_of_total(F.col("total_value_brl"), F.sum("total_value_brl").over(w)),
        }
    ).orderBy("period", "payer_age_group")


def regional_flow_matrix_by_month(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals per month, payer region and receiver region, with the share of the month's value."""
    keys = ["period", "payer_region", "receiver_region"]
    sums = scoped_totals(star, ["payer_region", "receiver_region"], keys, scope)
    month_value = F.sum("total_value_brl").over(Window.partitionBy("period"))
    return sums.withColumn("value_share", share_of_total(F.col("total_value_brl"), month_value)).orderBy(*keys)
