"""Per-series linear-trend forecasts with Spark's regression aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linear_trend_forecast(
    series: DataFrame,
    by: Sequence[str],
    t: str,
    measures: Sequence[str],
    horizon: int = 3,
) -> DataFrame:
    """Least-squares line per series and measure, extended ``horizon`` steps past the end of the whole history.

    ``series`` holds one row per (``by``, ``t``) with numeric measures.
    Slopes and intercepts come from the ``regr_slope``/``regr_intercept``
    aggregates, so fitting is one partially aggregated shuffle; a series
    with a single point is forecast flat at its value.  Output: ``by``,
    ``step`` (1..horizon), ``t`` of the forecast, ``fitted_points`` and one
    ``forecast_<measure>`` column per measure.
    """
    x = F.col(t).cast("double")
    aggs = [F.max(t).alias("_last"), F.count(F.lit(1)).alias("fitted_points")]
    for m in measures:
        y = F.col(m).cast("double")
        aggs += [
            F.regr_slope(y, x).alias(f"_b_{m}"),
            F.regr_intercept(y, x).alias(f"_a_{m}"),
            F.avg(y).alias(f"_mean_{m}"),
        ]
    everything = Window.partitionBy()
    fits = series.groupBy(*by).agg(*aggs).withColumn("_last", F.max("_last").over(everything))
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future = (F.col("_last") + F.col("step")).alias(t)
    cols = [*by, "step", future, "fitted_points"]
    for m in measures:
        line = F.col(f"_a_{m}") + F.col(f"_b_{m}") * (F.col("_last") + F.col("step")).cast("double")
        cols.append(F.coalesce(line, F.col(f"_mean_{m}")).alias(f"forecast_{m}"))
    return steps.select(*cols)
