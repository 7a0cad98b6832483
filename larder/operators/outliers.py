"""Detect and remove outliers in daily demand.

Pooled methods scan their input to compute bounds and again to filter, so pass a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.keyed import lookup
from larder.operators.ranking import exact_quantiles, exact_quantiles_by_group
from larder.schemas import SERIES_KEYS
from larder.settings import DemandSettings, OutlierMethod

_QUARTILES = [0.25, 0.75]
_DEFAULT_OUTLIER_FACTOR = DemandSettings.outlier_factor


def _compute_iqr_fences(q1, q3, factor: float):
    """Return the bounds ``factor`` IQRs below ``q1`` and above ``q3``, for numbers or columns."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def iqr_bounds(
    demand: DataFrame, factor: float = _DEFAULT_OUTLIER_FACTOR
) -> tuple[float, float] | None:
    """Return IQR bounds from exact quartiles pooled over all series, or None for empty input."""
    quartiles = exact_quantiles(demand, "demand", _QUARTILES)
    return _compute_iqr_fences(*quartiles, factor) if quartiles else None


def zscore_bounds(
    demand: DataFrame, factor: float = _DEFAULT_OUTLIER_FACTOR
) -> tuple[float, float] | None:
    """Return the pooled mean +/- ``factor`` standard deviations, or None if there is no variance."""
    mean, stddev = demand.agg(F.avg("demand"), F.stddev_samp("demand")).first()
    return (mean - factor * stddev, mean + factor * stddev) if stddev else None


def remove_outliers(
    demand: DataFrame,
    method: OutlierMethod = OutlierMethod.IQR,
    factor: float = _DEFAULT_OUTLIER_FACTOR,
) -> DataFrame:
    """Keep rows whose demand is within the pooled bounds (inclusive)."""
    bounds_funcs = {OutlierMethod.IQR: iqr_bounds, OutlierMethod.ZSCORE: zscore_bounds}
    bounds = bounds_funcs[OutlierMethod(method)](demand, factor)
    return demand.filter(F.col("demand").between(*bounds)) if bounds else demand


def remove_outliers_by_group(
    demand: DataFrame,
    by: Sequence[str],
    method: OutlierMethod = OutlierMethod.IQR,
    factor: float = _DEFAULT_OUTLIER_FACTOR,
) -> DataFrame:
    """Filter like :func:`remove_outliers`, with bounds per group, such as one site's batch."""
    if OutlierMethod(method) == OutlierMethod.IQR:
        quartiles_df = exact_quantiles_by_group(demand, by, "demand", _QUARTILES)
        low, high = _compute_iqr_fences(
            F.col("quantiles")[0], F.col("quantiles")[1], factor
        )
        bounds_df = quartiles_df.select(*by, low.alias("low"), high.alias("high"))
    else:
        margin = F.nullif(F.stddev_samp("demand"), F.lit(0.0)) * factor
        low = F.avg("demand") - margin
        high = F.avg("demand") + margin
        bounds_df = demand.groupBy(*by).agg(low.alias("low"), high.alias("high"))
    is_inlier = F.col("low").isNull() | F.col("demand").between(
        F.col("low"), F.col("high")
    )
    return lookup(demand, bounds_df, by).filter(is_inlier).drop("low", "high")


def flag_outliers_per_series(
    demand: DataFrame, factor: float = _DEFAULT_OUTLIER_FACTOR
) -> DataFrame:
    """Flag outliers using per-series IQR bounds, so consistently high demand is not flagged."""
    quartiles = F.percentile("demand", _QUARTILES).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    low, high = _compute_iqr_fences(
        F.col("quartiles")[0], F.col("quartiles")[1], factor
    )
    return (
        demand.withColumn("quartiles", quartiles)
        .withColumns({"low_bound": low, "high_bound": high})
        .withColumn("is_outlier", ~F.col("demand").between(low, high))
        .drop("quartiles")
    )


def approximate_iqr_bounds(
    demand: DataFrame,
    factor: float = _DEFAULT_OUTLIER_FACTOR,
    relative_error: float = 0.0001,
) -> DataFrame:
    """Return one row with approximate quartiles, their IQR bounds and the exact outlier count."""
    quartiles = demand.approxQuantile("demand", _QUARTILES, relative_error) or [
        None,
        None,
    ]
    q1, q3 = (F.lit(quartile).cast("double") for quartile in quartiles)
    low, high = _compute_iqr_fences(q1, q3, factor)
    summary_df = demand.agg(
        F.count("*").alias("demand_rows"),
        q1.alias("q1"),
        q3.alias("q3"),
        low.alias("low_bound"),
        high.alias("high_bound"),
        F.count_if(~F.col("demand").between(low, high)).alias("outlier_rows"),
    )
    return summary_df.filter(F.col("demand_rows") > 0)
