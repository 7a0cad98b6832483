"""Cold-start forecasts for series with too little history for the model, using partial pooling.

Demand is log-transformed, which brings the mean close to the median and limits the effect of a
single bulk order. Estimates then use hierarchical shrinkage: pooled sales are the prior for a SKU,
and the SKU estimate plus the store's mean residual is the prior for a series. A series' own history
gains weight with each observation. Every level uses only earlier dates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.demand import last_date, series_window
from larder.operators.keyed import lookup, top_rows
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS, SKU_DAY_KEYS
from larder.storage.scratch import materialize

# Prior weight at each level, as a number of pseudo-observations.
_POOLED_PRIOR = 1
_SKU_PRIOR = 0.5
_STORE_PRIOR = 20
_SERIES_PRIOR = 1
# With no sales history, assume a demand of one unit per observed day.
_INITIAL_LOG_DEMAND = math.log1p(1)
# Just below the log of the largest double, so forecasts cannot overflow.
_MAX_LOG_DEMAND = 709.0


def forecast_warm_up(demand: DataFrame, warm_up: int) -> DataFrame:
    """Forecast the first ``warm_up`` rows of each series in the materialized ``demand`` table.

    A series with at most ``warm_up`` rows also gets a forecast for the day after the table's last
    date, with a null ``demand``. The output includes ``predicted_demand``, the number of earlier
    rows in the series (``history_rows``) and, as a baseline, the ``pooled_mean`` of earlier dates.
    """
    targets = materialize(_build_forecast_targets(demand, warm_up))
    # Next-day rows add no observations, but ensure that each level has a row for that date.
    daily_df = demand.select(*SERIES_DAY_KEYS, "demand")
    daily_df = daily_df.union(
        targets.filter(F.isnull("demand")).select(daily_df.columns)
    )
    daily_df = daily_df.withColumn("level", _log_demand())

    pooled_df = _sum_over_prior_dates(daily_df, [], "level", "demand").select(
        "date",
        _shrink_to_prior("level", F.lit(_INITIAL_LOG_DEMAND), _POOLED_PRIOR).alias(
            "pooled_level"
        ),
        F.coalesce(F.try_divide("demand", "rows"), F.lit(0.0)).alias("pooled_mean"),
    )
    sku_level = _shrink_to_prior("level", F.col("pooled_level"), _SKU_PRIOR).alias(
        "sku_level"
    )
    sku_df = lookup(
        _sum_over_prior_dates(daily_df, ["sku"], "level"), pooled_df, ["date"]
    )
    sku_df = materialize(sku_df.select(*SKU_DAY_KEYS, "pooled_mean", "rows", sku_level))
    residual = F.when(F.col("rows") > 0, F.col("level") - F.col("sku_level"))
    residuals_df = lookup(daily_df, sku_df, SKU_DAY_KEYS).withColumn("excess", residual)
    store_df = _sum_over_prior_dates(residuals_df, ["store_id"], "excess")
    store_effect = _shrink_to_prior("excess", F.lit(0.0), _STORE_PRIOR).alias(
        "store_excess"
    )

    joined_df = lookup(targets, sku_df.drop("rows"), SKU_DAY_KEYS)
    joined_df = lookup(
        joined_df,
        store_df.select("store_id", "date", store_effect),
        ["store_id", "date"],
    )
    log_forecast = _shrink_to_prior(
        "own_level", F.col("sku_level") + F.col("store_excess"), _SERIES_PRIOR
    )
    log_forecast = F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_DEMAND))
    return joined_df.select(
        *SERIES_DAY_KEYS,
        F.col("rows").cast("int").alias("history_rows"),
        "demand",
        "pooled_mean",
        F.expm1(log_forecast).alias("predicted_demand"),
    )


def _log_demand() -> Column:
    """Return ``log1p(demand)``, clipping negative demand (returns) to zero and preserving nulls."""
    return F.log1p(F.when(F.col("demand") < 0, 0.0).otherwise(F.col("demand")))


def _build_forecast_targets(demand: DataFrame, warm_up: int) -> DataFrame:
    """Return rows to forecast, with the count and log-demand sum of their series' earlier rows."""
    initial_df = top_rows(
        demand.select(*SERIES_DAY_KEYS, "demand"), SERIES_KEYS, ["date"], warm_up + 1
    )
    short_series = (
        initial_df.groupBy(SERIES_KEYS).count().filter(F.col("count") <= warm_up)
    )
    next_day_df = short_series.select(
        *SERIES_KEYS, F.date_add(last_date(demand), 1), F.lit(None)
    )
    window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    history_cols = {
        "rows": F.count("*").over(window),
        "own_level": F.sum(_log_demand()).over(window),
    }
    targets = initial_df.union(next_day_df).withColumns(history_cols)
    return targets.filter((F.col("rows") < warm_up) | F.isnull("demand"))


def _sum_over_prior_dates(df: DataFrame, by: Sequence[str], *columns: str) -> DataFrame:
    """Sum ``columns`` and count observations (``rows``) over earlier dates, per key and date.

    Pre-aggregating by date limits each window partition to one row per day, even for hot keys.
    """
    aggs = [
        F.count(columns[0]).alias("rows"),
        *(F.sum(name).alias(name) for name in columns),
    ]
    window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = df.groupBy(*by, "date").agg(*aggs)
    return daily_df.withColumns(
        {name: F.sum(name).over(window) for name in ("rows", *columns)}
    )


def _shrink_to_prior(sum_col: str, prior: Column, prior_weight: float) -> Column:
    return (F.zeroifnull(sum_col) + prior_weight * prior) / (
        F.zeroifnull("rows") + prior_weight
    )
