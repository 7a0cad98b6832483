"""Hierarchical forecasting: forecast groups and their members separately, then reconcile them."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.operators.keyed import lookup
from larder.settings import ModelSettings


def compute_weekday_forecast(
    demand: DataFrame,
    keys: Sequence[str],
    forecast_date: datetime.date,
    lookback_weeks: int = ModelSettings.weekday_weeks,
) -> DataFrame:
    """Compute each key's ``base_forecast`` and ``variance`` from the weeks before ``forecast_date``.

    Missing days count as zero demand. The forecast blends the overall mean with the same-weekday
    mean, weighted by the share of their difference not explained by noise. Large groups therefore
    follow their weekly seasonality, while sparse series stay close to their mean.
    """
    lookback_days = 7 * lookback_weeks
    age_days = F.datediff(F.lit(forecast_date).cast("date"), "date")
    recent_demand = F.when(age_days.between(1, lookback_days), F.col("demand"))
    stats_df = demand.groupBy(*keys).agg(
        (total(recent_demand) / lookback_days).alias("mean"),
        (total(recent_demand * recent_demand) / lookback_days).alias("mean_square"),
        (total(F.when(age_days % 7 == 0, recent_demand)) / lookback_weeks).alias(
            "weekday_mean"
        ),
    )
    mean = F.col("mean")
    variance = F.greatest(F.col("mean_square") - mean * mean, F.lit(0.0))
    delta = F.col("weekday_mean") - mean
    weight = F.coalesce(
        F.try_divide(delta * delta, delta * delta + variance / lookback_weeks),
        F.lit(0.0),
    )
    return stats_df.select(
        *keys,
        F.greatest(mean + weight * delta, F.lit(0.0)).alias("base_forecast"),
        variance.alias("variance"),
    )


def reconcile_forecasts(
    members: DataFrame, groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return both levels with a ``reconciled_forecast``, such that members sum to their group.

    Both inputs need a ``base_forecast`` and its error ``variance``, from any method. Weighted least
    squares distributes the difference between a group's forecast and its members' total in
    proportion to the variances, so the least certain forecasts are adjusted most. Member forecasts
    are clipped at zero, and the group forecast is set to their sum.
    """
    base_forecast = F.col("base_forecast")
    variance = F.col("variance")
    signed_df = groups.select(*by, base_forecast.alias("gap"), variance).unionByName(
        members.select(*by, (-base_forecast).alias("gap"), variance)
    )
    rates_df = signed_df.groupBy(*by).agg(
        F.try_divide(F.sum("gap"), F.sum(variance)).alias("rate")
    )
    adjusted_df = (
        lookup(members, rates_df, by, {"rate": 0.0})
        .withColumn(
            "reconciled_forecast",
            F.greatest(base_forecast + F.col("rate") * variance, F.lit(0.0)),
        )
        .drop("rate")
    )
    totals_df = adjusted_df.groupBy(*by).agg(
        F.sum("reconciled_forecast").alias("reconciled_forecast")
    )
    return adjusted_df.unionByName(
        lookup(groups, totals_df, by), allowMissingColumns=True
    )
