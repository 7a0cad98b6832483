"""Correct censored demand: on stockout days, sales reflect available supply, not true demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.demand import series_window
from larder.operators.keyed import lookup, lookup_by_group
from larder.schemas import SERIES_DAY_KEYS, SKU_DAY_KEYS
from larder.settings import CensoringMethod

_DEFAULT_WINDOW = 7


def flag_censored(
    demand: DataFrame,
    daily_stock: DataFrame,
    join_keys: Sequence[str] = SKU_DAY_KEYS,
    series: DataFrame | None = None,
) -> DataFrame:
    """Add a ``censored`` flag for stockout days. Days without a stock count are uncensored.

    If demand is already sorted by series, pass the ``series`` table to avoid reshuffling it. Each
    series then gets an array of its SKU's stockout dates, which stays small because it is bounded
    by the number of calendar days.
    """
    stockouts = daily_stock.filter("stockout").select(
        *join_keys, F.lit(True).alias("censored")
    )
    if series is None:
        return lookup(demand, stockouts, join_keys, {"censored": False})
    product_keys = [key for key in join_keys if key != "date"]
    stockout_dates = stockouts.groupBy(*product_keys).agg(
        F.collect_list("date").alias("_sold_out")
    )
    is_censored = F.array_contains("_sold_out", F.col("date")).eqNullSafe(True)
    with_stockouts = lookup_by_group(demand, series, stockout_dates, product_keys)
    return with_stockouts.withColumn("censored", is_censored).drop("_sold_out")


def exclude_censored(flagged_df: DataFrame) -> DataFrame:
    """Drop the censored days."""
    return flagged_df.filter(~F.col("censored"))


def impute_censored(
    flagged_df: DataFrame,
    window_size: int = _DEFAULT_WINDOW,
    uncensored_only: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Impute censored demand with the series' rolling mean over the last ``window_size`` rows.

    The window includes the current row and uses only observed values, never imputed ones. The
    original demand is kept in ``observed``. With ``uncensored_only``, censored rows are excluded
    from the mean; if no rows remain, the day's demand is unchanged.
    """
    observed = F.col("demand")
    estimate = _imputed_demand(window_size, uncensored_only, by)
    return flagged_df.select(
        *by,
        *SERIES_DAY_KEYS,
        observed.alias("observed"),
        "censored",
        estimate.alias("demand"),
    )


def _imputed_demand(
    window_size: int, uncensored_only: bool, by: Sequence[str]
) -> Column:
    observed = F.col("demand")
    is_censored = F.col("censored")
    eligible_demand = F.when(~is_censored, observed) if uncensored_only else observed
    rolling_mean = F.avg(eligible_demand).over(
        series_window(by).rowsBetween(1 - window_size, 0)
    )
    return F.coalesce(F.when(is_censored, rolling_mean), observed)


def correct_censored(
    flagged_df: DataFrame, method: CensoringMethod, by: Sequence[str] = ()
) -> DataFrame:
    """Apply the given censoring method to flagged demand, preserving its columns."""
    match CensoringMethod(method):
        case CensoringMethod.FLAG_ONLY:
            return flagged_df
        case CensoringMethod.EXCLUDE:
            return exclude_censored(flagged_df)
        case CensoringMethod.IMPUTE:
            return flagged_df.withColumn(
                "demand", _imputed_demand(_DEFAULT_WINDOW, uncensored_only=False, by=by)
            )


def summarize_lost_demand(
    imputed_df: DataFrame, by: Sequence[str] = ("sku",)
) -> DataFrame:
    """Summarize the stockout rate and lost sales (imputed demand above units sold) per group."""
    total_days = F.count("*")
    censored_days = F.count_if("censored")
    return imputed_df.groupBy(*by).agg(
        total_days.alias("series_days"),
        censored_days.alias("censored_days"),
        F.try_divide(censored_days, total_days).alias("censored_share"),
        F.sum("observed").alias("observed_units"),
        F.sum(F.greatest(F.col("demand") - F.col("observed"), F.lit(0.0))).alias(
            "hidden_units"
        ),
    )
