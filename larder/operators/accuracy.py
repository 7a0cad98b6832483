"""Join demand with forecasts and compute error metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.metrics import bias, wape
from larder.operators.keyed import lookup
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS

MAX_HISTOGRAM_BINS = 30


def attach_forecast(
    demand: DataFrame, forecast: DataFrame | float | Callable[[Column], Column]
) -> DataFrame:
    """Add a ``forecast`` column, defaulting to 0 where missing, and a ``has_forecast`` flag.

    Args:
        demand: Daily demand.
        forecast: A constant, a function of the date column, or a DataFrame with a ``forecast``
            column. A DataFrame is joined on whichever of store, SKU and date it contains, and must
            be unique on those keys.
    """
    if isinstance(forecast, DataFrame):
        join_keys = [key for key in SERIES_DAY_KEYS if key in forecast.columns]
        forecast_df = forecast.select(*join_keys, "forecast")
        # Neither side is skewed on the full key, and a plain join reuses their partitioning.
        is_full_key = join_keys == SERIES_DAY_KEYS
        with_forecast = (
            demand.join(forecast_df, join_keys, "left")
            if is_full_key
            else lookup(demand, forecast_df, join_keys)
        )
    else:
        forecast_expr = (
            forecast(F.col("date")) if callable(forecast) else F.lit(forecast)
        )
        with_forecast = demand.withColumn("forecast", forecast_expr)
    raw_forecast = F.col("forecast").cast("double")
    return with_forecast.withColumns(
        {
            "forecast": F.coalesce(raw_forecast, F.lit(0.0)),
            "has_forecast": raw_forecast.isNotNull(),
        }
    )


def compute_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the day count, total absolute error, WAPE and bias of the forecast per group."""
    actual = F.col("demand")
    predicted = F.col("forecast")
    return predictions.groupBy(*by).agg(
        F.count("*").alias("days"),
        F.sum(F.abs(predicted - actual)).alias("absolute_error"),
        wape(actual, predicted).alias("wape"),
        bias(actual, predicted).alias("bias"),
    )


def accuracy_by_level(predictions: DataFrame, **levels: Column) -> DataFrame:
    """Run :func:`compute_accuracy` by ``level`` and ``member`` for all groupings in one pass."""
    level_cols = [member.alias(level) for level, member in levels.items()]
    unpivoted = predictions.unpivot(
        ["demand", "forecast"], level_cols, "level", "member"
    )
    return compute_accuracy(unpivoted, ["level", "member"]).drop("absolute_error")


def horizon_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute error metrics and prediction interval coverage by method and horizon."""
    demand = F.col("demand")
    lower = F.col("lower")
    upper = F.col("upper")
    interval_count = F.count_if(lower.isNotNull() & upper.isNotNull())
    return predictions.groupBy("method", "horizon").agg(
        F.count("*").alias("points"),
        wape(demand, F.col("forecast")).alias("wape"),
        bias(demand, F.col("forecast")).alias("bias"),
        interval_count.alias("bounded_points"),
        F.try_divide(F.count_if(demand.between(lower, upper)), interval_count).alias(
            "coverage"
        ),
    )


def baseline_accuracy(
    features: DataFrame,
    is_train: Column,
    baseline_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate ``baseline_cols`` and each series' ``train_mean`` as forecasts on the test set."""
    train_mean = F.avg(F.when(is_train, F.col("demand"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    test_df = features.withColumn(
        "train_mean", F.coalesce(train_mean, F.lit(0))
    ).filter(~is_train)
    predictions = test_df.unpivot(
        [*by, "demand"], [*baseline_cols, "train_mean"], "baseline", "forecast"
    )
    return compute_accuracy(predictions, [*by, "baseline"]).drop("absolute_error")


def daily_comparison(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``actual`` and ``predicted`` demand per date over the same rows, counted in ``skus``."""
    return predictions.groupBy(*by, "date").agg(
        F.count("*").alias("skus"),
        F.sum("demand").alias("actual"),
        F.sum("forecast").alias("predicted"),
    )


def error_histogram(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build an equal-width histogram of demand minus forecast per group, including empty bins.

    Each group gets one bin per two rows, up to 30. Bins include their lower edge, and the last bin
    also includes its upper edge. ``predictions`` is scanned twice, so materialize it first.
    """
    error = F.col("error")
    low = F.col("low")
    high = F.col("high")
    bins = F.col("bins")
    errors = predictions.select(
        *by, (F.col("demand") - F.col("forecast")).alias("error")
    )
    target_bins = F.least(F.floor(F.count("*") / 2), F.lit(MAX_HISTOGRAM_BINS)).cast(
        "int"
    )
    ranges = errors.groupBy(*by).agg(
        F.min(error).alias("low"),
        F.max(error).alias("high"),
        F.when(F.min(error) < F.max(error), target_bins).otherwise(1).alias("bins"),
        F.avg(error).alias("mean_error"),
    )

    def get_bin_edge(bin_idx: Column) -> Column:
        return F.when(bin_idx < bins, low + (high - low) * bin_idx / bins).otherwise(
            high
        )

    if by:
        with_range = lookup(errors, ranges, by)
    else:
        global_range = ranges.select(F.struct("*")).scalar()
        with_range = errors.withColumn("range", global_range).select("error", "range.*")
    # Compare directly with the nearest edge so bin assignments agree with the reported edges.
    nearest_edge = F.coalesce(
        F.rint(F.try_divide(error - low, high - low) * bins), F.lit(0)
    )
    bin_idx = F.least(
        nearest_edge - (error < get_bin_edge(nearest_edge)).cast("int"), bins - 1
    )
    counts = with_range.groupBy(*by, bin_idx.cast("int").alias("bin")).agg(
        F.count("*").alias("errors")
    )
    all_bins = F.explode(F.sequence(F.lit(0), bins - 1))
    bin_grid = ranges.filter(low.isNotNull()).withColumn("bin", all_bins)
    return lookup(bin_grid, counts, [*by, "bin"], {"errors": 0}).select(
        *by,
        "bin",
        get_bin_edge(F.col("bin")).alias("bin_low"),
        get_bin_edge(F.col("bin") + 1).alias("bin_high"),
        "errors",
        "mean_error",
    )
