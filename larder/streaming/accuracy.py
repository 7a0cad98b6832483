"""Incremental forecast accuracy over the sales and external forecast streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.accuracy import compute_accuracy
from larder.operators.demand import collect_distinct_dates
from larder.operators.keyed import estimate_num_partitions
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS, build_ddl
from larder.sources.forecast_service import (
    RECENCY_COLUMNS,
    filter_advance_forecasts,
    extract_forecast_points,
)
from larder.sources.tables import FORECAST_RESPONSES
from larder.storage.store import Commit, Table
from larder.streaming.repeats import (
    SALE_LINES,
    update_daily_demand,
    stream_valid_sale_lines,
)
from larder.streaming.runner import Pace, StreamJob

_STORE_WEEK = ["store_id", "week_start"]

# A day is stored as soon as it has either demand or a forecast. ``newest`` structs sort by recency,
# so the maximum is the latest forecast.
FORECAST_DAYS = Table(
    "forecast_days",
    f"{build_ddl(SERIES_DAY_KEYS)}, week_start date, demand double, "
    "newest struct<requested_at: timestamp, request_id: bigint, position: int, forecast: double>",
    key=[*SERIES_DAY_KEYS, "week_start"],
    dated_by="week_start",
)
WEEKLY_ACCURACY = Table(
    "weekly_accuracy",
    "store_id string, week_start date, days bigint, wape double, bias double",
    key=_STORE_WEEK,
)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each store's ``weekly_accuracy``, updating it for late sales and newer forecasts.

    Both streams share a key, so storing a day's demand and latest forecast in one row avoids a
    stream-stream join. Each batch reads only the weeks it affects.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    store = job.store
    week_start = F.trunc("date", "week").alias("week_start")

    def update_accuracy(batch: DataFrame, commit: Commit) -> None:
        weeks = collect_distinct_dates(batch.select(week_start), "week_start")
        is_sale = F.col("newest").isNull()
        demand = update_daily_demand(store, commit, batch.filter(is_sale))
        updates = demand.select(
            *SERIES_DAY_KEYS, F.col("demand").alias("new_demand")
        ).unionByName(
            batch.filter(~is_sale).select(*SERIES_DAY_KEYS, "newest"),
            allowMissingColumns=True,
        )
        existing_days = store.read(FORECAST_DAYS, dates=weeks)
        merged_days = (
            updates.select("*", week_start, F.lit(True).alias("is_touched"))
            .unionByName(existing_days, allowMissingColumns=True)
            .repartition(
                estimate_num_partitions(spark, batch.count() + existing_days.count()),
                *SERIES_KEYS,
            )
            .groupBy(*FORECAST_DAYS.key)
            .agg(
                F.coalesce(F.max("new_demand"), F.max("demand")).alias("demand"),
                F.max("newest").alias("newest"),
                F.bool_or("is_touched").alias("is_touched"),
            )
        )
        affected_keys = commit.merge(
            FORECAST_DAYS, merged_days.filter("is_touched")
        ).select(_STORE_WEEK)
        current_days = store.read(
            FORECAST_DAYS, commit, matching=affected_keys.distinct(), dates=weeks
        )
        matched_days = current_days.select(
            *_STORE_WEEK, "demand", "newest.forecast"
        ).dropna()
        commit.merge(WEEKLY_ACCURACY, compute_accuracy(matched_days, _STORE_WEEK))

    forecasts = filter_advance_forecasts(
        extract_forecast_points(job.read(FORECAST_RESPONSES))
    ).select(*SERIES_DAY_KEYS, F.struct(*RECENCY_COLUMNS, "forecast").alias("newest"))
    sales_and_forecasts = stream_valid_sale_lines(job).unionByName(
        forecasts, allowMissingColumns=True
    )
    job.run(
        sales_and_forecasts,
        update_accuracy,
        [SALE_LINES, FORECAST_DAYS, WEEKLY_ACCURACY],
    )
    return store.read(WEEKLY_ACCURACY)
