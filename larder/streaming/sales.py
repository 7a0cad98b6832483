"""Streaming jobs that maintain tables derived from sale lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import utc_day, utc_hour
from larder.operators.cleaning import standardize
from larder.operators.demand import has_series_keys_and_date
from larder.operators.features import (
    history_columns,
    get_latest_rows,
    build_next_history_features,
)
from larder.operators.upserts import add_unseen
from larder.schemas import SALES, SERIES_KEYS, SERIES_DAY_KEYS, build_ddl
from larder.settings import FeatureSpec
from larder.storage.store import Commit, Table
from larder.streaming.repeats import (
    SALE_LINES,
    update_daily_demand,
    stream_valid_sale_lines,
)
from larder.streaming.runner import Pace, StreamJob

_SPEC = FeatureSpec()

CLEAN_SALES = Table("sales", build_ddl(SALES.columns), dated_by="date")
QUARANTINE = Table("quarantine", build_ddl(SALES.columns), dated_by="date")
DAILY_DEMAND = Table(
    "daily_demand",
    f"{build_ddl(SERIES_DAY_KEYS)}, demand double, lines bigint",
    key=SERIES_DAY_KEYS,
)
LAST_DAYS = Table(
    "last_days",
    f"{build_ddl(SERIES_KEYS)}, days array<struct<date: date, demand: double>>",
    key=SERIES_KEYS,
)
RECENT_DEMAND = Table(
    "recent_demand",
    ", ".join(
        [
            build_ddl(SERIES_KEYS),
            "last_date date",
            *(f"{name} double" for name in history_columns(_SPEC)),
        ]
    ),
    key=SERIES_KEYS,
)
HOURLY_INTAKE = Table(
    "hourly_intake",
    "hour_start timestamp, lines bigint, unusable_lines bigint, late_lines bigint, "
    "max_delay_days int",
    key=["hour_start"],
)


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append new cleaned lines to ``sales``, or to ``quarantine`` if date, store or SKU is missing."""
    job = StreamJob(spark, data_dir, output_dir, pace)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        add_unseen(
            job.store, commit, CLEAN_SALES, batch_df.filter(has_series_keys_and_date())
        )
        add_unseen(
            job.store, commit, QUARANTINE, batch_df.filter(~has_series_keys_and_date())
        )

    job.run(
        standardize(job.read(SALES.raw_table)), process_batch, [CLEAN_SALES, QUARANTINE]
    )
    return job.store.read(CLEAN_SALES)


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert ``daily_demand``. Late lines count toward their sale date; duplicates are ignored."""
    job = StreamJob(spark, data_dir, output_dir, pace)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.merge(DAILY_DEMAND, update_daily_demand(job.store, commit, batch_df))

    job.run(stream_valid_sale_lines(job), process_batch, [SALE_LINES, DAILY_DEMAND])
    return job.store.read(DAILY_DEMAND)


def stream_recent_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each series' latest lag and rolling features in ``recent_demand`` for scoring.

    Daily rows are never deleted, so a day that has left a series' lookback window cannot re-enter
    it. Each micro-batch therefore only needs to read back the days in that window.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates = update_daily_demand(job.store, commit, batch_df).select(
            *SERIES_DAY_KEYS, "demand"
        )
        changed = commit.write("revised_days", updates)
        history = job.store.read(
            LAST_DAYS, matching=changed.select(SERIES_KEYS).distinct()
        )
        unchanged = history.select(*SERIES_KEYS, F.inline("days")).join(
            changed, SERIES_DAY_KEYS, "left_anti"
        )
        recent_days = get_latest_rows(unchanged.unionByName(changed), _SPEC.reach)
        new_history = recent_days.groupBy(SERIES_KEYS).agg(
            F.collect_list(F.struct("date", "demand")).alias("days")
        )
        merged_days = commit.merge(LAST_DAYS, new_history).select(
            *SERIES_KEYS, F.inline("days")
        )
        commit.merge(RECENT_DEMAND, build_next_history_features(merged_days, _SPEC))

    job.run(
        stream_valid_sale_lines(job),
        process_batch,
        [SALE_LINES, LAST_DAYS, RECENT_DEMAND],
    )
    return job.store.read(RECENT_DEMAND)


def stream_intake_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count raw, invalid and late lines per UTC hour of arrival in ``hourly_intake``."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    received_at = F.col("received_at")
    delay_days = F.datediff(utc_day(received_at), "date")
    sale_lines = standardize(job.read(SALES.raw_table))
    hourly_metrics = sale_lines.groupBy(utc_hour(received_at).alias("hour_start")).agg(
        F.count("*").alias("lines"),
        F.count_if(~has_series_keys_and_date()).alias("unusable_lines"),
        F.count_if(delay_days > 0).alias("late_lines"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return job.maintain(HOURLY_INTAKE, hourly_metrics)
