"""Split rows chronologically into training and test sets."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.ranking import (
    find_rank_bucket,
    with_row_index,
    with_running_totals,
)
from larder.schemas import SERIES_KEYS


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split of rows ordered by date, store and SKU.

    Attributes:
        is_train: The predicate that selects the training rows.
        first_test_date: The date of the first test row, or None if the input is empty.
        train_rows: The number of training rows.
        test_rows: The number of test rows.
    """

    is_train: Column
    first_test_date: datetime.date | None
    train_rows: int
    test_rows: int


def time_split(df: DataFrame, train_fraction: float) -> TimeSplit:
    """Split after the first ``floor(train_fraction * n)`` rows, possibly within a date.

    To avoid a global sort, daily row counts locate the cutoff date and only that date's keys are
    ranked. The result is a predicate that Spark pushes down to the scan.
    """
    daily_counts = sorted(df.groupBy("date").agg(F.count("*").alias("rows")).collect())
    total_rows = sum(day.rows for day in daily_counts)
    if total_rows == 0:
        return TimeSplit(F.lit(False), None, 0, 0)
    train_rows = int(total_rows * train_fraction)
    cutoff_day, rank = find_rank_bucket(daily_counts, train_rows)

    date = F.col("date")
    store = F.col("store_id")
    sku = F.col("sku")
    ranked = with_row_index(
        df.filter(date == cutoff_day.date).select(*SERIES_KEYS), SERIES_KEYS, "rank"
    )
    [cutoff] = ranked.filter(F.col("rank") == rank).collect()
    is_earlier_series = (store < cutoff.store_id) | (
        (store == cutoff.store_id) & (sku < cutoff.sku)
    )
    is_train = (date < cutoff_day.date) | (
        (date == cutoff_day.date) & is_earlier_series
    )
    return TimeSplit(is_train, cutoff_day.date, train_rows, total_rows - train_rows)


def time_split_by_group(
    df: DataFrame, by: Sequence[str], train_fraction: float
) -> DataFrame:
    """Add ``is_train`` from a per-group :func:`time_split`, and the group size as ``group_rows``."""
    ranked = with_running_totals(df, by, ["date", *SERIES_KEYS]).withColumnRenamed(
        "total", "group_rows"
    )
    is_train = F.col("before") < F.floor(F.col("group_rows") * train_fraction)
    return ranked.withColumn("is_train", is_train).drop("before")
