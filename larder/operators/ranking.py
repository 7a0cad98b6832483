"""Exact global and per-group ranks and quantiles that avoid single-partition bottlenecks."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from larder.storage.scratch import materialize

# With this resolution, values up to a million fall into 3,600 buckets, and all doubles of either
# sign into 364,000.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_REFINEMENT = 4096


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return linearly interpolated quantiles of the non-null values, or None if there are none.

    Spark's ``percentile`` collects every distinct value in one task. This instead builds a
    histogram of bounded size, and rescans a bucket at a finer resolution only if it contains a
    target rank and more than one distinct value. Unit counts need a single scan.
    """
    value = F.col("value")
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    histogram = _build_histogram(
        values, F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    )
    count = sum(bucket.rows for bucket in histogram)
    if count == 0:
        return None

    @cache
    def refine_bucket(low: float, high: float) -> list[Row]:
        bucket_df = values.filter(value.between(low, high))
        return _build_histogram(
            bucket_df, (value - low) / (high - low) * _BUCKETS_PER_REFINEMENT
        )

    def get_value_at_rank(rank: int) -> float:
        bucket, rank = find_rank_bucket(histogram, rank)
        while rank > 0 and bucket.low < bucket.high:
            bucket, rank = find_rank_bucket(
                refine_bucket(bucket.low, bucket.high), rank
            )
        return bucket.low

    def compute_quantile(probability: float) -> float:
        rank = probability * (count - 1)
        lower = get_value_at_rank(math.floor(rank))
        upper = get_value_at_rank(math.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    return [compute_quantile(probability) for probability in probabilities]


def _build_histogram(values: DataFrame, scaled_value: Column) -> list[Row]:
    """Count values per ``floor(scaled_value)``, which must be non-decreasing in ``value``."""
    buckets = values.groupBy(F.floor(scaled_value)).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sorted(buckets.collect(), key=lambda bucket: bucket.low)


def find_rank_bucket(buckets: Sequence[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket and offset of ``rank``, given sorted buckets with a ``rows`` count."""
    for bucket in buckets:
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise IndexError("the rank lies beyond the last bucket")


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must form a unique key.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Range boundaries are randomly sampled, so the data is materialized before counting.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.count("*"), F.min(name)).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    preceding_rows = 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    return partitioned.withColumn(
        name, F.col(name) + F.get(F.lit(offsets), "_range")
    ).drop("_range")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add each group's exclusive running sum of weights as ``before``, and its sum as ``total``.

    Without ``weight_col`` every row has weight 1, so ``before`` is a zero-based index within the
    group. ``order_by`` must be unique within a group. Null is a valid group key.

    This is a segmented prefix sum. The data is range-partitioned by group and sort key, so a large
    group spans many partitions. Each segment is summed independently, then offset by the totals of
    the preceding segments. Range boundaries are randomly sampled, so the data is materialized first.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_segment", F.struct("_range", *by))

    window = Window.partitionBy(*(F.col("_segment")[name] for name in by))
    segment_totals = partitioned.groupBy("_segment").agg(F.sum(weight).alias("units"))
    offsets = segment_totals.select(
        "_segment",
        _exclusive_running_sum(F.col("units"), window.orderBy("_segment._range")).alias(
            "before"
        ),
        F.sum("units").over(window).alias("total"),
    )
    local_sum = _exclusive_running_sum(
        weight, Window.partitionBy("_segment").orderBy(*order_by)
    )
    result = partitioned.join(offsets, "_segment").withColumn(
        "before", F.col("before") + local_sum
    )
    return result.drop("_segment", "_range")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def rank_distinct_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with their rank ranges in ascending order.

    Each ``value`` spans ``first_rank`` to ``last_rank``; a group's ranks run from 0 to ``top_rank``.
    Duplicates are aggregated before the sort, so even a heavily skewed value is a single row.
    """
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    value_counts = values.groupBy(*by, "value").agg(F.count("*").alias("rows"))
    return with_running_totals(value_counts, by, ["value"], "rows").select(
        *by,
        "value",
        F.col("before").alias("first_rank"),
        (F.col("before") + F.col("rows") - 1).alias("last_rank"),
        (F.col("total") - 1).alias("top_rank"),
    )


def exact_quantiles_by_group(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` as a ``quantiles`` array per group with non-null values."""

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("first_rank"), F.col("last_rank")), F.col("value")
            )
        )

    def compute_quantile(probability: float) -> Column:
        rank = F.col("top_rank") * float(probability)
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    groups = rank_distinct_values(df, by, column).groupBy(*by, "top_rank")
    return groups.agg(
        F.array(*map(compute_quantile, probabilities)).alias("quantiles")
    ).drop("top_rank")
