"""Skew-tolerant joins and other per-key operations."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for an in-memory sort or aggregation of ``rows`` rows.

    Spark sizes partitions by compressed bytes, which can mean tens of millions of rows per task.
    With nearly unique keys, map-side aggregation holds them all without reducing the shuffle.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(parallelism, math.ceil(rows / _MAX_ROWS_PER_TASK), 1)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left join ``table``, which must be unique on ``keys``, preserving the row count.

    Null keys never match, and ``defaults`` fill null values. There is no broadcast hint: adaptive
    query execution (AQE) broadcasts ``table`` if it is small at runtime, and otherwise splits
    skewed partitions across tasks.

    Skew join optimization applies only when both sides read directly from a shuffle, but ``table``
    is usually an aggregate whose partitioning a plain equi-join would reuse. A null-safe join
    hashes different expressions, which forces a separate shuffle after the aggregation.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    table = table.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    filled_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in (defaults or {}).items()
    }
    return (
        rows.join(table, condition, "left")
        .drop(*key_aliases.values())
        .withColumns(filled_cols)
    )


def lookup_all(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Full outer join ``tables`` on their shared keys, then apply a single :func:`lookup`.

    Chained lookups on the same keys would reuse the first join's partitioning, which disables skew
    join optimization for both joins.
    """
    merged_df = reduce(lambda left, right: left.join(right, list(keys), "full"), tables)
    return lookup(rows, merged_df, keys, defaults)


def lookup_by_group(
    rows: DataFrame,
    groups: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply :func:`lookup` once per window partition and join the result back to ``rows``.

    ``groups`` must list each window partition key in ``rows`` exactly once, with no nulls, and its
    columns must include ``keys``. ``rows`` is not reshuffled or re-sorted, however large ``table`` is.
    """
    return rows.join(lookup(groups, table, keys, defaults), groups.columns, "left")


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key. Each task applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


def explode_array_chunks(
    rows: DataFrame, key: str, array_col: str, length: int = 1000
) -> DataFrame:
    """Explode ``array_col`` into chunks of at most ``length`` elements and repartition them evenly.

    This spreads the processing of a large array across tasks. ``first_position`` is each chunk's
    0-based offset in the array. Empty arrays produce no rows.
    """
    size = F.array_size(array_col)
    chunks = F.transform(
        F.sequence(F.lit(1), size, F.lit(length)),
        lambda start: F.slice(array_col, start, length),
    )
    exploded_df = rows.select(
        *(name for name in rows.columns if name != array_col),
        F.posexplode(F.when(size > 0, chunks)).alias("_piece", array_col),
    )
    # Set the partition count explicitly, since AQE coalesces by size rather than compute cost.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = exploded_df.repartition(num_partitions, key, "_piece")
    return repartitioned_df.withColumn("first_position", F.col("_piece") * length).drop(
        "_piece"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)
