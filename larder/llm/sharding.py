"""Stratified sharding that preserves the corpus's source distribution in every shard.

The rows of each source are shuffled and spaced evenly over the interval from 0 to 1. Sorting by
that fraction interleaves the sources proportionally, so any contiguous range of rows, and hence any
shard, has the same mix. Both sorts assign row indices per range partition, so a large source is
distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import uniform_draw
from larder.operators.keyed import lookup
from larder.operators.ranking import with_row_index


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 42
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Shard sizes differ by at most one row, and the result is independent of the input partitioning.
    All columns go through two sorts, so select only the required ones first. Existing ``shard`` and
    ``slot`` columns are overwritten. Null is treated as a separate stratum. Rows with the same
    stratum and ``doc_id`` (including null) are all kept, with ties broken by a hash of the full
    row; the text has no other effect on the order. With fewer rows than shards, some shards are
    empty. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = docs.select(
        F.struct(stratum_col).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64(F.lit(seed), F.struct("*").cast("string")).alias("second_draw"),
        F.struct("*").alias("row"),
    )
    shuffled_df = with_row_index(
        hashed_df, ["stratum", "draw", "second_draw"], "position"
    )
    stratum_stats_df = shuffled_df.groupBy("stratum").agg(
        F.min("position").alias("first"), F.count("*").alias("members")
    )
    # A random offset per stratum keeps small strata from clustering at the same fractions.
    rank = F.col("position") - F.col("first") + uniform_draw(F.lit(seed), "stratum")
    fractions_df = lookup(shuffled_df, stratum_stats_df, ["stratum"]).select(
        (rank / F.col("members")).alias("fraction"), "stratum", "row"
    )
    interleaved_df = with_row_index(fractions_df, ["fraction", "stratum"], "position")

    total_rows = max(interleaved_df.count(), 1)
    shard_expr = f"(position * {num_shards} div {total_rows})"
    slot_expr = (
        f"position - ({shard_expr} * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    row = (
        F.col("row")
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(slot_expr))
    )
    return interleaved_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard``.

    The rows are already ordered, so no shuffle is needed. Each file is sorted by ``slot``.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
