"""Candidate generation for a set similarity join, using an inverted index with block skipping.

All sets use the same token order, so two similar sets must share a token in their prefixes, and
only those prefixes are indexed. Each token's posting list is split into blocks by set size, and
each block is sorted by the token's position in the set. Once a position leaves too few tokens to
reach the required overlap, so do all later positions, and the rest of the block is skipped (Wang,
Qin, Lin, Zhang and Chang, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import concat_ranges
from larder.operators.keyed import lookup

_POSTING_LIST_KEYS = ("token", "index_tile", "probe_tile")
_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as an integer percentage, with exact size and overlap bounds."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def is_met(self, size_sum: Column, diff_size: Column) -> Column:
        """Check the threshold, given two sets' summed sizes and symmetric difference size."""
        return 100 * (size_sum - diff_size) >= self.percent * (size_sum + diff_size)

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a similar set, which is also the minimum overlap with one."""
        return F.call_function("div", size * self.percent + 99, F.lit(100))

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that meets the threshold with the given overlap."""
        return overlap * (100 + self.percent) // self.percent - size

    def overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the number of tokens two sets must share, given the sum of their sizes."""
        return -(-size_sum * self.percent // (100 + self.percent))


def candidate_families(
    postings_df: DataFrame, threshold: JaccardThreshold, tile_rows: int
) -> DataFrame:
    """Return distinct ``(left, right)`` family pairs, a superset of those with similar members.

    ``postings_df`` is a materialized table with one row per ``token`` in a set's prefix, along with
    the set's ``family`` and ``size`` and the token's ``position``. Posting lists with more than
    ``tile_rows`` entries are split into tiles, so even a hot token is spread across many tasks.
    """
    size, position = F.col("size"), F.col("position")
    # The smaller set of a pair is the indexed one, so the probe set is at least as large.
    entries_df = postings_df.withColumn(
        "is_indexed", threshold.is_met(2 * size, 2 * position)
    )
    token_stats_df = entries_df.groupBy("token").agg(
        F.ceil(F.count_if("is_indexed") / tile_rows).alias("index_tiles"),
        F.ceil(F.count("*") / tile_rows).alias("probe_tiles"),
        (F.min("family") != F.max("family")).alias("is_mixed"),
    )
    candidate_tokens_df = token_stats_df.filter("is_mixed AND index_tiles > 0")
    tiled_df = lookup(entries_df, candidate_tokens_df, ["token"]).select(
        "token", "family", "size", "position", F.inline(_tile_assignments())
    )
    num_partitions = int(
        postings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(8 * num_partitions, postings_df.count() // tile_rows)
    buckets = tiled_df.withColumn(
        "bucket", F.pmod(F.xxhash64(*_POSTING_LIST_KEYS), F.lit(num_buckets))
    ).groupBy("bucket")
    pairs_df = buckets.applyInArrow(
        lambda bucket: _family_pairs(bucket, threshold), "left long, right long"
    )
    return pairs_df.distinct()


def _tile_assignments() -> Column:
    """Return the probe-side and index-side tile assignments of a posting list entry."""
    entry_hash = F.xxhash64("family", "size")

    def list_tile_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def build_assignment(
        index_tile: Column, probe_tile: Column, is_probe: bool
    ) -> Column:
        tile_cols = (index_tile.alias("index_tile"), probe_tile.alias("probe_tile"))
        return F.struct(*tile_cols, F.lit(is_probe).alias("is_probe"))

    index_tile_id = F.pmod(entry_hash, "index_tiles")
    probe_tile_id = F.pmod(entry_hash, "probe_tiles")
    probe_side = F.transform(
        list_tile_ids("index_tiles"),
        lambda tile: build_assignment(tile, probe_tile_id, True),
    )
    index_side = F.transform(
        list_tile_ids("probe_tiles"),
        lambda tile: build_assignment(index_tile_id, tile, False),
    )
    return F.when(F.col("is_indexed"), F.concat(probe_side, index_side)).otherwise(
        probe_side
    )


def _family_pairs(bucket: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in (*_POSTING_LIST_KEYS, "size", "position")]
    )
    list_keys = np.column_stack(
        [bucket[name].to_numpy() for name in _POSTING_LIST_KEYS]
    )
    list_ids = np.append(0, (list_keys[1:] != list_keys[:-1]).any(axis=1).cumsum())
    sizes, positions, is_probe = (
        bucket[c].to_numpy() for c in ("size", "position", "is_probe")
    )
    families, family_indices = np.unique(
        bucket["family"].to_numpy(), return_inverse=True
    )
    pairs = np.empty(0, np.int64)
    for probe_rows, indexed_rows in matching_entries(
        list_ids, sizes, positions, is_probe, threshold
    ):
        low, high = np.sort(
            [family_indices[probe_rows], family_indices[indexed_rows]], axis=0
        )
        pairs = np.union1d(pairs, (low * len(families) + high)[low != high])
    left, right = np.divmod(pairs, len(families))
    return pa.table({"left": families[left], "right": families[right]})


def matching_entries(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    is_probe: np.ndarray,
    threshold: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each posting list's (probe, indexed) row pairs that pass the size and position filters.

    Entries must be sorted by list, size and position. The indexed set is never the larger one.
    """
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    stride = sizes.max() + 1
    block_keys, block_starts, block_indices = np.unique(
        (list_ids * stride + sizes)[indexed_rows],
        return_index=True,
        return_inverse=True,
    )
    position_keys = block_indices * stride + positions[indexed_rows]

    probe_sizes = sizes[probe_rows]
    base_keys = list_ids[probe_rows] * stride
    min_sizes = -(-probe_sizes * threshold.percent // 100)
    max_sizes = np.minimum(
        threshold.largest_partner(probe_sizes, probe_sizes - positions[probe_rows]),
        probe_sizes,
    )
    first_blocks = np.searchsorted(block_keys, base_keys + min_sizes)
    num_blocks = np.maximum(
        np.searchsorted(block_keys, base_keys + max_sizes, side="right") - first_blocks,
        0,
    )
    for probe_idx, block_idx in _expand_ranges(first_blocks, num_blocks):
        indexed_sizes = block_keys[block_idx] % stride
        max_positions = indexed_sizes - threshold.overlap(
            probe_sizes[probe_idx] + indexed_sizes
        )
        scan_ends = np.searchsorted(
            position_keys, block_idx * stride + max_positions, side="right"
        )
        for scan_idx, entry_idx in _expand_ranges(
            block_starts[block_idx], scan_ends - block_starts[block_idx]
        ):
            yield probe_rows[probe_idx[scan_idx]], indexed_rows[entry_idx]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into parallel (range index, element index) arrays, in bounded batches."""
    batch_ids = np.cumsum(lengths) // _CELLS_PER_BATCH
    for low, high in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(lengths)]
    ):
        batch = slice(low, high)
        yield np.repeat(np.arange(low, high), lengths[batch]), concat_ranges(
            starts[batch], lengths[batch]
        )
