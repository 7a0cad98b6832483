"""Compute word shingle sets as 64-bit hashes, and the document frequency of each shingle.

Counting shingles row by row would shuffle several times the size of the corpus. Instead, texts are
hash-partitioned into blocks, and each block emits one packed list per hash bucket, with a four-byte
key per shingle. Each bucket returns counts only for the few shingles that occur more than once.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_values,
    concat_ranges,
    find_runs,
    slice_batches,
    hash_spans,
)

_BLOCK_BYTES = 8 * 2**20
_LIST_SCHEMA = "bucket long, block long, keys binary, counts binary"

# Callback that takes a batch's text digests, shingle sets and per-shingle document frequencies.
Describe = Callable[[pa.Array, pa.ListArray, np.ndarray], pa.RecordBatch]


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct hashes of each text's ``width``-word shingles, in ascending order.

    Lowercasing and whitespace tokenization are ASCII-only. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none.
    """
    data, offsets = flatten_values(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    n_words = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = lengths_to_offsets(n_words + width)
    # Zero-pad each text so that a short text's only window does not overlap the next text.
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
        data, starts, ends - starts
    )
    factors = np.random.default_rng(0).integers(2**64, size=width, dtype=np.uint64) | 1
    window_hashes = sum(
        padded[i : i + padded_offsets[-1]] * factor for i, factor in enumerate(factors)
    )
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[: len(hashes)])
    return pa.ListArray.from_arrays(
        np.searchsorted(distinct_indices, offsets), hashes[distinct_indices]
    )


def describe_counted_sets(
    texts_df: DataFrame, text_bytes: int, width: int, describe: Describe, schema: str
) -> DataFrame:
    """Apply ``describe`` to the shingles of each distinct ``text`` and their document frequencies.

    Texts are deduplicated by ``digest``, and ``text_bytes`` is their approximate total size. About
    one in ten thousand shingles shares a count with another due to a key collision. A collision
    can only increase the count, and does so equally for every text containing either shingle.
    """
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, text_bytes // _BLOCK_BYTES)

    def compute_keys(shingles: pa.ListArray) -> np.ndarray:
        """Build keys with the bucket ID in the high 32 bits and 32 hash bits in the low 32 bits."""
        return (shingles.values.to_numpy().view(np.uint64) % (n_blocks << 32)).view(
            np.int64
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [compute_keys(shingles) for _, shingles in _iter_shingle_sets(block, width)]
        )
        distinct_keys, run_starts = find_runs(np.sort(keys))
        bucket_ids, list_starts = find_runs(distinct_keys >> 32)
        block_ids = np.full(len(bucket_ids), block["block"][0].as_py())
        return _pack_count_lists(
            bucket_ids,
            block_ids,
            list_starts,
            distinct_keys,
            np.diff(run_starts, append=len(keys)),
        )

    def describe_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        list_indices, keys, counts = _unpack_count_lists(global_counts)
        shared_keys = pa.array(
            global_counts["bucket"].to_numpy()[list_indices] << 32 | keys
        )
        counts, output_batches = np.append(counts, 1), []
        for digests, shingles in _iter_shingle_sets(block, width):
            count_indices = (
                pc.index_in(compute_keys(shingles), shared_keys)
                .fill_null(-1)
                .to_numpy()
            )
            output_batches.append(describe(digests, shingles, counts[count_indices]))
        return pa.Table.from_batches(output_batches)

    locally_deduped_df = texts_df.mapInArrow(
        _deduplicate_texts, texts_df.schema.toNullable()
    )
    blocks_df = locally_deduped_df.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    )
    partial_counts_df = blocks_df.groupBy("block").applyInArrow(
        count_block_shingles, _LIST_SCHEMA
    )
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _LIST_SCHEMA
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(global_counts_df.groupBy("block"))
        .applyInArrow(describe_block, schema)
    )


def _deduplicate_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within a task, so that repeated texts cannot skew a block."""
    seen = set()
    for batch in batches:
        index_by_digest = {
            digest: i for i, digest in enumerate(batch["digest"].to_pylist())
        }
        yield batch.take(
            pa.array(
                [index_by_digest[digest] for digest in index_by_digest.keys() - seen],
                pa.int32(),
            )
        )
        seen.update(index_by_digest)


def _iter_shingle_sets(
    block: pa.Table, width: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    for batch in slice_batches(_deduplicate_texts(block.to_batches()), "text"):
        yield batch["digest"], shingle_sets(batch["text"], width)


def _aggregate_bucket_counts(lists: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts by key and return the totals above 1 for each block's keys."""
    list_indices, keys, counts = _unpack_count_lists(lists)
    # Sorting keys packed with their indices is several times faster than argsort.
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    sort_indices, (_, run_starts) = sorted_pairs.astype(np.uint32), find_runs(
        sorted_pairs >> 32
    )
    totals = np.empty(len(keys), np.int64)
    sums = np.add.reduceat(counts[sort_indices], run_starts, dtype=np.int64)
    totals[sort_indices] = np.repeat(sums, np.diff(run_starts, append=len(keys)))
    shared_indices = np.flatnonzero(totals > 1)
    row_indices, list_starts = find_runs(list_indices[shared_indices])
    bucket_ids, block_ids = (
        lists[name].to_numpy()[row_indices] for name in ("bucket", "block")
    )
    return _pack_count_lists(
        bucket_ids, block_ids, list_starts, keys[shared_indices], totals[shared_indices]
    )


def _pack_count_lists(
    bucket_ids: np.ndarray,
    block_ids: np.ndarray,
    list_starts: np.ndarray,
    keys: np.ndarray,
    key_counts: np.ndarray,
) -> pa.Table:
    offsets = np.append(list_starts, len(keys))
    keys, counts = (
        to_binary_array(values.astype("<u4"), offsets)
        for values in (keys, key_counts.clip(0, 2**31))
    )
    return pa.table(
        {"bucket": bucket_ids, "block": block_ids, "keys": keys, "counts": counts}
    )


def _unpack_count_lists(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten packed lists into parallel arrays of list indices, keys and counts."""
    keys, offsets = flatten_values(lists["keys"].combine_chunks(), "<u4")
    counts, _ = flatten_values(lists["counts"].combine_chunks(), "<u4")
    return np.repeat(np.arange(lists.num_rows), np.diff(offsets)), keys, counts
