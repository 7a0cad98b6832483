"""Packing by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

Each document is split according to the binary representation of its length, longest piece first:
2,500 tokens become pieces of 2,048, 256, 128, 64 and 4. Each piece is a training sequence, and each
batch is sampled from sequences of the same length, so no padding is needed and no sequence crosses
a document boundary.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import Batches, to_binary_array, lengths_to_offsets
from larder.llm.expressions import select_texts
from larder.llm.tokenizing import Vocabulary, encode_batches
from larder.storage.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, rank long, ids binary"
)


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths.

    Returns one row per sequence, with ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Sequences are numbered from 0, longest
    first, so each length bucket is a contiguous range of ``sequence_id``. Within a bucket they
    follow input order, which avoids shuffling the token ids.

    A null or empty text produces one sequence containing the end token, and a long text produces
    as many ``max_length`` sequences as fit. Every row is packed, including duplicates and rows with
    a null id. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    split_fn = partial(_split_into_pieces, vocabulary=vocabulary, max_length=max_length)
    pieces = materialize(
        select_texts(docs)
        .mapInArrow(split_fn, _PIECE_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    )
    # One row per partition and length. Once materialized, Spark only broadcasts these if small.
    counts = pieces.groupBy("length", "task").count()
    running_total = F.sum("count").over(Window.orderBy(F.desc("length"), "task"))
    first_ids = counts.select(
        "length", "task", (running_total - F.col("count")).alias("first_id")
    )
    return pieces.join(materialize(first_ids), ["length", "task"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_id") + F.col("rank")).alias("sequence_id"),
        "ids",
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write :func:`pack_sequences` output to a new Parquet directory, partitioned by ``length``."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.parquet(output_dir, partitionBy="length")


def _split_into_pieces(
    batches: Batches, vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into pieces, numbered by ``rank`` within each length."""
    powers = max_length >> np.arange(max_length.bit_length())
    rank_counters = defaultdict(count)
    for doc_ids, token_ids, doc_offsets in encode_batches(batches, vocabulary):
        doc_tokens = np.diff(doc_offsets)
        piece_counts = doc_tokens[:, None] // powers
        piece_counts[:, 1:] %= 2
        lengths = np.repeat(np.tile(powers, len(doc_tokens)), piece_counts.ravel())
        doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts.sum(axis=1))
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "rank": [next(rank_counters[length]) for length in lengths.tolist()],
                "ids": to_binary_array(token_ids.astype("<u4"), piece_offsets),
            }
        )
