"""Store a corpus as entropy-coded token ids, in files that can be written and decoded in parallel.

A token file directory contains three Parquet tables. Using Parquet provides Spark's commit
protocol, support for any Spark-compatible file system, and row-group statistics for lookups:

``frequencies``
    ``token_id, frequency``: the frequency table used to encode all blocks.
``documents``
    ``part, offset, doc_id, n_tokens, blocks``, sorted by ``doc_id`` across and within files.
    ``offset`` is the document's token offset within its partition. See ``larder.llm.rans`` for the
    block format.
``parts``
    ``part, start``: the global token offset of each partition. It is written last, so it also
    serves as the completion marker.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_values,
    concat_ranges,
    slice_batches,
)
from larder.llm.expressions import select_texts
from larder.llm.rans import BLOCK_IDS, BlockCoder, scale_frequencies
from larder.llm.tokenizing import Vocabulary, encode_batches
from larder.storage.scratch import materialized_meanwhile

_ENCODED_SCHEMA = "doc_id long, n_tokens long, blocks array<binary>"


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize each text once, in full, and write the encoded ids to new tables under ``path``.

    Documents are encoded before sorting, so the single shuffle moves compressed blocks. A null or
    empty text produces only the end-of-document id, and a long text spans multiple blocks. Every
    row is written: null ids sort first, and rows with the same id are adjacent, ordered by content
    hash, and may span multiple partitions. Other columns are ignored. Empty input produces files
    that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tie_breakers = {
        "content": F.xxhash64("blocks"),
        "copy": F.monotonically_increasing_id(),
    }
    tokenize = partial(_tokenize, vocabulary=vocabulary)
    tokenized_df = select_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary")
    with ExitStack() as stack:
        with materialized_meanwhile(tokenized_df, spark) as token_ids_df:
            frequencies = _build_frequency_table(token_ids_df, vocabulary)
            encode = partial(_encode, frequencies=frequencies, dtype=vocabulary.dtype)
            encoded_df = token_ids_df.mapInArrow(encode, _ENCODED_SCHEMA).withColumns(
                tie_breakers
            )
            encoded_df = stack.enter_context(materialized_meanwhile(encoded_df, spark))
        (
            encoded_df.repartitionByRange("doc_id", *tie_breakers)
            .sortWithinPartitions("doc_id", *tie_breakers)
            .drop(*tie_breakers)
            .mapInArrow(_with_offsets, f"offset long, {_ENCODED_SCHEMA}")
            .select(F.spark_partition_id().alias("part"), "*")
            .write.parquet(f"{path}/documents", compression="none")
        )
    frequency_table = pa.table(
        {"token_id": np.arange(vocabulary.size), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    documents_df = spark.read.parquet(f"{path}/documents")
    part_sizes_df = documents_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    start_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes_df.select("part", start_offset.alias("start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. If ``id_range`` is given, only documents in
    that inclusive ``doc_id`` range are read and decoded. A corrupt block fails the job.
    """
    frequency_table = (
        spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("token_id")
    )
    documents_df = spark.read.parquet(f"{path}/documents")
    if id_range:
        documents_df = documents_df.filter(F.col("doc_id").between(*id_range))
    # One row per written file. Spark knows the table's size and broadcasts it only if it is small.
    parts_df = spark.read.parquet(f"{path}/parts")
    with_offsets_df = documents_df.join(parts_df, "part").select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        "n_tokens",
        "blocks",
    )
    decode = partial(_decode, frequencies=frequency_table["frequency"].to_numpy())
    return with_offsets_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(batches: Batches, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in encode_batches(batches, vocabulary):
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": to_binary_array(token_ids, offsets)}
        )


def _build_frequency_table(
    token_ids_df: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Build the frequency table from global token counts, pre-aggregating within each task."""
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_values(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = token_ids_df.select("ids").mapInArrow(
        count_ids, "token_id long, uses long"
    )
    totals = (
        partial_counts_df.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return scale_frequencies(counts)


def _encode(
    batches: Batches, frequencies: np.ndarray, dtype: str
) -> Iterator[pa.RecordBatch]:
    coder = BlockCoder(frequencies)
    for batch in slice_batches(batches, "ids"):
        token_ids, offsets = flatten_values(batch["ids"], dtype)
        num_tokens = np.diff(offsets)
        num_blocks = -(-num_tokens // BLOCK_IDS)
        block_starts = np.repeat(offsets[:-1], num_blocks) + BLOCK_IDS * concat_ranges(
            0, num_blocks
        )
        blocks = to_binary_array(
            *coder.encode(token_ids, np.append(block_starts, len(token_ids)))
        )
        doc_blocks = pa.ListArray.from_arrays(lengths_to_offsets(num_blocks), blocks)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": num_tokens, "blocks": doc_blocks}
        )


def _with_offsets(batches: Batches) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.add_column(0, "offset", pa.array(offsets[:-1]))


def _decode(batches: Batches, frequencies: np.ndarray) -> Iterator[pa.RecordBatch]:
    coder = BlockCoder(frequencies)
    for batch in slice_batches(batches, "blocks"):
        token_ids, block_offsets = coder.decode(
            *flatten_values(batch["blocks"].flatten(), "<u4")
        )
        offsets = block_offsets[
            lengths_to_offsets(batch["blocks"].value_lengths().to_numpy())
        ]
        if (np.diff(offsets) != batch["n_tokens"].to_numpy()).any():
            raise ValueError("a document lacks some of its blocks")
        yield batch.drop_columns("blocks").append_column(
            "ids", to_binary_array(token_ids, offsets)
        )
