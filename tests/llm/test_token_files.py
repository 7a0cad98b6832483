"""Test token files for lossless round trips, compression and corruption detection."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from larder.llm.batches import lengths_to_offsets
from larder.llm.queries import coded_token_files
from larder.llm.rans import BLOCK_IDS, BlockCoder, scale_frequencies
from larder.llm.token_files import read_token_files, write_token_files
from larder.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DIRTY_DOCUMENTS,
    document,
    create_documents_df,
    get_physical_plan,
    read_corpus,
)
from tests.support import rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode_text(text: str | None) -> np.ndarray:
        return np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )

    return encode_text


def generate_skewed_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(0).zipf(1.3, count) % 70_000).astype("<u4")


def test_files_contain_all_documents_in_order(spark, corpus_dir, plain_ids):
    expected, start = [], 0
    for row in sorted(read_corpus(corpus_dir), key=lambda row: row["doc_id"]):
        ids = plain_ids(row["text"])
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(coded_token_files(spark, corpus_dir)) == expected


def test_multiple_files_are_sorted_and_support_range_reads(
    spark, vocabulary, output_dir
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), output_dir, vocabulary
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(output_dir, "documents").glob("*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 4 and stored_ids == sorted(
        row["doc_id"] for row in EDGE_CASE_DOCUMENTS
    )
    all_rows = rows(read_token_files(spark, output_dir))
    assert [row[1] for row in all_rows] == lengths_to_offsets(
        [row[2] for row in all_rows]
    )[:-1].tolist()
    range_df = read_token_files(
        spark, output_dir, id_range=(stored_ids[20], stored_ids[29])
    )
    assert rows(range_df) == all_rows[20:30]


def test_writes_duplicate_rows_and_null_ids(
    spark, unruly, vocabulary, plain_ids, tmp_path
):
    write_token_files(unruly, str(tmp_path), vocabulary)
    actual = rows(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    assert [doc_id for _, doc_id, _ in actual] == [None, None, 1, 1, 2, 2, 5]
    expected = [plain_ids(row["text"]).tobytes() for row in DIRTY_DOCUMENTS]
    assert sorted(bytes(ids) for *_, ids in actual) == sorted(expected)


def test_duplicate_rows_span_partitions_and_are_read_without_broadcast(
    large, vocabulary, tmp_path
):
    write_token_files(
        create_documents_df(large, [document(None, "the")] * 400),
        str(tmp_path),
        vocabulary,
    )
    partition_ids = pq.read_table(tmp_path / "documents")["part"].to_numpy()
    assert np.bincount(partition_ids).max() < 200
    decoded_df = read_token_files(large, str(tmp_path))
    assert "Broadcast" not in get_physical_plan(decoded_df)
    assert rows(decoded_df, "start", "n_tokens") == [(2 * i, 2) for i in range(400)]


@pytest.mark.parametrize(
    "ids", [generate_skewed_ids(9000), np.full(9000, 7, "<u2")], ids=["many", "one"]
)
def test_variable_length_blocks_decode_in_batch_and_individually(ids):
    offsets = lengths_to_offsets([1, 2, 3, 4, 5, BLOCK_IDS, 700, BLOCK_IDS - 1, 1])
    ids = ids[: offsets[-1]]
    coder = BlockCoder(scale_frequencies(np.bincount(ids)))
    words, word_offsets = coder.encode(ids, offsets)
    decoded, decoded_offsets = coder.decode(words, word_offsets)
    assert (
        decoded.tolist() == ids.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )
    block = words[word_offsets[6] : word_offsets[7]]
    decoded_block, _ = coder.decode(block, np.array([0, len(block)]))
    assert decoded_block.tolist() == ids[offsets[6] : offsets[7]].tolist()


def test_encoded_size_is_close_to_entropy():
    ids = generate_skewed_ids(50 * BLOCK_IDS)
    counts = np.bincount(ids)
    words, _ = BlockCoder(scale_frequencies(counts)).encode(
        ids, lengths_to_offsets([BLOCK_IDS] * 50)
    )
    entropy = -np.log2(counts[ids] / len(ids)).sum()
    assert entropy < 32 * len(words) < 1.03 * entropy


def test_rare_id_has_nonzero_scaled_frequency():
    frequencies = scale_frequencies(np.array([10**15, 0, 1]))
    assert frequencies.tolist() == [2**20 - 1, 0, 1]


@pytest.mark.parametrize("word", [0, 1, 2, 9, 10, 40])
def test_decode_detects_flipped_bit(word):
    ids = generate_skewed_ids(500)
    coder = BlockCoder(scale_frequencies(np.bincount(ids)))
    words, offsets = coder.encode(ids, np.array([0, 500]))
    # Flip one bit to simulate data corruption.
    words[word] ^= 1 << 13
    with pytest.raises(ValueError, match="block"):
        coder.decode(words, offsets)
