"""Tests that packing splits documents into power-of-two chunks without dropping tokens."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import pack_sequences, write_buckets
from larder.llm.queries import binary_packing
from larder.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    DIRTY_DOCUMENTS,
    create_df_from_texts,
    get_physical_plan,
    read_corpus,
)
from tests.support import rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def reference_chunks(documents: list[dict], vocabulary: Vocabulary, max_length: int):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in documents:
        token_ids = np.array(
            tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1],
            "<u4",
        )
        start, length = 0, max_length
        while start < len(token_ids):
            while start + length > len(token_ids):
                length //= 2
            yield row["doc_id"], start, length, token_ids[
                start : start + length
            ].tobytes(), len(token_ids)
            start += length


def assert_numbered_by_bucket(sequences) -> None:
    actual = rows(sequences, "sequence_id", "length")
    assert actual == list(
        enumerate(sorted((length for _, length in actual), reverse=True))
    )


def test_chunks_follow_binary_decomposition_of_document_length(
    spark, corpus_dir, vocabulary
):
    result = binary_packing(spark, corpus_dir)
    chunks = reference_chunks(read_corpus(corpus_dir), vocabulary, 2048)
    expected = [
        (*span, zlib.crc32(token_bytes), doc_tokens, 0)
        for *span, token_bytes, doc_tokens in chunks
    ]
    assert rows(result.drop("sequence_id")) == sorted(expected)
    assert_numbered_by_bucket(result)


def test_written_buckets_preserve_duplicate_rows(spark, unruly, vocabulary, output_dir):
    write_buckets(
        pack_sequences(unruly.repartition(3), vocabulary, max_length=64), output_dir
    )
    written = spark.read.parquet(output_dir)
    actual = rows(written, "doc_id", "start", "length", "ids", "doc_tokens")
    expected = reference_chunks(DIRTY_DOCUMENTS, vocabulary, 64)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_numbered_by_bucket(written)


def test_assigns_sequence_ids_without_forcing_broadcast(large, vocabulary):
    sequences = pack_sequences(
        create_df_from_texts(large, ["one two", "", "three four five"]), vocabulary
    )
    assert "Broadcast" not in get_physical_plan(sequences)
    assert_numbered_by_bucket(sequences)


def test_invalid_utf8_is_decoded_as_replacement_character(spark, vocabulary):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed = spark.sql("SELECT 0 AS doc_id, cast(X'61FF62' AS string) AS text")
    sanitized = create_df_from_texts(spark, ["a\N{REPLACEMENT CHARACTER}b"])
    assert rows(pack_sequences(malformed, vocabulary)) == rows(
        pack_sequences(sanitized, vocabulary)
    )


def test_max_length_must_be_power_of_two(unruly, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(unruly, vocabulary, max_length=1000)
