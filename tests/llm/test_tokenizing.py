"""Test that word-by-word encoding produces the same token IDs as the tokenizers library."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from larder.llm import tokenizing
from larder.llm.batches import slice_batches
from larder.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

# Whitespace and lookalikes, combining marks, and letters changed by case folding or normalization.
FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\u00a0\u0085\u2028\u3000\u180e\u200b\x1f",
        *".,!1aÉİΣ語🙂\u0301\u0323\u1100\u1161\u0958",
        *("  ", " a", "'s", "'ll", "word", "<|endoftext|>"),
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join)


@cache
def encoder_and_library(file_name: str) -> tuple[Encoder, Tokenizer]:
    vocabulary = Vocabulary.load(file_name, end_id=2)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


def assert_same_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str], end_id: int = 2
):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_ids_match_reference_tokenizer(file_name, texts):
    assert_same_ids(*encoder_and_library(file_name), texts)


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1000)
    for seed in range(3):
        assert_same_ids(
            *encoder_and_library("byte_bpe_50k.json"),
            [generate_prose(seed), generate_prose(0)],
        )


def test_encodes_whole_texts_when_tokenizer_merges_across_spaces():
    vocab = {"e": 0, " ": 1, "t": 2, "e ": 70_000, "n": 4, "n ": 5}
    tokenizer = Tokenizer(models.BPE(vocab, [("e", " "), ("n", " ")]))
    encoder = Encoder(Vocabulary(tokenizer.to_str(), size=70_001, end_id=3))
    assert_same_ids(encoder, tokenizer, ["te te te", "", " ten ten"], end_id=3)


def test_slice_batches_respects_max_bytes_and_preserves_rows():
    texts = ["a" * length for length in (10, 10, 500, 0, 10, 10, 10)]
    batches = list(
        slice_batches([pa.record_batch({"text": texts})], "text", max_bytes=40)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.num_rows == 1 or batch["text"].nbytes <= 40 for batch in batches)
