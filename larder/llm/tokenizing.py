"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from larder.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_values,
    slice_batches,
)

_SLICE_BYTES = 12 * 2**20
_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 32
# UTF-8 leading bytes that can never start a whitespace character.
_STARTS_A_WORD = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
_ENDS_A_WORD = np.isin(range(256), list(b'!"#$%&()*+,./:;=?'))
_PROBE = "It's  a\tprobe,\n\n of 12 345 Wörter … in the   text. \n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, vocabulary size and end-of-document token id.

    The definition is serialized with the tasks, so executors do not need access to the file.
    """

    definition: str = field(repr=False)
    size: int
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            "utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, max_id + 1, end_id)

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype that fits every token id."""
        return "<u2" if self.size <= 2**16 else "<u4"


def encode_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` column, flattened token ids and per-text offsets of each batch slice."""
    encoder = Encoder(vocabulary)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield batch["doc_id"], *encoder.encode(batch["text"])


class Encoder:
    """A tokenizer wrapper that produces identical ids but caches them per distinct word.

    Byte-level and word-level tokenizers never merge across the space before a word, or between a
    letter and the punctuation after it, so texts can be split at those points. If splitting changes
    the encoding of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        probe = " ".join(
            [*map(str, self._tokenizer.get_added_tokens_decoder().values()), _PROBE]
        )
        words, _ = _split_into_words(pa.array([probe]))
        split_ids = [
            token for word in words.to_pylist() for token in self._tokenize(word).ids
        ]
        self._cuts_words = split_ids == self._tokenize(probe).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._cuts_words:
            words, first_word_indices = _split_into_words(texts)
        else:
            words = texts
            first_word_indices = np.arange(len(texts) + 1)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_ids, word_offsets = flatten_values(ids_per_word, self._vocabulary.dtype)
        offsets = word_offsets[first_word_indices]
        return np.insert(
            token_ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        new_words = words.filter(is_cache_miss)
        new_ids = self._tokenize_words(new_words)
        self._known.update(
            zip(keys[np.array(is_cache_miss)], np.array(new_ids), strict=True)
        )
        self._known_bytes += (
            _BYTES_PER_ENTRY * len(new_ids) + new_words.nbytes + new_ids.nbytes
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Batch safely separable words into tokenizer calls and map tokens back by start offset."""
        data, offsets = flatten_values(words)
        joins_previous = (
            _find_safe_splits(data, offsets)[offsets[:-1]] & self._cuts_words
        )
        joins_previous[::_WORDS_PER_CALL] = False
        batch_starts = np.flatnonzero(~joins_previous)
        token_ids = array("I")
        starts = array("q")
        counts = []
        for byte_start, byte_end in pairwise(
            [*offsets[batch_starts].tolist(), len(data)]
        ):
            encoding = self._tokenize(str(data[byte_start:byte_end], "utf-8"))
            token_ids.fromlist(encoding.ids)
            starts.fromlist([start for start, _ in encoding.offsets])
            counts.append(len(encoding))
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        token_starts = np.asarray(starts) + np.repeat(word_starts[batch_starts], counts)
        flat_ids = np.asarray(token_ids).astype(self._vocabulary.dtype)
        return to_binary_array(flat_ids, np.searchsorted(token_starts, word_starts))

    def _tokenize(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe boundary and return the words and per-text offsets."""
    data, text_offsets = flatten_values(texts)
    is_split = _find_safe_splits(data, text_offsets)
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return to_binary_array(data, splits).view(pa.string()), np.searchsorted(
        splits, text_offsets
    )


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a split is safe.

    A value's last byte is excluded, because its lookahead byte belongs to the next value.
    """
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = _STARTS_A_WORD[data[spaces + 1]]
    before_punct = np.flatnonzero((data[1:] >= ord("!")) & (data[1:] <= ord("?")))
    is_split[before_punct + 1] = (
        _IS_LETTER[data[before_punct]] & _ENDS_A_WORD[data[before_punct + 1]]
    )
    is_split[offsets - 1] = False
    return is_split
