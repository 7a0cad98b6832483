"""Byte-level tokenizer that hashes words and punctuation to 64 bits without creating strings."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.batches import flatten_values, hash_spans

_SPACE, _WORD, _MARK = range(3)


class Tokens(NamedTuple):
    """Per-token ``hashes`` and ``last_bytes``, with each text's token offsets in ``bounds``."""

    hashes: np.ndarray
    last_bytes: np.ndarray
    bounds: np.ndarray


def _classify_code_point(code_point: int) -> int:
    character = chr(code_point)
    if unicodedata.category(character)[0] in "LMN":
        return _WORD
    return _SPACE if character.isspace() else _MARK


_BYTE_CLASSES = bytes(
    _classify_code_point(byte) if byte < 0x80 else _WORD for byte in range(256)
)


def tokenize_and_hash(texts: pa.Array) -> Tokens:
    """Hash each lowercased alphanumeric run, and each other non-space character, as one token."""
    data, offsets = flatten_values(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", "    ")
    )
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    _classify_multibyte_characters(data, byte_classes)
    is_boundary = np.empty(len(byte_classes), bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:])
    is_boundary[:1] = True
    is_boundary |= (byte_classes == _MARK) & (data.view(np.int8) >= -0x40)
    is_token_byte = byte_classes != _SPACE
    starts = np.flatnonzero(is_boundary & is_token_byte)
    last_indices = np.flatnonzero(is_boundary[1:] & is_token_byte[:-1])
    hashes = hash_spans(data, starts, last_indices - starts + 1).view(np.int64)
    return Tokens(hashes, data[last_indices], np.searchsorted(starts, offsets))


def _classify_multibyte_characters(data: np.ndarray, byte_classes: np.ndarray) -> None:
    """Update ``byte_classes`` in place for all bytes of non-ASCII, non-word characters."""
    lead_indices = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_indices].astype(np.int32)
    n_continuation = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> n_continuation)
    for offset in range(1, n_continuation.max(initial=0) + 1):
        extended = code_points << 6 | data[lead_indices + offset] & 0x3F
        code_points = np.where(n_continuation >= offset, extended, code_points)
    encoded = pa.array(code_points).dictionary_encode()
    class_lookup = np.array(
        list(map(_classify_code_point, encoded.dictionary.to_pylist())), np.uint8
    )
    char_classes = class_lookup[encoded.indices.to_numpy()]
    non_word = np.flatnonzero(char_classes != _WORD)
    for offset in range(4):
        non_word = non_word[n_continuation[non_word] >= offset]
        byte_classes[lead_indices[non_word] + offset] = char_classes[non_word]
