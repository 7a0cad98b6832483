"""Static range asymmetric numeral system coding (Duda, 2013), interleaved as in Giesen (2014).

A block holds up to 2,048 ids and is stored as little-endian 32-bit words::

    number of ids | CRC-32 of the ids | four 64-bit rANS states | encoded stream

Decoding starts from the states in the header, so a block can be decoded with only the frequency
table. Id ``i`` is assigned to lane ``i % 4``, and the four lanes share one stream. Encoding and
decoding are vectorized across all lanes and blocks in a batch.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from larder.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_IDS = 2048
_PRECISION = 20
_LANES = 4
_STATE_LOWER_BOUND = 1 << 31
_HEADER_WORDS = 2 + 2 * _LANES


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to sum to 2 ** 20, keeping every nonzero count at 1 or more."""
    is_present = counts > 0
    free_slots = (1 << _PRECISION) - is_present.sum()
    if free_slots < 0:
        raise ValueError(f"at most {1 << _PRECISION} different ids can be coded")
    frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << _PRECISION) - frequencies.sum()
    return frequencies


class BlockCoder:
    """Encodes and decodes blocks using a frequency table from :func:`scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._id_at_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the blocks delimited by ``offsets`` and return the words and block offsets."""
        lengths = np.diff(offsets)
        grid = _Grid(lengths)
        pad_indices = np.repeat(offsets[1:], -lengths % _LANES)
        symbols = np.insert(ids, pad_indices, ids[pad_indices - 1]).reshape(-1, _LANES)
        emitted = np.zeros(symbols.shape, "<u4")
        emit_mask = np.zeros(symbols.shape, bool)
        states = np.full((len(lengths), _LANES), _STATE_LOWER_BOUND, "<u8")
        for rows in grid.steps(backwards=True):
            symbol = symbols.take(rows, axis=0).astype(np.intp)
            state = states[: len(rows)]
            frequency = self._frequency[symbol]
            needs_renorm = state >= frequency << (63 - _PRECISION)
            emitted[rows], emit_mask[rows] = state, needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, state >> 32, state), frequency
            )
            state[:] = (quotient << _PRECISION) + remainder + self._first_slot[symbol]

        final_states = states[np.argsort(grid.longest_first)].view("<u4")
        headers = np.column_stack([lengths, _checksums(ids, offsets), final_states])
        emit_indices = np.flatnonzero(emit_mask)
        stream_offsets = np.searchsorted(emit_indices, grid.row_bounds * _LANES)
        header_indices = np.repeat(stream_offsets[:-1], _HEADER_WORDS)
        words = np.insert(
            emitted.ravel()[emit_indices], header_indices, headers.ravel()
        )
        return words, stream_offsets + _HEADER_WORDS * np.arange(len(offsets))

    def decode(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the output of :meth:`encode` and return the ids and block offsets.

        Raises:
            ValueError: If a block is corrupt or was encoded with a different frequency table.
        """
        headers = words.take(offsets[:-1, None] + np.arange(_HEADER_WORDS), mode="clip")
        lengths = headers[:, 0].astype(np.int64)
        if (lengths > BLOCK_IDS).any() or (np.diff(offsets) < _HEADER_WORDS).any():
            raise ValueError("a block of ids has a damaged header")
        grid = _Grid(lengths)
        states = np.ascontiguousarray(headers[grid.longest_first, 2:]).view("<u8")
        cursors = offsets[grid.longest_first] + _HEADER_WORDS
        symbols = np.empty((grid.row_bounds[-1], _LANES), "<u4")
        for rows in grid.steps():
            state = states[: len(rows)]
            slot = state & ((1 << _PRECISION) - 1)
            symbols[rows] = symbol = self._id_at_slot[slot.view(np.int64)].astype(
                np.intp
            )
            state[:] = self._frequency[symbol] * (state >> _PRECISION) + slot
            state -= self._first_slot[symbol]
            block, lane = np.divmod(np.flatnonzero(state < _STATE_LOWER_BOUND), _LANES)
            read_offset = np.arange(len(block)) - np.searchsorted(block, block)
            refill = words.take(cursors[block] + read_offset, mode="clip")
            state[block, lane] = state[block, lane] << 32 | refill
            np.add.at(cursors, block, 1)

        pad_indices = concat_ranges(
            grid.row_bounds[:-1] * _LANES + lengths, -lengths % _LANES
        )
        ids = np.delete(symbols.ravel(), pad_indices)
        id_offsets = lengths_to_offsets(lengths)
        if (states != _STATE_LOWER_BOUND).any() or (
            headers[:, 1] != _checksums(ids, id_offsets)
        ).any():
            raise ValueError("a block of ids does not match its checksum")
        return ids, id_offsets


class _Grid:
    """Layout of blocks as rows of one id per lane, with each block padded to whole rows."""

    def __init__(self, lengths: np.ndarray):
        self._heights = -(-lengths // _LANES)
        self.row_bounds = lengths_to_offsets(self._heights)
        self.longest_first = np.argsort(-self._heights, kind="stable")

    def steps(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield the current row index of every active block at each step, longest block first."""
        first_rows = self.row_bounds[self.longest_first]
        n_active = len(first_rows) - np.cumsum(np.bincount(self._heights))
        for step in range(len(n_active) - 1)[:: -1 if backwards else 1]:
            yield first_rows[: n_active[step]] + step


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ids_u32 = ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(ids_u32[start:end]) for start, end in pairwise(offsets.tolist())]
    )
