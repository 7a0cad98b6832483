"""Views of Arrow batches for the operators that work in NumPy inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 4 * 2**20
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN \n]"
_SHORT_SPAN = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator's mixing function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_batches(
    batches: Batches, column: str, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` in ``column``, or with a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch[column].nbytes > max_bytes:
            middle = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, middle), batch.slice(middle)], column, max_bytes
            )
        elif batch.num_rows:
            yield batch


def flatten_values(
    values: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries as one array of ``dtype``, and the bounds of each value in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_values`: the bytes between each two neighbouring bounds."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)]
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last ends."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the start of each run of equal neighbours."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], starts


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all texts, and the row that each is from."""
    per_text = pc.ascii_split_whitespace(texts)
    found = per_text.flatten()
    visible = pc.greater(pc.binary_length(found), 0)
    return (
        found.filter(visible),
        pc.list_parent_indices(per_text).filter(visible).to_numpy(),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes. Short ones go together, eight bytes a step."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    going = slice(None)
    for done in range(0, _SHORT_SPAN, 8):
        piece = eight_from[done:][starts[going]]
        piece &= _LOW_BYTE_MASKS.take(lengths[going] - done, mode="clip")
        piece ^= hashes[going]
        for mixer in _HASH_MULTIPLIERS:
            piece *= mixer
            piece ^= piece >> np.uint64(31)
        hashes[going] = piece
        going = (
            going[lengths[going] > done + 8] if done else np.flatnonzero(lengths > 8)
        )
    for at in going:
        hashes[at] = xxhash.xxh3_64_intdigest(
            data[starts[at] : starts[at] + lengths[at]]
        )
    return hashes


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of letters and digits of all texts, and the row that each is from."""
    # Arrow's split at Unicode spaces looks past the end of a text, and may then miss its last one.
    return words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _TERM_SEPARATOR_PATTERN, " "))
    )
