"""Product quantization of vectors to one byte per subvector (Jégou, Douze and Schmid, 2011).

Components are converted to fixed-point integers, which have low cardinality within a dimension.
Vectors are therefore stored in dictionary-encoded blocks, with one dictionary per dimension. Lookup
tables of squared differences between dictionary values and centroids are computed once per block,
so subvector distances need only lookups and additions, with no multiplication.

All arithmetic is on integers, so the codes do not depend on partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_values,
)
from larder.llm.saved_arrays import load_arrays, save_arrays
from larder.storage.scratch import materialized_meanwhile

_BLOCK_SCHEMA = "dictionaries array<array<long>>, codes binary"
_SUM_SCHEMA = "cell long, total long, members long"
_GATHER_BATCH_SIZE = 256


def _check_block_rows(block_rows: int) -> None:
    """Validate the block size. Larger blocks could overflow the two-byte dictionary codes."""
    if not 1 <= block_rows <= 2**16:
        raise ValueError("block_rows must be from 1 to 65,536")


@dataclass(frozen=True)
class CodebookSettings:
    """Settings for codebook training.

    Attributes:
        parts: Number of contiguous, equal-length subvectors per vector.
        entries: Number of centroids in each subvector's codebook.
        rounds: Number of k-means iterations.
        scale: Fixed-point scale. A component ``x`` becomes the integer ``floor(scale * x)``.
        block_rows: Maximum vectors per dictionary-encoded block. Does not affect results.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    block_rows: int = 8192

    def __post_init__(self):
        if not 1 <= self.entries <= 2**8:
            raise ValueError("entries must be from 1 to 256")
        _check_block_rows(self.block_rows)


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks and their fixed-point scale.

    ``entries`` holds the integer centroids, indexed by subvector, centroid and component.
    """

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        """The number of vector dimensions that the codebooks encode."""
        n_subvectors, _, subvector_dim = self.entries.shape
        return n_subvectors * subvector_dim

    def sha256(self) -> str:
        """Return the digest of all centroid components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory."""
        flat_centroids = self.entries.ravel()
        shape = self.entries.shape
        save_arrays(
            spark, path, entries=flat_centroids, shape=shape, scale=[self.scale]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`."""
        arrays = load_arrays(spark, path)
        centroids = arrays["entries"].to_numpy().reshape(arrays["shape"].to_pylist())
        return cls(centroids, arrays["scale"][0].as_py())


def train_codebooks(
    embeddings: DataFrame, settings: CodebookSettings = CodebookSettings()
) -> Codebooks:
    """Train codebooks on every valid ``embedding`` with k-means (Lloyd's algorithm).

    A vector is invalid if it is null or has a null or non-finite component. Valid vectors are
    zero-padded to the maximum length, rounded up to a multiple of the subvector count. Centroids
    are initialized from the vectors with the smallest ``vec_id``, with nulls last and ties broken
    by component values. If there are too few vectors, there is one centroid per vector, possibly
    none. Each centroid is updated to the floored mean of its assigned subvectors, or left unchanged
    if its cluster is empty. Rows are not deduplicated, and other columns are ignored.
    ``embeddings`` is scanned three times.

    Raises:
        InputError: A component is so large that a squared distance could overflow 64 bits.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(_is_valid_embedding())
    width = (
        -(-_validated_max_length(valid_df, settings.scale) // settings.parts)
        * settings.parts
    )
    points = valid_df.select(
        "vec_id", _to_fixed_point(width, settings.scale).alias("point")
    )
    seed_rows = points.orderBy(F.asc_nulls_last("vec_id"), "point").take(
        settings.entries
    )
    shape = (len(seed_rows), settings.parts, width // settings.parts)
    centroids = (
        np.array([row.point for row in seed_rows], np.int64)
        .reshape(shape)
        .transpose(1, 0, 2)
    )
    if centroids.size:
        encode_blocks = partial(_blocks, width=width, block_rows=settings.block_rows)
        blocks = points.select("point").mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        with materialized_meanwhile(
            blocks, embeddings.sparkSession
        ) as materialized_blocks:
            for _ in range(settings.rounds):
                centroids = _update_centroids(centroids, materialized_blocks)
    return Codebooks(centroids, settings.scale)


def encode_vectors(
    embeddings: DataFrame,
    codebooks: Codebooks,
    block_rows: int = CodebookSettings.block_rows,
) -> DataFrame:
    """Replace each valid ``embedding`` with its ``code`` and ``error``, dropping invalid rows.

    The code has one byte per subvector: the index of the nearest centroid, with ties going to the
    lowest index. The error is the sum of squared distances to those centroids, in fixed-point
    units. Rows are encoded independently. Other columns are preserved, except that any existing
    ``code`` or ``error`` column is replaced.

    Raises:
        InputError: A vector is too long, a component is too large, or there are vectors to encode
            but the codebooks are empty.
    """
    _check_block_rows(block_rows)
    valid_df = embeddings.drop("code", "error").filter(_is_valid_embedding())
    if _validated_max_length(valid_df, codebooks.scale) > codebooks.width:
        raise InputError(f"the codebooks encode at most {codebooks.width} components")
    if not codebooks.entries.shape[1] and not valid_df.isEmpty():
        raise InputError("the codebooks were learnt from no vectors")
    centroids = codebooks.entries
    width = codebooks.width

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block, points in _iter_matrices(batches, width, block_rows):
            assignments, distances = find_nearest_centroids(
                *dictionary_encode(points), centroids
            )
            codes = to_binary_array(
                assignments.T.ravel(), np.arange(len(points) + 1) * len(centroids)
            )
            errors = distances.sum(axis=0)
            yield pa.record_batch(
                {"others": block["others"], "code": codes, "error": errors}
            )

    escaped_names = (
        name.replace("`", "``") for name in valid_df.drop("embedding").columns
    )
    passthrough = F.struct(*(F.col(f"`{name}`") for name in escaped_names))
    points = valid_df.select(
        passthrough.alias("others"),
        _to_fixed_point(width, codebooks.scale).alias("point"),
    )
    schema = (
        points.drop("point")
        .schema.toNullable()
        .add("code", "binary")
        .add("error", "long")
    )
    return points.mapInArrow(encode, schema).select("others.*", "code", "error")


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Set ``embedding`` to the vector reconstructed from each ``code``.

    The embedding is null if the code is null, has the wrong length or contains an out-of-range
    centroid index. Rows are decoded independently and keep their other columns. Empty input
    produces empty output.
    """
    # Fixed-point conversion rounds down, so the quantization step's midpoint is the best estimate.
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)
    n_subvectors = len(centroids)
    width = codebooks.width

    @F.arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        code_bytes, code_offsets = flatten_values(codes.fill_null(b""))
        is_valid = np.diff(code_offsets) == n_subvectors
        centroid_ids = code_bytes[
            code_offsets[:-1][is_valid, None] + np.arange(n_subvectors)
        ]
        is_in_range = (centroid_ids < centroids.shape[1]).all(axis=1)
        is_valid[np.flatnonzero(is_valid)] = is_in_range
        vectors = centroids[np.arange(n_subvectors), centroid_ids[is_in_range]].ravel()
        vector_offsets = lengths_to_offsets(is_valid * width)
        return pa.ListArray.from_arrays(
            vector_offsets, vectors, mask=pa.array(~is_valid)
        )

    return encoded_df.withColumn("embedding", decode("code"))


def dictionary_encode(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each dimension's distinct values and a (dimension, point) array of their indices."""
    dictionaries = []
    codes = np.empty(points.T.shape, "<u2")
    for dimension, components in enumerate(points.T):
        values, codes[dimension] = np.unique(components, return_inverse=True)
        dictionaries.append(values)
    return dictionaries, codes


def find_nearest_centroids(
    dictionaries: list[np.ndarray], codes: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid ids and squared distances for a dictionary-encoded block.

    Both arrays are indexed by subvector, then by vector.
    """
    n_subvectors, n_centroids, subvector_dim = entries.shape
    n_vectors = codes.shape[1]
    assignments = np.empty((n_subvectors, n_vectors), np.uint8)
    min_distances = np.empty((n_subvectors, n_vectors), np.int64)
    for subvector, codebook in enumerate(entries):
        dims = slice(subvector * subvector_dim, (subvector + 1) * subvector_dim)
        pairs = zip(dictionaries[dims], codebook.T, strict=True)
        tables = [
            np.square(values[:, None] - components) for values, components in pairs
        ]
        # Use int32 when the largest possible sum fits, which halves the bytes read by the lookups.
        dtype = (
            np.int32 if sum(int(table.max()) for table in tables) < 2**31 else np.int64
        )
        tables = [table.astype(dtype) for table in tables]
        for start in range(0, n_vectors, _GATHER_BATCH_SIZE):
            rows = slice(start, min(start + _GATHER_BATCH_SIZE, n_vectors))
            distances = np.zeros((rows.stop - start, n_centroids), dtype)
            for table, dim_codes in zip(tables, codes[dims, rows], strict=True):
                distances += table.take(dim_codes, axis=0)
            assignments[subvector, rows], min_distances[subvector, rows] = (
                distances.argmin(axis=1),
                distances.min(axis=1),
            )
    return assignments, min_distances


def _is_valid_embedding() -> Column:
    return F.forall("embedding", lambda component: F.abs(component) < float("inf"))


def _validated_max_length(valid_df: DataFrame, scale: int) -> int:
    """Return the maximum vector length, after checking that squared distances cannot overflow."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    max_length, max_abs = (
        n or 0 for n in valid_df.agg(F.max(F.size("embedding")), F.max(max_abs)).first()
    )
    if max_length * (2 * scale * (int(max_abs) + 1)) ** 2 >= 2**63:
        raise InputError(
            f"a component of {max_abs:g} is too large for the scale {scale}"
        )
    return max_length


def _to_fixed_point(width: int, scale: int) -> Column:
    quantized = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return F.concat(
        quantized, F.array_repeat(F.lit(0).cast("long"), width - F.size("embedding"))
    )


def _iter_matrices(
    batches: Batches, width: int, block_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            block = batch.slice(start, block_rows)
            yield block, block["point"].flatten().to_numpy().reshape(
                block.num_rows, width
            )


def _blocks(batches: Batches, width: int, block_rows: int) -> Iterator[pa.RecordBatch]:
    for _, points in _iter_matrices(batches, width, block_rows):
        dictionaries, codes = dictionary_encode(points)
        offsets = lengths_to_offsets([len(values) for values in dictionaries])
        dictionary_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(dictionaries)
        )
        dictionary_column = pa.ListArray.from_arrays([0, width], dictionary_lists)
        yield pa.record_batch(
            {"dictionaries": dictionary_column, "codes": [codes.tobytes()]}
        )


def _update_centroids(entries: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Run one k-means iteration. Each task emits one partial sum per centroid component."""
    sums = blocks.mapInArrow(
        partial(_partial_centroid_sums, entries=entries), _SUM_SCHEMA
    ).groupBy("cell")
    sums = sums.agg(
        F.sum("total").alias("total"), F.sum("members").alias("members")
    ).toArrow()
    flat_indices, totals, counts = (column.to_numpy() for column in sums.columns)
    updated = entries.flatten()
    updated[flat_indices] = totals // counts
    return updated.reshape(entries.shape)


def _partial_centroid_sums(
    batches: Batches, entries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(entries.shape, np.int64)
    counts = np.zeros(entries.shape, np.int64)
    _, n_centroids, subvector_dim = entries.shape
    for batch in batches:
        for dictionary_lists, packed_codes in zip(
            batch["dictionaries"], batch["codes"], strict=True
        ):
            dictionaries = [
                values.values.to_numpy() for values in dictionary_lists.values
            ]
            codes = np.frombuffer(packed_codes.as_buffer(), "<u2").reshape(
                len(dictionaries), -1
            )
            assignments, _ = find_nearest_centroids(dictionaries, codes, entries)
            for dimension, values in enumerate(dictionaries):
                subvector, position = divmod(dimension, subvector_dim)
                np.add.at(
                    totals[subvector, :, position],
                    assignments[subvector],
                    values[codes[dimension]],
                )
            counts += np.stack(
                [np.bincount(ids, None, n_centroids) for ids in assignments]
            )[..., None]
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": flat_indices,
            "total": totals.take(flat_indices),
            "members": counts.take(flat_indices),
        }
    )
