"""Tests that dictionary-encoded product quantization matches a brute-force reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.errors import InputError
from larder.llm.queries import vector_codes
from larder.llm.vector_codes import (
    Codebooks,
    CodebookSettings,
    decode_vectors,
    dictionary_encode,
    encode_vectors,
    find_nearest_centroids,
    train_codebooks,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_sample_data_dir, rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(vectors: list, ids: list | None = None) -> pa.Table:
    labels = [[None, 0, 1][i % 3] for i in range(len(vectors))]
    return pa.table([ids or list(range(len(vectors), 0, -1)), vectors, labels], SCHEMA)


def plain_distances(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((parts[:, None, :] - codebook[None, :, :]) ** 2).sum(axis=2)


def reference_lloyd_codes(embeddings: pa.Table) -> list[tuple]:
    valid_rows = [
        row
        for row in embeddings.sort_by("vec_id").to_pylist()
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    points = np.array(
        [[math.floor(1024 * x) for x in row["embedding"]] for row in valid_rows]
    )
    codes, errors, components = [], 0, []
    for parts in np.split(points, 4, axis=1):
        codebook = parts[:256].copy()
        for _ in range(4):
            assignments = plain_distances(parts, codebook).argmin(axis=1)
            for centroid_id, count in Counter(assignments).items():
                codebook[centroid_id] = (
                    parts[assignments == centroid_id].sum(axis=0) // count
                )
        codes.append(plain_distances(parts, codebook).argmin(axis=1))
        errors += plain_distances(parts, codebook).min(axis=1)
        components += codebook.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors, strict=True):
        error_by_label[row["label"]] += error
    return [
        (
            row["vec_id"],
            bytes(code.tolist()).hex(),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(
            valid_rows, np.transpose(codes), errors, strict=True
        )
    ]


def test_codes_match_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    expected = reference_lloyd_codes(pq.read_table(f"{data_dir}/embeddings.parquet"))
    assert rows(vector_codes(spark, data_dir)) == expected


@pytest.mark.parametrize("count", [0, 5, 700])
def test_handles_ties_duplicates_invalid_vectors_and_small_inputs(
    spark, tmp_path, count
):
    coarse_vectors = (
        np.random.default_rng(0).integers(-3, 3, (count, 16)) / 700
    ).tolist()
    invalid_vectors = [
        [0.0] * 15 + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    embeddings = make_embeddings_table(
        [*coarse_vectors, *coarse_vectors[:3], *invalid_vectors, None]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert rows(vector_codes(spark, str(tmp_path))) == (
        reference_lloyd_codes(embeddings) if count else []
    )


@pytest.mark.parametrize("spread", [5, 10**7])
def test_nearest_centroids_are_exact_for_narrow_and_wide_value_ranges(spread):
    rng = np.random.default_rng(1)
    points, centroids = (
        rng.integers(-spread, spread, shape) for shape in ((600, 6), (2, 40, 3))
    )
    nearest, min_distances = find_nearest_centroids(
        *dictionary_encode(points), centroids
    )
    expected = np.array(
        list(map(plain_distances, np.split(points, 2, axis=1), centroids))
    )
    assert (nearest == expected.argmin(axis=2)).all() and (
        min_distances == expected.min(axis=2)
    ).all()


def test_codebooks_are_independent_of_block_size_and_partitioning(spark, output_dir):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).tolist()
    embeddings_df = spark.createDataFrame(make_embeddings_table(vectors))
    baseline = train_codebooks(embeddings_df.coalesce(1), CodebookSettings(entries=16))
    baseline.save(spark, output_dir)
    repartitioned = train_codebooks(
        embeddings_df.repartition(5), CodebookSettings(entries=16, block_rows=7)
    )
    assert (repartitioned.entries == Codebooks.load(spark, output_dir).entries).all()


def test_round_trip_pads_short_vectors_and_preserves_other_columns(spark):
    vectors = [[0.5, -1.0, 2.0, 0.25, 3.0], [1.0], []]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(make_embeddings_table(vectors, [None, 7, 7]))
    )
    codebooks = train_codebooks(embeddings_df)
    encoded_df = encode_vectors(embeddings_df, codebooks)
    assert sorted(encoded_df.columns) == sorted(
        {*embeddings_df.columns} - {"embedding"}
    )
    assert rows(encoded_df, "error", "`odd.name`") == [(0, "odd.name")] * 3
    decoded = [
        vector for (vector,) in rows(decode_vectors(encoded_df, codebooks), "embedding")
    ]
    padded = sorted(vector + [0.0] * (8 - len(vector)) for vector in vectors)
    np.testing.assert_allclose(decoded, padded, atol=1 / 1024)
    with pytest.raises(InputError, match="at most 8"):
        encode_vectors(
            spark.createDataFrame(make_embeddings_table([[0.0] * 9])), codebooks
        )


def test_null_and_invalid_codes_decode_to_null_without_affecting_other_rows(spark):
    codebooks = Codebooks(np.array([[[1], [2]], [[3], [4]]]), scale=1)
    # Includes synthetic invalid codes: too short, too long, or with an out-of-range centroid index.
    codes = [None, b"\0\1", b"\1", b"\1\1\1", b"", b"\2\0", b"\1\0"]
    encoded_df = spark.createDataFrame(
        list(enumerate(codes)), "vec_id long, code binary"
    ).coalesce(1)
    decoded = [vector for *_, vector in rows(decode_vectors(encoded_df, codebooks))]
    assert decoded == [None, [1.5, 4.5], None, None, None, None, [2.5, 3.5]]
    empty_codebooks = Codebooks(np.zeros((2, 0, 0), np.int64), scale=1)
    assert rows(decode_vectors(encoded_df, empty_codebooks), "embedding") == [
        (None,)
    ] * len(codes)


def test_encodes_with_no_extra_columns_or_special_column_names(spark):
    codebooks = Codebooks(np.array([[[1], [2]], [[3], [4]]]), scale=1)
    embeddings_df = spark.createDataFrame(make_embeddings_table([[2.0, 1.0]])).drop(
        "label"
    )
    assert rows(encode_vectors(embeddings_df.drop("vec_id"), codebooks)) == [
        (b"\1\0", 4)
    ]
    backtick_df = embeddings_df.withColumnRenamed("vec_id", "a`b")
    assert rows(encode_vectors(backtick_df, codebooks)) == [(1, b"\1\0", 4)]
    with pytest.raises(ValueError, match="block_rows"):
        encode_vectors(embeddings_df, codebooks, block_rows=2**16 + 1)


def test_rejects_components_that_would_overflow_distances(spark):
    with pytest.raises(InputError, match="too large"):
        train_codebooks(
            spark.createDataFrame(make_embeddings_table([[1e30, 0.0, 0.0, 0.0]]))
        )
