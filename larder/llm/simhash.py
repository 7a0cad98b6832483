"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

Texts are reduced to 64-bit fingerprints map-side. Fingerprints are deduplicated before the search,
so a group of exact duplicates costs the same as a single document, regardless of its size.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import Batches
from larder.llm.components import connected_components
from larder.llm.expressions import KEY_TYPE, document_key, text_or_empty
from larder.llm.vantage_trees import find_near_duplicate_edges
from larder.operators.keyed import lookup
from larder.storage.scratch import materialize

_SHINGLE_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **sharding_options: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    ``sharding_options`` are forwarded to
    :func:`~larder.llm.vantage_trees.find_near_duplicate_edges` and never affect the result.

    Null texts and texts with no words have fingerprint 0 and therefore form one group. Long texts
    are not truncated. Duplicate rows each produce an output row. Rows with a null id are matched
    like any other, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, sharding_options)
    return lookup(members_df, _select_representatives(members_df), ["group"]).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **sharding_options: int,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. If several rows share that id, only one is kept.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, sharding_options)
    keyed_df = docs.select(document_key().alias("first"), F.struct("*").alias("row"))
    representatives_df = keyed_df.join(
        _select_representatives(members_df).select("first"), "first"
    )
    return representatives_df.dropDuplicates(["first"]).select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    sharding_options: dict[str, int],
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (labelled by a fingerprint)."""

    def compute_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    fingerprints_df = materialize(
        texts_df.mapInArrow(compute_fingerprints, f"key {KEY_TYPE}, fingerprint long")
    )
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, **sharding_options)
    )
    labelled_df = lookup(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return labelled_df.select(
        "key", "fingerprint", F.coalesce("label", "fingerprint").alias("group")
    )


def _select_representatives(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("group").agg(F.min("key").alias("first"))
