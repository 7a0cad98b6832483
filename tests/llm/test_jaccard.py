"""Tests that the Jaccard similarity join yields the same clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.jaccard import jaccard_groups, find_similar_sets
from larder.llm.queries import shingle_groups
from larder.llm.shingles import shingle_sets
from larder.llm.skip_lists import JaccardThreshold, matching_entries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_from_texts,
    generate_prose,
    read_corpus,
)
from tests.support import rows


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(left: set, right: set, percent: int = 80) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        if right not in clusters[left] and is_similar(sets[left], sets[right], percent):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, len(sets[doc_id]), min(clusters[doc_id])) for doc_id in sets)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate short texts by editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [rng.sample(range(90), rng.randint(1, 40)) for _ in range(25)]
    for _ in range(400):
        sampled_words = [word for word in rng.choice(texts) if rng.random() > 0.1]
        texts.append(sampled_words + rng.choices(range(120), k=rng.randint(0, 5)))
    return [" ".join(f"w{word}" for word in words) for words in texts]


def test_hashing_shingles_preserves_intersection_sizes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a b c d e",
        "A b c d e f",
        "b a c d",
    ]
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), 5).to_pylist()]
    unhashed = [shingles(text) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed, unhashed)
    ]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_block_skipping_matches_positional_filter(percent):
    rng = np.random.default_rng(percent)
    sizes = rng.integers(1, 40, 600)
    entries = np.array(
        [rng.integers(0, 3, 600), sizes, rng.integers(0, sizes // 3 + 1)]
    )
    list_ids, sizes, positions = entries[:, np.lexsort(entries[::-1])]
    is_probe = rng.random(600) < 0.5
    remaining = sizes - positions
    batches = matching_entries(
        list_ids, sizes, positions, is_probe, JaccardThreshold(percent)
    )
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (probe, entry)
        for probe in np.flatnonzero(is_probe)
        for entry in np.flatnonzero(
            ~is_probe & (list_ids == list_ids[probe]) & (sizes <= sizes[probe])
        )
        if (100 + percent) * min(remaining[[probe, entry]])
        >= percent * sum(sizes[[probe, entry]])
    ]


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_corpus(corpus_dir)}
    assert rows(shingle_groups(spark, corpus_dir)) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent, tile_rows", [(80, 3), (65, 4096)])
def test_clusters_match_brute_force_with_borderline_pairs_and_tiling(
    large, percent, tile_rows
):
    texts = generate_near_duplicates(percent)
    actual = jaccard_groups(create_df_from_texts(large, texts), 1, percent, tile_rows)
    assert rows(actual) == brute_force_clusters(dict(enumerate(texts)), 1, percent)


def test_near_duplicates_add_about_one_edge_each_and_shared_passages_add_none(spark):
    words = generate_prose(1, 200).split()
    near_duplicates = [
        " ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(200)
    ]
    shared_passage_texts = [
        f"{generate_prose(2, 150)} {generate_prose(100 + i, 30)}" for i in range(200)
    ]
    threshold_pair = [" ".join(map(str, range(length))) for length in (8, 9)]
    texts = [*near_duplicates, *shared_passage_texts, *threshold_pair]
    similar = find_similar_sets(create_df_from_texts(spark, texts * 2))
    members = rows(similar.members, "set_id", "doc_id")
    sets = {set_id: shingles(texts[doc_id % len(texts)]) for set_id, doc_id in members}
    edges = rows(similar.links)
    assert len(sets) == len(texts) and 200 <= len(edges) < 250
    assert all(is_similar(sets[left], sets[right]) for left, right in edges)
    assert [4, 5] in [sorted(len(sets[set_id]) for set_id in edge) for edge in edges]


def test_preserves_duplicate_rows_duplicate_ids_and_null_ids(unruly):
    assert rows(jaccard_groups(unruly)) == [
        (None, 0, None),
        (None, 116, None),
        *[(1, 116, 1)] * 2,
        *[(2, 116, 2)] * 2,
        (5, 0, 5),
    ]


def test_rejects_zero_similarity_threshold(unruly):
    with pytest.raises(ValueError, match="similarity"):
        jaccard_groups(unruly, percent=0)
