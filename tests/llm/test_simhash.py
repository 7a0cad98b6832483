"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from larder.llm import vantage_trees
from larder.llm.components import connected_components
from larder.llm.queries import read_documents, simhash_groups
from larder.llm.simhash import drop_near_duplicates, near_duplicate_groups
from larder.llm.vantage_trees import (
    find_near_duplicate_edges,
    find_close_pairs,
    build_forest,
    route_to_leaves,
)
from tests.llm.corpus import (
    create_df_from_texts,
    get_physical_plan,
    generate_prose,
    read_corpus,
)
from tests.support import rows


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> set:
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def generate_clustered_fingerprints(n_clusters: int) -> np.ndarray:
    """Generate random fingerprints, variants with 1-5 flipped bits, and one dense cluster."""
    rng = np.random.default_rng(1)
    points = list(range(200))
    for center in rng.integers(0, 2**64, n_clusters, np.uint64).tolist():
        flips = (rng.choice(64, count, replace=False).tolist() for count in range(6))
        points += [center ^ sum(1 << bit for bit in bits) for bits in flips]
    return np.unique(np.array(points, np.uint64))


def test_groups_match_brute_force_comparison(spark, corpus_dir):
    documents = read_corpus(corpus_dir)
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_fingerprint(row["text"] or "") for row in documents]
    edges = [
        (ids[a], ids[b])
        for a, b in brute_force_close_pairs(np.array(fingerprints, np.uint64), 3)
    ]
    labels = reference_connected_components(ids, edges)
    expected = [
        (n, f"{bits:016x}", labels[n])
        for n, bits in zip(ids, fingerprints, strict=True)
    ]
    assert rows(simhash_groups(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_tree_finds_each_close_pair_exactly_once(max_distance):
    points = generate_clustered_fingerprints(400)
    leaves = find_close_pairs(points, max_distance)
    actual = [tuple(pair) for leaf in leaves for pair in np.column_stack(leaf).tolist()]
    assert sorted(actual) == sorted(brute_force_close_pairs(points, max_distance))


@pytest.mark.parametrize("max_distance", [1, 3, 5])
def test_close_pairs_share_at_least_one_shard(max_distance):
    points = generate_clustered_fingerprints(500)
    overlap = max_distance // 2
    point_shards = [set() for _ in points]
    for indices, shards in route_to_leaves(
        build_forest(points[::4], overlap, 20), points, overlap
    ):
        for point_idx, shard in zip(indices, shards, strict=True):
            point_shards[point_idx].add(shard)
    assert len(set.union(*point_shards)) > 5 * np.mean(
        [len(shards) for shards in point_shards]
    )
    assert all(
        point_shards[a] & point_shards[b]
        for a, b in brute_force_close_pairs(points, max_distance)
    )


def test_small_shards_and_tiles_preserve_connected_components(spark):
    points = generate_clustered_fingerprints(100)
    signed = points.view(np.int64).tolist()
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = rows(
        find_near_duplicate_edges(fingerprints, 3, shard_rows=128, tile_rows=50)
    )
    expected = [(signed[a], signed[b]) for a, b in brute_force_close_pairs(points, 3)]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_subtrees_built_on_executors_keep_shards_small_and_preserve_components(large):
    points = generate_clustered_fingerprints(500)
    signed = points.view(np.int64).tolist()
    fingerprints = large.createDataFrame(pa.table({"fingerprint": signed}))
    tile_pairs_spy = mock.Mock(wraps=vantage_trees._in_tile_pairs)
    with mock.patch.object(vantage_trees, "_in_tile_pairs", tile_pairs_spy):
        edges = rows(
            find_near_duplicate_edges(
                fingerprints, 3, shard_rows=64, tile_rows=200, max_sample=400
            )
        )
    shard_sizes = rows(
        tile_pairs_spy.call_args.args[0].groupBy("shard").count(), "count"
    )
    # The few oversized shards contain the dense cluster, which no vantage point can split.
    assert np.quantile(shard_sizes, 0.9) <= 64
    expected = [(signed[a], signed[b]) for a, b in brute_force_close_pairs(points, 3)]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 400)]
        + [(-2, -1)] * 2
    )
    labels = dict(
        rows(
            connected_components(spark.createDataFrame(edges, "left long, right long"))
        )
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[n], expected[n]) for n in expected})
        == len(set(labels.values()))
        == 3
    )


def test_keeps_first_of_exact_and_near_duplicates(spark):
    original = generate_prose(5, words=3000)
    texts = [
        generate_prose(6),
        original,
        original + " one more",
        original.replace("the", "THE"),
        generate_prose(6),
    ]
    assert rows(drop_near_duplicates(create_df_from_texts(spark, texts)), "doc_id") == [
        (0,),
        (1,),
    ]


def test_deduplication_shuffles_texts_once(spark, given_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(drop_near_duplicates(read_documents(session, given_dir)))
    post_join_plan, _ = plan.split("SortMergeJoin", 1)
    assert "Exchange" not in post_join_plan


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(unruly):
    groups = rows(near_duplicate_groups(unruly), "doc_id", "component_id")
    assert groups == [(None, None), (None, 5), (1, 1), (1, 1), (2, 2), (2, 2), (5, 5)]
    assert rows(drop_near_duplicates(unruly)) == rows(
        unruly.filter("text IS NOT NULL").distinct()
    )
