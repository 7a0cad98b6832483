"""Exact near-neighbour search over 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

A node splits fingerprints by their Hamming distance to its vantage point. By the triangle
inequality, if two fingerprints differ in ``r`` bits, those distances differ by at most ``r``. So
only fingerprints near the node's radius go to both children; the rest are pruned from one branch.

Trees are used in two stages. A forest partitions the fingerprints into shards that overlap at their
boundaries, so every close pair shares at least one shard. Each shard is then searched with a tree.
Only the top of the forest, which is bounded in size, is built on the driver. If its leaves are
still too large, tasks recursively build a subtree below each one.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import Batches
from larder.llm.expressions import uniform_draw
from larder.operators.keyed import lookup
from larder.storage.scratch import materialize

# Fingerprints that differ in r bits differ in at most r // 2 bits of one of these halves. One tree
# per half therefore needs much less overlap than one tree for all bits: at r = 3, the total row
# count across shards grows as n ** 1.2 instead of n ** 1.6.
_HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_NODE = np.dtype([("mask", "u8"), ("vantage", "u8"), ("radius", "i8"), ("inner", "i8")])
_DEALT_SCHEMA = "fingerprint long, mask long, shard long"
_VANTAGE_TRIALS = 8
_WORST_USEFUL_SPLIT = 0.8
_SAMPLED_PER_SHARD = 64
_LEAF_FINGERPRINTS = 96


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int = 8192,
    tile_rows: int = 131_072,
    max_sample: int = 65_536,
) -> DataFrame:
    """Return ``(left, right)`` edges between near-duplicate fingerprints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    Each task emits a spanning forest of the pairs it finds, so the number of edges for a dense
    cluster of near-duplicates is linear in its size.

    Args:
        fingerprints: Distinct values in a ``fingerprint`` column. Scanned several times.
        max_distance: Maximum Hamming distance between the endpoints of an edge.
        shard_rows: Target number of rows per shard.
        tile_rows: Larger shards, such as clusters that no vantage point can split, are divided into
            tiles of this size. Every pair of tiles is searched in a task, so no match is missed.
        max_sample: Maximum sample size for building one tree. Only affects shard balance.
    """
    final_rate = min(_SAMPLED_PER_SHARD / shard_rows, 1.0)
    overlap = max_distance // len(_HALVES)
    leaf_size = max(final_rate * shard_rows, _VANTAGE_TRIALS)
    sample_rate = min(final_rate, max_sample / max(fingerprints.count(), 1))
    sample = _unsigned_fingerprints(
        fingerprints.sample(sample_rate, seed=0).limit(max_sample).toArrow()
    )
    forest = build_forest(sample, overlap, leaf_size)

    def assign_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _route_batches(batches, forest, overlap, len(_HALVES))

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = _find_component_roots(
            len(points), find_close_pairs(points.view(np.uint64), max_distance)
        )
        is_non_root = roots != np.arange(len(points))
        return pa.table(
            {"left": points[roots[is_non_root]], "right": points[is_non_root]}
        )

    sharded = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, _DEALT_SCHEMA
    )
    while sample_rate < final_rate:
        sample_rate = min(sample_rate * max(max_sample / leaf_size, 2), final_rate)
        tiled = materialize(_with_tiles(sharded, tile_rows))
        shard_sample_rate = F.least(F.lit(sample_rate), max_sample / F.col("rows"))
        sharded = _split_shards(tiled, shard_sample_rate, overlap, leaf_size)
    tile_pairs = _in_tile_pairs(sharded, tile_rows).groupBy(
        "shard", "first_tile", "second_tile"
    )
    return tile_pairs.applyInArrow(search_shard, "left long, right long")


def _route_batches(
    batches: Batches, forest: np.ndarray, overlap: int, roots: int
) -> Iterator:
    """Emit each fingerprint once per leaf it reaches, along with that leaf's bit mask."""
    for batch in batches:
        points = batch["fingerprint"].to_numpy()
        for rows, leaves in route_to_leaves(
            forest, points.view(np.uint64), overlap, roots
        ):
            masks = forest["mask"][leaves].view(np.int64)
            yield pa.record_batch(
                {"fingerprint": points[rows], "mask": masks, "shard": leaves}
            )


def _split_shards(
    tiled: DataFrame, sample_rate: Column, overlap: int, leaf_size: float
) -> DataFrame:
    """Build a subtree from a sample of each shard, then route the shard through it tile by tile."""

    def build_subtree(sample: pa.Table) -> pa.Table:
        masks = sample["mask"].to_numpy()[:1].view(np.uint64)
        tree = build_forest(
            np.sort(_unsigned_fingerprints(sample)), overlap, leaf_size, masks
        )
        return sample.select(["shard", "mask", "tiles"])[:1].append_column(
            "tree", [[bytes(tree)]]
        )

    def route_tile(tile: pa.Table, tree_table: pa.Table) -> pa.Table:
        if tree_table.num_rows and tile.num_rows:
            tree = np.frombuffer(tree_table["tree"][0].as_py(), _NODE)
            leaves = pa.Table.from_batches(
                _route_batches(tile.to_batches(), tree, overlap, roots=1)
            )
            return leaves.append_column(
                "parent", pa.repeat(tree_table["shard"][0], leaves.num_rows)
            )
        return tile.select(["fingerprint", "mask", "shard"]).append_column(
            "parent", tile["shard"]
        )

    samples = tiled.filter(uniform_draw("shard", "fingerprint") < sample_rate).groupBy(
        "shard", "mask"
    )
    trees = samples.applyInArrow(
        build_subtree, "shard long, mask long, tiles long, tree binary"
    )
    trees_by_tile = (
        materialize(trees)
        .withColumn("own", _explode_tiles())
        .groupBy("shard", "mask", "own")
    )
    tiles = tiled.groupBy("shard", "mask", "own")
    leaves = tiles.cogroup(trees_by_tile).applyInArrow(
        route_tile, f"{_DEALT_SCHEMA}, parent long"
    )
    return leaves.withColumn("shard", F.xxhash64("parent", "shard")).drop("parent")


def _with_tiles(dealt: DataFrame, tile_rows: int) -> DataFrame:
    """Add the shard's row and tile counts (``rows``, ``tiles``) and each row's tile (``own``)."""
    shard_sizes = dealt.groupBy("shard").agg(F.count("*").alias("rows"))
    with_counts = lookup(dealt, shard_sizes, ["shard"]).withColumn(
        "tiles", F.ceil(F.col("rows") / tile_rows)
    )
    return with_counts.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "tiles"))


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))


def _in_tile_pairs(dealt: DataFrame, tile_rows: int) -> DataFrame:
    paired = _with_tiles(dealt, tile_rows).withColumn("other", _explode_tiles())
    return paired.filter("own != other OR tiles = 1").select(
        "fingerprint",
        "shard",
        F.least("own", "other").alias("first_tile"),
        F.greatest("own", "other").alias("second_tile"),
    )


def build_forest(
    sample: np.ndarray, overlap: int, leaf_size: float, masks: Sequence[int] = _HALVES
) -> np.ndarray:
    """Build one tree per bit mask and return a flat array of nodes, roots first.

    A node's outer child is stored directly after its ``inner`` child.
    """
    rng = np.random.default_rng(0)
    nodes = [(mask, 0, 0, -1) for mask in masks]
    stack = [(root, mask, sample & np.uint64(mask)) for root, mask in enumerate(masks)]
    while stack:
        node_id, mask, points = stack.pop()
        if len(points) <= leaf_size:
            continue
        max_child_size, radius, vantage = min(
            (
                *_find_balanced_split(_hamming_distances(points, vantage), overlap),
                vantage,
            )
            for vantage in rng.choice(points, _VANTAGE_TRIALS)
        )
        if max_child_size <= _WORST_USEFUL_SPLIT * len(points):
            distances = _hamming_distances(points, vantage)
            nodes[node_id] = (mask, vantage, radius, len(nodes))
            stack.append((len(nodes), mask, points[distances <= radius]))
            stack.append((len(nodes) + 1, mask, points[distances > radius - overlap]))
            nodes += [(mask, 0, 0, -1)] * 2
    return np.array(nodes, _NODE)


def route_to_leaves(
    forest: np.ndarray, points: np.ndarray, overlap: int, roots: int = len(_HALVES)
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(point indices, leaf ids)`` for the points that reach a leaf at each tree level."""
    rows = np.tile(np.arange(len(points)), roots)
    node_ids = np.repeat(np.arange(roots), len(points))
    while len(rows):
        nodes = forest[node_ids]
        is_leaf = nodes["inner"] < 0
        if is_leaf.any():
            yield rows[is_leaf], node_ids[is_leaf]
        distances = _hamming_distances(points[rows] & nodes["mask"], nodes["vantage"])
        to_inner = ~is_leaf & (distances <= nodes["radius"])
        to_outer = ~is_leaf & (distances > nodes["radius"] - overlap)
        rows = np.append(rows[to_inner], rows[to_outer])
        node_ids = np.append(nodes["inner"][to_inner], nodes["inner"][to_outer] + 1)


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance``, one leaf at a time.

    The points must be distinct. The tree is built and queried with all points in one traversal.
    """
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices)]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_FINGERPRINTS:
            is_close = (
                _hamming_distances(points[members, None], points[queries])
                <= max_distance
            )
            member_idx, query_idx = np.divmod(np.flatnonzero(is_close), len(queries))
            is_ordered = members[member_idx] < queries[query_idx]
            yield members[member_idx[is_ordered]], queries[query_idx[is_ordered]]
            continue
        vantage = points[members[len(members) // 2]]
        member_dist = _hamming_distances(points[members], vantage)
        query_dist = _hamming_distances(points[queries], vantage)
        _, radius = _find_balanced_split(member_dist, overlap=0)
        stack.append(
            (
                members[member_dist <= radius],
                queries[query_dist <= radius + max_distance],
            )
        )
        stack.append(
            (members[member_dist > radius], queries[query_dist > radius - max_distance])
        )


def _find_balanced_split(distances: np.ndarray, overlap: int) -> tuple[int, int]:
    """Return ``(size of the larger child, radius)`` for the most balanced split."""
    inner_sizes = np.cumsum(np.bincount(distances))
    outer_sizes = (
        len(distances)
        - np.append(np.zeros(overlap, int), inner_sizes)[: len(inner_sizes)]
    )
    max_child_sizes = np.maximum(inner_sizes, outer_sizes)
    return int(max_child_sizes.min()), int(max_child_sizes.argmin())


def _find_component_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    roots = np.arange(size)
    for left, right in pairs:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _hamming_distances(
    points: np.ndarray, vantage: np.ndarray | np.uint64
) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).view(np.int8)


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
