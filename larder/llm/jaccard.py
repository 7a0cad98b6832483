"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Implements both skipping techniques of Wang, Qin, Lin, Zhang and Chang (2017). Index-level skipping
prunes posting lists block by block; see :mod:`larder.llm.skip_lists`. Answer-level skipping groups
highly similar sets into a *family* and stores each member as its symmetric difference from the
family's representative, or *head*. The head is compared with the candidates, and the members'
matches are derived from its results using only the differences. A group of near-duplicates
therefore costs about one comparison per member.

Shingles are compared by their 64-bit hashes, and whole texts by 128-bit digests.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.functions.parsing import with_pushdown_barrier
from larder.llm.batches import lengths_to_offsets
from larder.llm.components import connected_components
from larder.llm.expressions import select_texts
from larder.llm.shingles import describe_counted_sets
from larder.llm.skip_lists import JaccardThreshold, candidate_families
from larder.operators.keyed import lookup
from larder.storage.scratch import materialize

_SET_SCHEMA = (
    "digest string, size long, private long, oddness double, prefix array<long>, "
    "shingles array<long>"
)
# Well above the rounding error of a Jaccard distance, so triangle inequality pruning drops no edge.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarSets:
    """Result of the similarity join.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id`` for each input row. Rows with identical
            texts share a ``set_id``, which is null for the empty set.
        links: Edges ``(left, right)`` between the ids of similar sets. They yield the same
            connected components as all similar pairs would, without listing every pair.
    """

    members: DataFrame
    links: DataFrame


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_rows: int = 4096
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two rows are connected if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. ``component_id`` is the smallest id in the connected component. ``tile_rows`` limits
    how many rows of one posting list or family a task holds, and does not affect results.

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Duplicate rows each get a result. Rows with null ids are matched normally, and
    ``component_id`` is null only if no member has an id. Other columns are ignored, and empty input
    gives empty output. ``docs`` is scanned twice.
    """
    similar = find_similar_sets(docs, shingle_words, percent, tile_rows)
    labels = connected_components(similar.links).withColumnRenamed("node", "set_id")
    members = lookup(similar.members, labels, ["set_id"]).select(
        "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label")
    )
    min_doc_ids = members.groupBy("label").agg(F.min("doc_id").alias("first"))
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    return lookup(members, min_doc_ids, ["label"]).select(
        "doc_id", "n_shingles", component_id
    )


def find_similar_sets(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_rows: int = 4096
) -> SimilarSets:
    """Group exact duplicates and find similarity edges between them; see :func:`jaccard_groups`."""
    threshold = JaccardThreshold(percent)
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "text")) for seed in (1, 2))
    )
    texts = select_texts(docs).withColumn("digest", digest)
    digests = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    )
    [text_bytes] = digests.agg(total("bytes")).first()
    prefixed_sets = describe_counted_sets(
        texts.drop("doc_id"),
        text_bytes,
        shingle_words,
        partial(_build_prefixes, threshold),
        _SET_SCHEMA,
    )
    sets = materialize(
        prefixed_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    non_empty_sets = sets.filter("size > 0").select("digest", "size", "set_id")
    members = lookup(digests, non_empty_sets, ["digest"], {"size": 0})
    edges = _find_similarity_edges(
        sets.filter(F.col("oddness").isNotNull()), threshold, tile_rows
    )
    return SimilarSets(
        members.select("doc_id", F.col("size").alias("n_shingles"), "set_id"), edges
    )


def _build_prefixes(
    threshold: JaccardThreshold,
    digests: pa.Array,
    shingles: pa.ListArray,
    holders: np.ndarray,
) -> pa.RecordBatch:
    """Return each set's size, plus the fields the join needs if its prefix has a shared token.

    Tokens are sorted by document frequency (``holders``), so the prefix starts with those unique to
    the set (``private``). Most prefixes contain nothing else, and those sets cannot match.
    ``oddness`` is the mean of 1 / holders; among near-duplicates it is lowest for the original.
    """
    tokens = shingles.values.to_numpy()
    offsets = shingles.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    n_private = np.diff(lengths_to_offsets(holders == 1)[offsets])
    prefix_lengths = sizes * (100 - threshold.percent) // 100 + 1
    rarity, prefixes, candidate_shingles = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero((n_private < prefix_lengths) & (sizes > 0)):
        set_slice = slice(offsets[i], offsets[i + 1])
        rarest_first = tokens[set_slice][np.argsort(holders[set_slice], kind="stable")]
        prefixes[i] = rarest_first[n_private[i] : prefix_lengths[i]]
        rarity[i], candidate_shingles[i] = (
            np.mean(1 / holders[set_slice]),
            tokens[set_slice],
        )
    return pa.record_batch(
        {
            "digest": digests,
            "size": sizes,
            "private": n_private,
            "oddness": pa.array(rarity, pa.float64()),
            "prefix": pa.array(prefixes, shingles.type),
            "shingles": pa.array(candidate_shingles, shingles.type),
        }
    )


def _find_similarity_edges(
    sets: DataFrame, threshold: JaccardThreshold, tile_rows: int
) -> DataFrame:
    """Return edges that give the materialized ``sets`` the same components as all similar pairs."""
    exploded = sets.select("*", F.posexplode("prefix").alias("at", "token"))
    position = (F.col("private") + F.col("at")).alias("position")
    postings = exploded.select("set_id", "size", "oddness", "token", position)
    sets = sets.select("set_id", "size", "shingles")
    families = materialize(_assign_families(sets, postings, threshold))
    aggregations = [F.count("*").alias("n"), F.max("distance").alias("radius")]
    family_stats = materialize(families.groupBy("family").agg(*aggregations))
    # A posting list block only needs the minimum position per family and set size.
    merged = postings.join(families.select("set_id", "family"), "set_id")
    merged = merged.groupBy("token", "family", "size").agg(
        F.min("position").alias("position")
    )
    candidates = candidate_families(materialize(merged), threshold, tile_rows)
    head_matches = materialize(
        _match_heads(candidates, sets, families, family_stats, threshold)
    )

    family_edges = families.filter("family != set_id").select("family", "set_id")
    head_edges = head_matches.filter("is_similar").select("family", "set_id")
    member_edges = _match_members(
        head_matches, families, family_stats, threshold, tile_rows
    )
    return (
        family_edges.union(head_edges)
        .union(member_edges)
        .toDF("left", "right")
        .filter("left != right")
    )


def _assign_families(
    sets: DataFrame, postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each set with postings to a ``family`` and record its ``difference`` from the head.

    A set's candidate head is the set with the lowest ``oddness`` across its posting lists. It joins
    that head's family if the two are similar, and otherwise becomes the head of its own family.
    """
    pivots = postings.groupBy("token").agg(
        F.min_by("set_id", "oddness").alias("family"), F.min("oddness").alias("oddness")
    )
    candidates = lookup(postings.select("set_id", "token"), pivots, ["token"])
    pairs = materialize(
        candidates.groupBy("set_id").agg(F.min_by("family", "oddness").alias("family"))
    )
    is_similar = F.col("is_similar")
    return _compare_to_heads(pairs, sets, threshold).select(
        "set_id",
        "size",
        F.when(is_similar, F.col("family")).otherwise(F.col("set_id")).alias("family"),
        F.when(is_similar, F.col("difference"))
        .otherwise(F.array())
        .alias("difference"),
        F.when(is_similar, F.col("distance")).otherwise(0.0).alias("distance"),
    )


def _compare_to_heads(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add the set's ``size`` and its comparison with the head to each ``(set_id, family)`` pair.

    ``difference`` is their symmetric difference, and ``distance`` is their Jaccard distance.
    """
    heads = sets.select(
        F.col("set_id").alias("family"), F.col("shingles").alias("head")
    )
    difference = F.concat(
        F.array_except("shingles", "head"), F.array_except("head", "shingles")
    )
    joined = pairs.join(sets, "set_id").join(heads, "family")
    joined = joined.withColumn("difference", with_pushdown_barrier(difference))
    total_size = F.col("size") + F.size("head")
    diff_size = F.size("difference")
    similarity_cols = {
        "distance": 2 * diff_size / (total_size + diff_size),
        "is_similar": threshold.is_met(total_size, diff_size),
    }
    return joined.withColumns(similarity_cols).drop("shingles", "head")


def _match_heads(
    candidates: DataFrame,
    sets: DataFrame,
    families: DataFrame,
    family_stats: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Compare the larger family's head with the ``other`` family's members, per candidate pair.

    By the triangle inequality, a set can match a member only if its distance from the head is at
    most the distance threshold plus the family's radius. Only sets within that bound are returned.
    """

    def stats_for_side(side: str) -> DataFrame:
        stats = F.struct("n", "family", "radius").alias(f"of_{side}")
        return family_stats.select(F.col("family").alias(side), stats)

    joined = candidates.join(stats_for_side("left"), "left").join(
        stats_for_side("right"), "right"
    )
    larger = F.greatest("of_left", "of_right")
    smaller = F.least("of_left", "of_right")
    pairs = joined.select(
        *(larger[name].alias(name) for name in ("family", "radius")),
        smaller["family"].alias("other"),
    ).join(families.select(F.col("family").alias("other"), "set_id"), "other")
    max_distance = 1 - threshold.percent / 100 + F.col("radius") + _EPSILON
    return _compare_to_heads(materialize(pairs), sets, threshold).filter(
        F.col("distance") <= max_distance
    )


def _match_members(
    head_matches: DataFrame,
    families: DataFrame,
    family_stats: DataFrame,
    threshold: JaccardThreshold,
    tile_rows: int,
) -> DataFrame:
    """Return edges for the sets in ``head_matches`` that match a family member but not its head.

    The symmetric difference of two sets equals that of their differences from the head. Family
    pairs already connected through the head are skipped, and large families are salted into tiles.
    """
    connected = head_matches.filter("is_similar").select("family", "other")
    tile_counts = family_stats.select(
        "family", F.ceil(F.col("n") / tile_rows).alias("tiles")
    )
    near_misses = (
        head_matches.join(connected.distinct(), ["family", "other"], "left_anti")
        .join(tile_counts, "family")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    members = families.filter("family != set_id").join(tile_counts, "family")
    members = members.select(
        "family",
        F.pmod(F.xxhash64("set_id"), "tiles").alias("tile"),
        F.struct("set_id", "size", "difference").alias("member"),
    )
    diff_size = F.size("difference")
    member_diff_size = F.size("member.difference")
    overlap = F.size(F.array_intersect("difference", "member.difference"))
    total_size = F.col("size") + F.col("member.size")
    is_candidate = threshold.is_met(total_size, F.abs(diff_size - member_diff_size))
    is_similar = F.when(
        is_candidate,
        threshold.is_met(total_size, diff_size + member_diff_size - 2 * overlap),
    )
    matches = near_misses.join(members, ["family", "tile"]).filter(is_similar)
    first_matches = matches.groupBy("family", "set_id").agg(
        F.min("member.set_id").alias("member")
    )
    return first_matches.select("member", "set_id")
