"""Tests that mixtures meet their targets and pivotal rounding preserves inclusion probabilities."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.mixing import apply_mixture, pivotal_rounding, plan_mixture
from larder.llm.queries import pivotal_mixture
from tests.llm.corpus import (
    collect_by_doc_id,
    document,
    create_documents_df,
    read_corpus,
    spark_uniform_draw,
    spark_xxhash64,
)
from tests.support import rows


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped: dict = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def reference_copy_counts(
    documents: list[dict], target: float, leaves: int, fan_in: int
) -> dict[int, int]:
    """Compute one source's copy counts by pairwise pivotal rounding, one tree level at a time.

    Uses exact fractions and the same random draws as the Spark implementation.
    """

    def build_key(row: dict) -> tuple:
        return (
            row["source"],
            np.int32(0),
            *np.array([row["doc_id"], spark_xxhash64(row["text"])]),
        )

    keys = {row["doc_id"]: build_key(row) for row in documents}
    sizes = {row["doc_id"]: len(row["text"].split()) for row in documents}
    base_copies, fraction = divmod(
        Fraction(target).limit_denominator(100) / sum(sizes.values()), 1
    )
    mass = {doc: fraction * sizes[doc] for doc in sizes}
    nodes = {
        doc: spark_xxhash64(np.int32(42), *keys[doc]) % -(-len(documents) // fan_in)
        for doc in sizes
    }
    while True:
        tiebreakers, draws = (
            {
                doc: spark_uniform_draw(f"42 {name} {leaves}", *keys[doc])
                for doc in sizes
            }
            for name in ("turn", "coin")
        )
        unrounded = [doc for doc in sizes if 0 < mass[doc] < sizes[doc]]
        pivots = {}
        for _, _, doc in sorted(
            (-sizes[doc], tiebreakers[doc], doc) for doc in unrounded
        ):
            pivot = pivots.pop(nodes[doc], doc)
            if pivot != doc:
                pair_mass = mass[pivot] + mass[doc]
                low = max(pair_mass - sizes[doc], 0)
                high = min(pair_mass, sizes[pivot])
                mass[pivot] = (
                    high if draws[doc] < (mass[pivot] - low) / (high - low) else low
                )
                mass[doc] = pair_mass - mass[pivot]
            pivots |= {
                nodes[doc]: candidate
                for candidate in (pivot, doc)
                if 0 < mass[candidate] < sizes[candidate]
            }
        if leaves == 1:
            return {doc: base_copies + (2 * mass[doc] >= sizes[doc]) for doc in sizes}
        nodes, leaves = {doc: node // fan_in for doc, node in nodes.items()}, -(
            -leaves // fan_in
        )


def test_copy_counts_match_python_reference(large):
    sources = {
        name: [
            document(first_id + n, "word " * (1 + n * n % 23), name)
            for n in range(count)
        ]
        for name, first_id, count in (("a", 0, 50), ("b", 100, 72), (None, 200, 9))
    }
    word_counts = {
        name: sum(row["n_chars"] for row in documents) // 5
        for name, documents in sources.items()
    }
    expected = {}
    for name, target in reference_targets(word_counts).items():
        expected |= reference_copy_counts(
            sources[name], target, leaves=72 // 4, fan_in=4
        )
    plan = plan_mixture(
        create_documents_df(large, sum(sources.values(), [])), (5, 2, 1), fan_in=4
    )
    assert dict(rows(plan, "doc_id", "copies")) == expected


def test_each_source_is_within_half_its_largest_document_of_target(spark, corpus_dir):
    actual = collect_by_doc_id(pivotal_mixture(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    for row in read_corpus(corpus_dir):
        rows_by_source[row["source"]].append(result := actual.pop(row["doc_id"]))
        assert result.size == len((row["text"] or "").encode().split())
        assert result.taken == result.copies * result.size and 0 <= result.copies <= 3
    assert not actual
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        for row in rows_by_source[name]:
            assert (row.source_size, row.target) == pytest.approx((sizes[name], target))
        error = abs(sum(row.taken for row in rows_by_source[name]) - target)
        assert error <= max(row.size for row in rows_by_source[name]) / 2 + 1e-6


def test_deep_tree_meets_targets_and_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, (document(n, "w " * (1 + n % 9), "ab"[n % 3 == 0]) for n in range(600))
    )

    def collect_plan(df, seed):
        return rows(plan_mixture(df, {"a": 1, "b": 1}, fan_in=8, seed=seed).drop("key"))

    plan = collect_plan(docs, seed=1)
    sampled_sizes = Counter()
    for _, source, size, _, _, copies in plan:
        sampled_sizes[source] += size * copies
    target = sum(size for _, _, size, *_ in plan) / 2
    assert (
        abs(sampled_sizes["a"] - target) <= 4.5
        and abs(sampled_sizes["b"] - target) <= 4.5
    )
    assert collect_plan(docs.repartition(5), seed=1) == plan
    assert collect_plan(docs, seed=2) != plan


def test_redistributes_unused_budget_of_capped_source(spark):
    sources = ["small"] * 2 + ["large"] * 30 + ["unwanted"] * 8
    docs = create_documents_df(
        spark, (document(n, None, source) for n, source in enumerate(sources))
    )
    plan = plan_mixture(
        docs, {"small": 9, "large": 1}, budget=0.5, max_copies=2, size=F.lit(1)
    )
    assert Counter(rows(apply_mixture(docs, plan), "source")) == {
        ("small",): 4,
        ("large",): 16,
    }


def test_rounding_preserves_total_mass_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    fractions = np.array([0.1, 0.5, 0.9, 0.3, 0.0, 0.6])
    sizes = np.array([7, 1, 30, 4, 5, 0])
    trials = np.array(
        [pivotal_rounding(fractions, sizes, rng.random(6)) for _ in range(8000)]
    )
    np.testing.assert_allclose(trials @ sizes, fractions @ sizes)
    np.testing.assert_allclose(trials.mean(axis=0), fractions, atol=0.02)
    assert (trials % 1 > 0).sum(axis=1).max() == 1


def test_duplicate_rows_share_a_copy_count_and_keep_their_columns(unruly):
    plan = plan_mixture(unruly, {"web": 4, None: 3}, budget=2, size=F.lit(1))
    assert sorted(rows(plan, "size", "copies")) == [(1, 2)] * 5 + [(2, 2)]
    assert rows(apply_mixture(unruly, plan)) == rows(unruly.union(unruly))
