"""Tests that the bitmap-based source divergence audit matches a brute-force sum over all terms."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.llm import divergence
from larder.llm.divergence import AuditSettings, Levels, audit_sources
from larder.llm.divergence_sql import SOURCE_DIVERGENCE
from larder.llm.queries import source_divergence
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    document,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def run_divergence_sql(documents: pa.Table) -> pa.Table:
    return run_sql(SOURCE_DIVERGENCE, "", documents=documents)


def test_source_divergence_matches_reference_sql(spark, corpus_dir):
    expected = run_divergence_sql(pq.read_table(f"{corpus_dir}/documents.parquet"))
    assert_same_rows(source_divergence(spark, corpus_dir).toArrow(), expected)


def test_small_blocks_and_tiles_match_sql_with_nulls_duplicates_ties_and_empty_groups(
    large,
):
    rng = random.Random(0)
    sources = [None, "", "a", "B", "é", "￮", "🙂"]
    mixed = [
        document(None, f"{generate_prose(i, 3000)} Ünï_ÜNÏ’s{i}", rng.choice(sources))
        | {"lang": rng.choice(["de", "", None])}
        for i in range(150)
    ]
    tied = [
        document(1, "Tie knot" if i % 2 else "other", f"s{i % 4}") for i in range(80)
    ]
    no_terms = [
        document(2, "12 + 3", "digits"),
        document(2, None, "nothing") | {"lang": "en"},
    ]
    no_retained_terms = [
        document(3, text, str(i % 3)) | {"lang": "xx"}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = [*mixed, *tied, *no_terms, *no_retained_terms]
    docs = with_conflicting_columns(create_documents_df(large, documents)).repartition(
        3
    )
    actual = audit_sources(
        docs, AuditSettings(block_terms=128, tile_sources=2)
    ).toArrow()
    assert_same_rows(
        actual, run_divergence_sql(pa.Table.from_pylist(documents, SCHEMA))
    )
    assert [row["value"] for row in actual.to_pylist() if row["lang"] == "xx"] == [
        0
    ] * 6


def test_joint_cells_match_contingency_table_including_zero_counts():
    counts = np.random.default_rng(0).integers(0, 4, (2, 150))

    def build_levels(term_counts: np.ndarray) -> Levels:
        term_ids = np.flatnonzero(term_counts)
        columns = {
            "shares": term_counts[term_ids],
            "word": term_ids // 64,
            "bits": np.int64(1) << term_ids % 64,
        }
        row = {name: values.tolist() for name, values in columns.items()}
        return Levels.of(row | {"n_terms": 150, "share_of_zero": 0})

    left, right = map(build_levels, counts)
    pair_counts = Counter(zip(*counts, strict=True))
    level_order = [1, 2, 3, 0]
    assert left.joint_cells(right).tolist() == [
        [pair_counts[a, b] for b in level_order] for a in level_order
    ]
    assert left.distance(right) == np.abs(counts[0] - counts[1]).sum()


def test_shares_are_exact_for_counts_beyond_double_precision(spark):
    count, mass = 10**17 - 6, 10**18
    df = spark.range(1).withColumn("mass", F.lit(mass))
    [share] = df.select(divergence._share(F.lit(count), "mass", smoothing=5)).first()
    assert share == 1 + 10**9 * (count + 5) // mass == 10**8
