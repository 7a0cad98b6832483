"""Test that shards are balanced, contiguous and stratified by source."""

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from larder.llm.queries import stratified_shards
from larder.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_by_doc_id,
    document,
    create_documents_df,
    read_corpus,
    spark_uniform_draw,
    spark_xxhash64,
)
from tests.support import rows


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    counts = [sum(shard == i for shard, _ in assignments) for i in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (i, slot) for i in range(n_shards) for slot in range(counts[i])
    ]


def test_assigns_each_document_one_shard_and_slot(spark, corpus_dir):
    actual = collect_by_doc_id(stratified_shards(spark, corpus_dir))
    encoded = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_corpus(corpus_dir)
    }
    assert {
        doc_id: (row.size, row.text_crc32, row.law) for doc_id, row in actual.items()
    } == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    }
    assert_balanced_and_contiguous(
        [(row.shard, row.slot) for row in actual.values()], 8
    )


def test_assignments_match_reference_implementation(large, odd_corpus):
    documents = read_corpus(odd_corpus)
    seed = np.int32(42)
    sort_keys = []
    for source in {row["source"] for row in documents}:
        ids = [row["doc_id"] for row in documents if row["source"] == source]
        ids.sort(key=lambda doc_id: spark_xxhash64(seed, np.int64(doc_id)))
        offset = spark_uniform_draw(seed, source)
        sort_keys += [
            ((rank + offset) / len(ids), doc_id) for rank, doc_id in enumerate(ids)
        ]
    expected, shard_sizes = [], Counter()
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 8 // len(sort_keys)
        expected.append((shard, shard_sizes[shard], doc_id))
        shard_sizes[shard] += 1
    assert (
        rows(stratified_shards(large, odd_corpus), "shard", "slot", "doc_id")
        == expected
    )


def test_each_shard_slice_matches_corpus_source_distribution(spark):
    sources = ["hot"] * 600 + ["warm"] * 300 + [None] * 100
    docs = create_documents_df(
        spark, (document(n, "", source) for n, source in enumerate(sources))
    )
    columns = ("shard", "slot", "source", "doc_id")
    assignments = rows(assign_shards(docs, 5), *columns)
    for start in range(0, 1000, 50):
        source_counts = Counter(
            source for _, _, source, _ in assignments[start : start + 50]
        )
        assert source_counts == {"hot": 30, "warm": 15, None: 5}
    hot_ids = [doc_id for *_, source, doc_id in assignments if source == "hot"]
    assert hot_ids != sorted(hot_ids)
    assert rows(assign_shards(docs.repartition(7), 5), *columns) == assignments
    assert rows(assign_shards(docs, 5, seed=1), *columns) != assignments


def test_single_document_sources_are_distributed_across_shards(spark):
    docs = create_documents_df(
        spark, (document(n, "", f"site {n}" if n < 100 else "hot") for n in range(403))
    )
    sharded_df = assign_shards(docs, 4)
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 4)
    shard_counts = Counter(rows(sharded_df.filter("source != 'hot'"), "shard"))
    assert len(shard_counts) == 4 and max(shard_counts.values()) < 40


def test_null_id_rows_are_shuffled_independently_of_input_order(spark):
    docs = create_documents_df(spark, (document(None, f"{n:03d}") for n in range(100)))
    assignments = rows(assign_shards(docs, 2), "shard", "slot", "text")
    texts = [text for *_, text in assignments]
    assert texts != sorted(texts)
    assert (
        rows(assign_shards(docs.orderBy(F.desc("text")), 2), "shard", "slot", "text")
        == assignments
    )


def test_write_preserves_duplicate_rows_and_other_columns(spark, unruly, output_dir):
    write_shards(assign_shards(unruly, 10), output_dir)
    written_df = spark.read.parquet(output_dir)
    assert_balanced_and_contiguous(rows(written_df, "shard", "slot"), 10)
    assert rows(written_df.drop("shard", "slot")) == rows(unruly.drop("shard", "slot"))
