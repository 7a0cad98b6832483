"""Tests for the corpus pipeline, stage by stage and end to end, including dirty input."""

from collections import Counter

import pytest

import corpus_pipeline
from larder.storage.scratch import materialize
from tests.llm.corpus import (
    SCHEMA,
    document,
    create_documents_df,
    generate_prose,
    read_corpus,
)
from tests.support import rows

# Synthetic address used only for testing.
EMAIL_ADDRESS = "ann.lee@mail.example.org"


def test_each_stage_produces_expected_output(spark):
    long_text = generate_prose(99, words=3000)
    documents = [
        *(document(n, generate_prose(n), "b") for n in range(30)),
        document(30, long_text, "b"),
        document(31, f"{long_text} more", "b"),
        document(32, generate_prose(0), "b"),
        document(33, "too short", "a"),
        document(34, generate_prose(34).upper(), "a"),
        document(35, f"{generate_prose(35)} {EMAIL_ADDRESS}", "a"),
    ]
    docs = create_documents_df(spark, documents)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == SCHEMA.names
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert sorted(id_counts["quality_rules"].elements()) == [*range(33), 35]
    assert sorted(id_counts["simhash_near_dedup"].elements()) == [*range(31), 35]
    assert [
        row.doc_id
        for row in outputs["pii"]
        if row.text != documents[row.doc_id]["text"]
    ] == [35]
    assert all(
        EMAIL_ADDRESS not in row.text and len(row.text) == row.n_chars
        for row in outputs["mixing"]
    )
    assert id_counts["mixing"][35] == 3 and len(id_counts["mixing"]) < 32
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_dirty_input(spark, unruly, name, stage):
    result = stage(spark, unruly, "unused")
    if name == "packing":
        assert result.filter("start = 0").count() == unruly.count()
    else:
        assert result.columns == unruly.columns
        assert set() < set(rows(result)) <= set(rows(unruly))


def test_pipeline_packs_complete_documents_with_contiguous_sequence_ids(
    spark, corpus_dir
):
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    assert bool(sequences) == bool(read_corpus(corpus_dir))
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    token_counts = Counter()
    for row in sequences:
        assert len(row.ids) == 4 * row.length
        token_counts[row.doc_id, row.doc_tokens] += row.length
    assert all(
        total / doc_tokens in (1, 2, 3)
        for (_, doc_tokens), total in token_counts.items()
    )
