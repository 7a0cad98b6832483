"""Tests for exact block-max index search and toxicity classification of unseen texts."""

import random
import re
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm.batches import terms
from larder.llm.block_max import BlockMaxIndex
from larder.llm.queries import toxicity_scores
from larder.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document,
    create_documents_df,
    create_df_from_texts,
    generate_prose,
    write_corpus,
)
from tests.support import get_sample_data_dir, rows

# Synthetic insults used as test data.
INSULTS = ["grobnik", "snarfle", "dungwit", "plonkér", "zzarg"]
LABELS = {doc_id: int(doc_id % 5 == 0) for doc_id in range(400)}
DOCUMENTS = [
    document(
        n,
        f"{generate_prose(n, 80)} {', '.join(random.Random(n).choices(INSULTS, k=3 * toxic))}!",
    )
    for n, toxic in LABELS.items()
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def create_labels_df(spark):
    return spark.createDataFrame(list(LABELS.items()), "doc_id long, toxic int")


def get_relevant_terms(model: ToxicityModel) -> list[str]:
    return sorted(
        model.vocabulary.known.filter(model.voters().relevance >= 0.5).to_pylist()
    )


def build_block_max_index(vectors: np.ndarray, block_size: int) -> BlockMaxIndex:
    example_ids, term_ids = np.nonzero(vectors)
    offsets = np.searchsorted(example_ids, np.arange(len(vectors) + 1))
    return BlockMaxIndex(
        offsets, term_ids, vectors[example_ids, term_ids], vectors.shape[1], block_size
    )


def dense_vectors(counts: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors, weighted by term relevance fit on the training rows."""
    has_term = counts > 0
    toxic = np.array(list(LABELS.values()), bool)
    by_class = [has_term[train_mask & (toxic == label)] for label in (True, False)]
    observed = np.array(
        [[presence.sum(axis=0), (~presence).sum(axis=0)] for presence in by_class]
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / train_mask.sum()
    )
    g_test = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    lift = np.divide(
        *(presence.mean(axis=0) + 1 / train_mask.sum() for presence in by_class)
    )
    relevance = np.maximum(1 / (1 + (4 / lift) ** 12), 1e-9)
    relevance /= 1 + np.exp((20 - g_test * (lift > 1)) / 2)
    idf = 1 + np.log(401 / (1 + has_term.sum(axis=0)))
    vectors = (1 + np.log(np.maximum(counts, 1))) * has_term * idf * relevance
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def dense_vote(cosines: np.ndarray) -> float:
    nearest = np.argsort(-cosines)[:15]
    weights = cosines[nearest] ** 2
    return weights @ [LABELS[i] for i in nearest] / (weights.sum() + 1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(create_documents_df(spark, DOCUMENTS), create_labels_df(spark))


@pytest.mark.parametrize("block_size", [1, 8, 64])
def test_index_matches_full_scan_including_ties(block_size):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.1) / 4
    index = build_block_max_index(vectors, block_size)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[i] > 0
        ]
        neighbors, similarity = index.nearest(
            np.flatnonzero(query), query[query > 0], 10
        )
        assert (neighbors.tolist(), similarity.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


@pytest.mark.parametrize("spread", [0.5, 4])
def test_index_matches_full_scan_for_long_queries(spread):
    rng = np.random.default_rng(1)
    vectors = rng.lognormal(0, spread, 400) * rng.random((900, 400))
    vectors *= rng.random((900, 400)) < 0.3
    index = build_block_max_index(vectors, 8)
    for query in vectors[:100]:
        dot_products = (vectors @ query).astype(np.float32)
        neighbors, _ = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            neighbors.tolist() == np.argsort(-dot_products, kind="stable")[:10].tolist()
        )


def test_tokenizer_strips_trailing_punctuation_regardless_of_stale_memory():
    for length in range(1, 300):
        terms(pa.array(["é" * 200]))
        tokens, _ = terms(pa.array([f"One\u2003{'x' * length}!"]))
        assert tokens.to_pylist() == ["one", "x" * length]


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = build_block_max_index(np.linspace(0.1, 1, 6400)[:, None], 64)
    with mock.patch.object(index, "_read", wraps=index._read) as read_spy:
        assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [
            6399,
            6398,
        ]
    assert len(read_spy.call_args.args[0]) <= 4


def test_evidence_votes_and_scores_match_dense_reference(spark, model):
    term_counts = [Counter(re.findall(r"\w+", row["text"])) for row in DOCUMENTS]
    vocabulary = sorted(set().union(*term_counts))
    assert model.vocabulary.known.to_pylist() == vocabulary
    assert get_relevant_terms(model) == sorted(INSULTS)
    counts = np.array(
        [[counter.get(term, 0) for term in vocabulary] for counter in term_counts]
    )
    vectors = dense_vectors(counts, np.ones(400, bool))

    def calibrate(vote):
        return 1 / (1 + np.exp(-np.polyval(model.calibration, vote)))

    for doc_id, row in collect_by_doc_id(
        score_toxicity(create_documents_df(spark, DOCUMENTS), model)
    ).items():
        cosines = vectors @ vectors[doc_id]
        expected = pytest.approx(sorted(cosines, reverse=True)[:3], rel=1e-6, abs=0)
        assert [example.similarity for example in row.evidence] == expected
        assert [cosines[example.doc_id] for example in row.evidence] == expected
        vote = dense_vote(cosines)
        assert (row.vote, row.score) == pytest.approx((vote, calibrate(vote)), rel=1e-5)

    # The calibration curve must be the optimal fit to the out-of-fold votes.
    folds = np.argsort(model.examples.doc_id) % 5
    votes = np.empty(400)
    for fold in range(5):
        vectors = dense_vectors(counts, folds != fold)
        cosines = vectors[folds == fold] @ vectors.T * (folds != fold)
        votes[folds == fold] = list(map(dense_vote, cosines))
    residuals = np.where(list(LABELS.values()), 81 / 82, 1 / 322) - calibrate(votes)
    assert (residuals.sum(), residuals @ votes) == pytest.approx((0, 0), abs=1e-4)


def test_single_shared_stop_word_yields_evidence(spark, model):
    results = collect_by_doc_id(
        score_toxicity(create_df_from_texts(spark, ["unheard the", "unheard"]), model)
    )
    assert [len(results[doc_id].evidence) for doc_id in (0, 1)] == [3, 0]


def test_save_load_round_trip_preserves_scores(spark, model, output_dir):
    model.save(spark, output_dir)
    docs_df = create_documents_df(spark, DOCUMENTS)
    loaded_model = ToxicityModel.load(spark, output_dir)
    assert collect_by_doc_id(
        score_toxicity(docs_df, loaded_model)
    ) == collect_by_doc_id(score_toxicity(docs_df, model))


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    flipped_labels = {
        doc_id: label ^ is_held_out(doc_id) for doc_id, label in LABELS.items()
    }
    results = collect_by_doc_id(
        toxicity_scores(spark, write_corpus(tmp_path / "a", DOCUMENTS, LABELS))
    )
    assert {doc_id: row.predicted for doc_id, row in results.items()} == LABELS
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in results.items())
    assert (
        collect_by_doc_id(
            toxicity_scores(
                spark, write_corpus(tmp_path / "b", DOCUMENTS, flipped_labels)
            )
        )
        == results
    )


def test_held_out_scores_on_sample_data_are_accurate_and_calibrated(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        rows(held_out_df, "score", "predicted", "toxic")
    ).T
    assert 2 * (predicted * toxic).sum() / (predicted.sum() + toxic.sum()) > 0.85
    assert abs(score.mean() - toxic.mean()) < 0.03


def test_common_term_has_low_relevance_despite_statistical_significance(spark):
    texts = (row["text"] + " today" * (row["doc_id"] % 5 < 3) for row in DOCUMENTS)
    fitted_model = fit_toxicity(
        create_df_from_texts(spark, texts), create_labels_df(spark)
    )
    assert "today" in fitted_model.vocabulary.known.to_pylist()
    assert get_relevant_terms(fitted_model) == sorted(INSULTS)


def test_detects_rare_insult_alongside_frequent_ones(spark):
    # Add another synthetic insult that appears in only four documents.
    rare_docs = {
        n: document(n, f"{generate_prose(n, 80)} blorgle!") for n in (0, 5, 10, 15)
    }
    docs_df = create_documents_df(
        spark, (rare_docs.get(n, DOCUMENTS[n]) for n in LABELS)
    )
    unseen_df = create_df_from_texts(
        spark, [f"{generate_prose(900, 80)} blorgle!", generate_prose(900, 80)]
    )
    results = collect_by_doc_id(
        score_toxicity(unseen_df, fit_toxicity(docs_df, create_labels_df(spark)))
    )
    assert results[0].score > 0.5 and results[1].score < 0.05
    assert {example.doc_id for example in results[0].evidence} < set(rare_docs)


def test_toxic_examples_yield_evidence_without_discriminative_terms(spark):
    docs_df = create_df_from_texts(spark, ["grobnik snarfle", "dungwit"])
    fitted_model = fit_toxicity(docs_df, docs_df.withColumn("toxic", F.lit(1)))
    [nearest] = (
        score_toxicity(create_df_from_texts(spark, ["dungwit"]), fitted_model)
        .first()
        .evidence
    )
    assert (nearest.doc_id, nearest.similarity) == (1, 1)


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000) + " GROBNIK…zzarg"]
    *non_toxic_rows, toxic_row = rows(
        score_toxicity(create_df_from_texts(spark, texts), model), "doc_id", "score"
    )
    assert (
        all(0 < score < 0.05 for _, score in non_toxic_rows) and 0.9 < toxic_row[1] < 1
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    records = [
        document(n, "grobnik snarfle") if n % 10 == 0 else DOCUMENTS[n] for n in LABELS
    ]
    docs_df = create_documents_df(spark, records)
    labels_df = create_labels_df(spark)
    assert fit_toxicity(docs_df, labels_df).examples.toxic.sum() == 41
    byte_capped_model = fit_toxicity(
        docs_df, labels_df, ToxicitySettings(max_example_bytes=5000)
    )
    assert (
        4000
        < sum(
            len(records[n]["text"].encode()) for n in byte_capped_model.examples.doc_id
        )
        <= 5000
    )
    # With n examples, all non-toxic, every text gets the smoothed prior 1 / (n + 2).
    non_toxic_df = labels_df.withColumn("toxic", F.lit(0))
    count_capped_model = fit_toxicity(
        docs_df, non_toxic_df, ToxicitySettings(max_examples=30)
    )
    assert score_toxicity(docs_df, count_capped_model).first().score == pytest.approx(
        1 / 32
    )


@pytest.mark.parametrize("label, expected", [(None, 0), (0, 1 / 6), (1, 5 / 6)])
def test_edge_case_rows_get_prior_with_single_class_or_null_labels(
    unruly, label, expected
):
    labels_df = unruly.withColumn("toxic", F.lit(label).cast("int"))
    scores_df = score_toxicity(unruly, fit_toxicity(unruly, labels_df))
    assert [score for (score,) in rows(scores_df, "score")] == pytest.approx(
        [expected] * 7
    )


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert toxicity_scores(spark, empty_corpus).collect() == []
