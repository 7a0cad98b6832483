"""Test the window network's normalization, bidirectional training and document scoring."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex

from larder.llm import pseudo_likelihood
from larder.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingSettings,
    score_documents,
    token_keys,
    train_masked_model,
)
from larder.llm.queries import pseudo_likelihood_scores
from larder.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df_from_texts,
    read_corpus,
)
from tests.support import rows

NETWORK = WindowNetwork(reach=2, embedding=8, hidden=16, branches=8)
SINGLE_CELL_NETWORK = replace(NETWORK, cells=1)
SETTINGS = TrainingSettings(
    NETWORK, stages=2, shard_tokens=3000, batch_tokens=32, fan_in=2
)
TOKEN_PATTERN = regex.compile(r"[\pL\pM\pN]+|[^\s\x1c-\x1f]")
# These words fill all 72 of the network's dedicated token IDs.
COMMON_WORDS = " ".join(f"w{i}" for i in range(72))


def counting_text(seed: int) -> str:
    """Generate synthetic text in which word n is followed by word n + 1 or n + 2 (mod 20)."""
    rng = random.Random(seed)
    steps = [rng.randrange(20), *rng.choices([1, 2], k=59)]
    return " ".join(f"w{number % 20}" for number in np.cumsum(steps))


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df_from_texts(spark, map(counting_text, range(400)))


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, replace(SETTINGS, learning_rate=0.3))


@pytest.fixture(scope="module")
def crowded_model(spark):
    """Train with one cell per shared ID, so three rare words with the same suffix collide."""
    rare = ["cat " * 9, "hat " * 3, "mat"]
    settings = replace(SETTINGS, network=SINGLE_CELL_NETWORK)
    return train_masked_model(
        create_df_from_texts(spark, [COMMON_WORDS] * 20 + rare), settings
    )


def random_weights() -> np.ndarray:
    weights = NETWORK.initial_weights(np.arange(NETWORK.n_ids), seed=0)
    return weights + np.random.default_rng(1).normal(0, 0.1, len(weights))


def reference_log_likelihood(model: MaskedModel, words: list[str]) -> float:
    """Compute a text's log-likelihood token by token from the model's weights and counts."""
    shapes = [(585, 8), (32, 16), (16, 3), (3, 16, 8), (8, 16, 8), (16, 64), (8, 64)]
    parts = np.split(model.weights.astype(float), np.cumsum(list(map(np.prod, shapes))))
    embeddings, w_hidden, w_tier, w_branch, *rest = map(np.reshape, parts, shapes)
    w_member, w_cell, biases = rest
    vocab = {key: rank for rank, key in enumerate(model.vocabulary.tolist())}
    counts = dict(model.token_counts.collect())
    keys = token_keys(pa.array(words))[0].tolist()
    ids = [vocab.get(key, 72 + key % 512) for key in keys]
    padded, total = [584, 584, *ids, 584, 584], 0.0

    def log_softmax(logits: np.ndarray, target: int) -> float:
        return logits[target] - np.log(np.exp(logits).sum())

    for i, key in enumerate(keys):
        context = embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]].ravel()
        hidden = np.append(np.tanh(context @ w_hidden)[:-1], 1)
        row, branch = divmod(ids[i], 8)
        tier = (row > 0) + (row > 8)
        total += log_softmax(hidden @ w_tier, tier) + log_softmax(
            hidden @ w_branch[tier], branch
        )
        if tier == 1:
            total += log_softmax(hidden @ w_member[branch], row - 1)
        if tier == 2:
            total += log_softmax(hidden @ w_cell + biases[branch], row - 9)
            cell_counts = [
                counts[k] + 1 for k in counts.keys() - vocab if not (k - key) % 512
            ]
            total += np.log((counts.get(key, 0) + 1) / (sum(cell_counts) + 1))
    return total


def test_tokens_match_regex_and_map_to_unique_keys():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a…b «ç»—d。e\u3000f 🙂x 𝐀1",
        "?!",
    ]
    keys, offsets = token_keys(pa.array(texts))
    expected = [TOKEN_PATTERN.findall(text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    words = [word for doc_tokens in expected for word in doc_tokens]
    assert len(set(zip(words, keys, strict=True))) == len(set(words)) == len(set(keys))


def test_masked_token_probabilities_sum_to_one():
    ids = np.array(
        [[3, 70, masked_id, 9] for masked_id in range(NETWORK.n_ids)]
    ).ravel()
    log_probs = NETWORK.log_probabilities(
        random_weights(), ids, np.arange(0, len(ids) + 1, 4)
    )
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_limited_to_window_and_document():
    ids, offsets = np.arange(12), np.array([0, 8, 12])
    before = NETWORK.log_probabilities(random_weights(), ids, offsets)
    for changed, affected in ((3, [1, 2, 3, 4, 5]), (7, [5, 6, 7])):
        modified_ids = np.where(ids == changed, 50, ids)
        after = NETWORK.log_probabilities(random_weights(), modified_ids, offsets)
        assert np.flatnonzero(np.abs(after - before) > 1e-12).tolist() == affected


def test_gradient_matches_finite_differences():
    weights = random_weights()
    ids = np.array([5, 10, 21, 300])
    pad_id = NETWORK.n_ids
    padded = np.pad(ids, 2, constant_values=pad_id)
    windows = padded[np.arange(4)[:, None] + [0, 1, 3, 4]]
    gradient = NETWORK.gradient(weights, windows, ids)
    for seed in range(5):
        delta = np.random.default_rng(seed).normal(0, 1e-6, len(weights))
        delta[-64 * NETWORK.cells :] = 0
        log_prob_minus, log_prob_plus = (
            NETWORK.log_probabilities(weights + step, ids, np.array([0, 4])).sum()
            for step in (-delta, delta)
        )
        assert gradient @ delta == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-4
        )


def test_training_matches_reference_adagrad_over_all_tokens():
    network = WindowNetwork()
    offsets = np.array([0, 0, 1, 1700, 5000])
    ids = np.random.default_rng(0).zipf(1.2, 5000) % network.n_ids
    weights = network.initial_weights(
        np.bincount(ids, minlength=network.n_ids), 0
    ).astype(float)
    squared_grad_sum = np.ones_like(weights)
    state = np.stack([weights, squared_grad_sum])
    network.train(state, ids, offsets, batch_tokens=2048, learning_rate=0.1)

    texts = (
        np.pad(text, 2, constant_values=network.n_ids)
        for text in np.split(ids, offsets)
    )
    context_offsets = np.array([0, 1, 3, 4])
    windows = np.array(
        [text[i + context_offsets] for text in texts for i in range(len(text) - 4)]
    )
    tiers = np.searchsorted([network.branches, network.n_own_ids], ids, side="right")
    for batch in np.split(np.random.default_rng(5000).permutation(5000), [2048, 4096]):
        batch = batch[np.lexsort((ids[batch] % network.branches, tiers[batch]))]
        gradient = network.gradient(weights, windows[batch], ids[batch])
        squared_grad_sum += gradient**2
        weights -= 0.1 * gradient / np.sqrt(squared_grad_sum)
    np.testing.assert_allclose(
        state, [weights, squared_grad_sum], rtol=1e-9, atol=1e-12
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    held_out = [counting_text(seed) for seed in range(1000, 1020)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 60)) for text in held_out
    ]
    scores = score_documents(create_df_from_texts(spark, held_out + shuffled), model)
    perplexity = [value for _, value in rows(scores, "doc_id", "pseudo_perplexity")]
    assert max(perplexity[:20]) < 4 and min(perplexity[20:]) > 20


def test_log_likelihood_sums_over_all_tokens(spark, model):
    text = " ".join(map(counting_text, range(100)))
    expected = reference_log_likelihood(model, [*text.split(), "café"])
    [actual] = score_documents(
        create_df_from_texts(spark, [f"{text.upper()} café"]), model
    ).collect()
    assert (actual.n_tokens, actual.log_likelihood) == pytest.approx(
        (6001, expected), rel=1e-5
    )


def test_distinguishes_rare_words_with_same_suffix_as_targets_and_context(spark):
    filler = " ".join(f"w{i}" for i in range(5, 73))
    correct = ["w1 cat", "w2 hat", "cat w3", "hat w4"]
    swapped = ["w1 hat", "w2 cat", "hat w3", "cat w4"]
    texts = [filler] * 450 + correct * 200 + ["w1", "w2", "w3", "w4"] * 250
    settings = replace(SETTINGS, shard_tokens=10**6, learning_rate=0.5)
    trained_model = train_masked_model(create_df_from_texts(spark, texts), settings)
    scores = rows(
        score_documents(create_df_from_texts(spark, correct + swapped), trained_model)
    )
    expected = [
        reference_log_likelihood(trained_model, text.split())
        for text in correct + swapped
    ]
    assert [score for _, _, score, _ in scores] == pytest.approx(expected, rel=1e-4)

    keys, offsets = token_keys(pa.array(correct + swapped))
    ids = pseudo_likelihood._ids_of(keys, NETWORK, pd.Index(trained_model.vocabulary))
    assert (ids >= NETWORK.n_own_ids).sum() == 8
    correct_logp, swapped_logp = NETWORK.log_probabilities(
        trained_model.weights, ids, offsets
    ).reshape(2, 8)
    assert (correct_logp > swapped_logp + 1).all()


def test_colliding_tokens_split_cell_probability_by_smoothed_count(
    spark, crowded_model
):
    scores = score_documents(
        create_df_from_texts(spark, ["cat", "hat", "mat", "rat"]), crowded_model
    )
    actual = [row.log_likelihood for row in scores.orderBy("doc_id").collect()]
    cell = np.array([SINGLE_CELL_NETWORK.n_own_ids + ord("t") % 8])
    [cell_logp] = SINGLE_CELL_NETWORK.log_probabilities(
        crowded_model.weights, cell, np.array([0, 1])
    )
    assert np.exp(actual - cell_logp) == pytest.approx(
        np.array([10, 4, 2, 1]) / 17, rel=1e-5
    )


@pytest.mark.parametrize("cached_counts", [0, 73])
def test_joining_saved_counts_gives_same_scores_as_cached_counts(
    spark, crowded_model, output_dir, cached_counts
):
    records = [(1, "cat hat hat w3 rat")] * 2 + [
        (1, "mat"),
        (None, "hat cat cat"),
        (None, None),
    ]
    docs = spark.createDataFrame(records, "doc_id long, text string")
    crowded_model.save(spark, output_dir)
    joined_df = score_documents(
        docs, MaskedModel.load(spark, output_dir), cached_counts
    )
    cached_rows = rows(score_documents(docs, crowded_model))
    assert len(cached_rows) == 5 and rows(joined_df) == [
        pytest.approx(row) for row in cached_rows
    ]


def test_save_and_load_preserves_scores(spark, corpus, model, output_dir):
    model.save(spark, output_dir)
    loaded = MaskedModel.load(spark, output_dir)
    assert rows(score_documents(corpus, loaded)) == rows(score_documents(corpus, model))


def test_training_is_independent_of_partitioning(corpus, model):
    retrained = train_masked_model(
        corpus.repartition(5), replace(SETTINGS, learning_rate=0.3)
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-5)


def test_scores_every_token_in_corpus(spark, corpus_dir):
    actual = collect_by_doc_id(pseudo_likelihood_scores(spark, corpus_dir))
    documents = read_corpus(corpus_dir)
    counts = {
        row["doc_id"]: len(TOKEN_PATTERN.findall(row["text"] or ""))
        for row in documents
    }
    assert {doc_id: row.n_tokens for doc_id, row in actual.items()} == counts
    for row in actual.values():
        if row.n_tokens:
            assert -np.inf < row.log_likelihood < 0 and row.pseudo_perplexity > 1
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)


def test_scores_duplicate_rows_and_null_ids(unruly):
    scores = rows(score_documents(unruly, train_masked_model(unruly, SETTINGS)))
    assert [row[0] for row in scores] == [None, None, 1, 1, 2, 2, 5]
    assert scores[2] == pytest.approx(scores[3])
