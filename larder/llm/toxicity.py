"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

The training examples are a bounded sample that is broadcast once and indexed on each worker, so
scoring needs no shuffle. Similarity is computed over all terms in the examples; see
:mod:`larder.llm.neighbour_votes` for the weighting. Votes are calibrated to probabilities with a
curve fitted on out-of-fold votes, so an example's label never leaks into the term weights or
neighbours used to score it.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_values,
    find_runs,
    slice_batches,
    hash_spans,
    terms,
)
from larder.llm.expressions import select_texts, uniform_draw
from larder.llm.neighbour_votes import Examples, NeighbourIndex, TermWeighting, logistic
from larder.llm.per_worker import WorkerCache
from larder.llm.saved_arrays import load_arrays, save_arrays
from larder.storage.scratch import materialize, materialized_meanwhile

_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.bool_()})
)
_SCORE_SCHEMA = (
    "doc_id long, score double, vote double, "
    "evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)
_CALIBRATION_STEPS = 100
_SCORE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity classifier.

    Attributes:
        max_examples: Maximum number of training examples, sampled by text hash.
        max_example_bytes: Maximum total size of the sampled texts, in bytes.
        weighting: How terms are weighted by their association with the label.
        neighbours: Number of nearest neighbours that vote.
        evidence: Number of those neighbours reported as evidence.
        folds: Number of cross-validation folds used for calibration.
    """

    max_examples: int = 20_000
    max_example_bytes: int = 2**27
    weighting: TermWeighting = TermWeighting()
    neighbours: int = 15
    evidence: int = 3
    folds: int = 5


class TermVocabulary:
    """A mapping from distinct terms to positional ids, looked up by 64-bit hash."""

    def __init__(self, known_terms: pa.Array):
        self.known = known_terms

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(_hash_strings(self.known))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's in-vocabulary term counts in CSR form: offsets, term ids, counts."""
        tokens, row_indices = terms(texts)
        term_ids = self._numbers.get_indexer(_hash_strings(tokens))
        occurrences = (row_indices.astype(np.int64) << 32 | term_ids)[term_ids >= 0]
        pairs, starts = find_runs(np.sort(occurrences))
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        return (
            offsets,
            pairs.astype(np.int32),
            np.diff(starts, append=len(occurrences)).astype(np.int32),
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_values(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        settings: The hyperparameters used to fit the model.
        vocabulary: All terms in the training examples.
        idf: The inverse document frequency of each term.
        examples: The labelled training examples.
        calibration: The slope and intercept of the logistic curve that maps votes to scores.
    """

    settings: ToxicitySettings
    vocabulary: TermVocabulary
    idf: np.ndarray
    examples: Examples
    calibration: tuple[float, float] = (0.0, -np.inf)

    def voters(self, mask: np.ndarray | None = None) -> NeighbourIndex:
        """Build a neighbour index over the examples selected by ``mask`` (all by default)."""
        all_indices = np.arange(len(self.examples.toxic))
        indices = all_indices if mask is None else all_indices[mask]
        return NeighbourIndex(self.examples, indices, self.idf, self.settings.weighting)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        arrays = {
            "vocabulary": self.vocabulary.known,
            "idf": self.idf,
            "curve": self.calibration,
        }
        save_arrays(
            spark,
            path,
            settings=[asdict(self.settings)],
            **arrays,
            **vars(self.examples),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path)
        settings = arrays["settings"][0].as_py()
        examples = (
            arrays[field.name].to_numpy(zero_copy_only=False)
            for field in fields(Examples)
        )
        return cls(
            ToxicitySettings(
                **settings | {"weighting": TermWeighting(**settings["weighting"])}
            ),
            TermVocabulary(arrays["vocabulary"]),
            arrays["idf"].to_numpy(),
            Examples(*examples),
            tuple(arrays["curve"].to_pylist()),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Document frequencies are computed over all of ``docs``. Null labels and labels with null or
    unmatched ids are ignored. Identical texts are deduplicated into one example, which is toxic if
    at least half of its labels are. With no examples, the model scores every text as 0.
    """
    texts_df = select_texts(docs)
    with materialized_meanwhile(
        _sample_labelled_texts(texts_df, labels, settings), docs.sparkSession
    ) as sample_df:
        term_table = (
            sample_df.mapInArrow(_distinct_terms, "term string").distinct().toArrow()
        )
        vocabulary = TermVocabulary(term_table["term"].combine_chunks().sort())
        vocabulary_cache = WorkerCache(docs.sparkSession, lambda: vocabulary)
        examples = _build_examples(sample_df, vocabulary_cache)
    idf = _inverse_document_frequencies(
        texts_df, vocabulary_cache, len(vocabulary.known)
    )
    model = ToxicityModel(settings, vocabulary, idf, examples)
    return _calibrate(model, _out_of_fold_votes(docs.sparkSession, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), raw ``vote`` and supporting ``evidence``.

    The score depends only on the full text, so duplicate rows get the same score and ids may be
    null. Evidence is empty only for texts that share no term with any example, including null and
    empty texts, which are scored as a vote of 0. Ties between neighbours are broken
    deterministically. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    model_cache = WorkerCache(
        docs.sparkSession, lambda: (model.vocabulary, model.voters())
    )
    num_neighbours = model.settings.neighbours
    evidence_slice = slice(model.settings.evidence)
    calibration = model.calibration

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocabulary, knn_index = model_cache.get()
        for batch in slice_batches(batches, "text", _SCORE_BATCH_BYTES):
            offsets, term_ids, counts = vocabulary.vectors(batch["text"])
            votes = np.zeros(batch.num_rows)
            evidence = [[]] * batch.num_rows
            for row, span in enumerate(map(slice, offsets[:-1], offsets[1:])):
                votes[row], neighbours, similarities = knn_index.vote(
                    term_ids[span], counts[span], num_neighbours
                )
                columns = (
                    knn_index.doc_id[neighbours],
                    similarities,
                    knn_index.toxic[neighbours],
                )
                evidence[row] = list(
                    zip(
                        *(column[evidence_slice].tolist() for column in columns),
                        strict=True,
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": logistic(np.polyval(calibration, votes)),
                    "vote": votes,
                    "evidence": pa.array(evidence, _EVIDENCE_TYPE),
                }
            )

    return select_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)


def _sample_labelled_texts(
    texts_df: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct labelled texts by hash. Full text is shuffled only for the sampled rows."""
    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    candidates_df = materialize(
        hashed_df.select("doc_id", "text_hash", F.octet_length("text").alias("bytes"))
        .join(valid_labels_df, "doc_id")
        .groupBy("text_hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic"))
    )
    # Without this pre-filter, every partition would send a full sample to the single top-k task.
    sample_key = uniform_draw("text_hash")
    oversample_size = 2 * settings.max_examples + 100
    prefiltered_df = candidates_df.where(
        sample_key < oversample_size / max(candidates_df.count(), 1)
    )
    sample_df = prefiltered_df.orderBy(sample_key).limit(settings.max_examples)
    cumulative_df = sample_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(sample_key))
    )
    selected_df = cumulative_df.where(F.col("bytes") <= settings.max_example_bytes)
    examples_df = hashed_df.join(F.broadcast(selected_df), ["doc_id", "text_hash"])
    return examples_df.dropDuplicates(["text_hash"]).select(
        "doc_id", "toxic", "text_hash", "text"
    )


def _distinct_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens, _ = terms(batch["text"])
        yield pa.record_batch({"term": tokens.unique()})


def _build_examples(
    sample_df: DataFrame, vocabulary: WorkerCache[TermVocabulary]
) -> Examples:
    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            offsets, *flat_arrays = vocabulary.get().vectors(batch["text"])
            term_ids, counts = (
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            )
            metadata = batch.drop_columns("text")
            yield metadata.append_column("terms", term_ids).append_column(
                "counts", counts
            )

    schema = "doc_id long, toxic boolean, text_hash long, terms array<int>, counts array<int>"
    table = sample_df.mapInArrow(vectorize, schema).toArrow().sort_by("text_hash")
    return Examples(
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")),
    )


def _inverse_document_frequencies(
    texts_df: DataFrame, vocabulary: WorkerCache[TermVocabulary], num_terms: int
) -> np.ndarray:
    """Compute smoothed IDF over all documents. An extra sentinel term holds the document count."""

    def count_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_terms + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(counts, vocabulary.get().vectors(batch["text"])[1], 1)
            counts[-1] += batch.num_rows
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_documents, "term long, holders long"
    )
    totals = partial_counts_df.groupBy("term").sum("holders").toArrow()
    doc_freqs = np.bincount(
        *(column.to_numpy() for column in totals.columns), num_terms + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _out_of_fold_votes(spark: SparkSession, model: ToxicityModel) -> pa.Table:
    """Return each example's label and the vote of its nearest neighbours in the other folds."""
    model_cache = WorkerCache(spark, lambda: model)
    num_folds = model.settings.folds

    def score_folds(batches: Batches) -> Iterator[pa.RecordBatch]:
        cached_model = model_cache.get()
        examples = cached_model.examples
        num_neighbours = cached_model.settings.neighbours
        for fold in (
            fold_id for batch in batches for fold_id in batch["id"].to_pylist()
        ):
            is_held_out = np.arange(len(examples.toxic)) % num_folds == fold
            knn_index = cached_model.voters(~is_held_out)
            spans = map(
                slice,
                examples.bounds[:-1][is_held_out],
                examples.bounds[1:][is_held_out],
            )
            vectors = ((examples.terms[span], examples.counts[span]) for span in spans)
            votes = np.fromiter(
                (knn_index.vote(*vector, num_neighbours)[0] for vector in vectors),
                float,
            )
            yield pa.record_batch({"vote": votes, "toxic": examples.toxic[is_held_out]})

    folds_df = spark.range(num_folds, numPartitions=num_folds)
    return folds_df.mapInArrow(score_folds, "vote double, toxic boolean").toArrow()


def _calibrate(model: ToxicityModel, votes: pa.Table) -> ToxicityModel:
    """Calibrate votes to probabilities by Platt scaling (Platt, 1999) with damped Newton steps."""
    if not votes.num_rows:
        return model
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    is_toxic = votes["toxic"].to_numpy()
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    inputs = np.column_stack([votes["vote"].to_numpy(), np.ones(len(targets))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = logistic(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        coefficients += step / max(1.0, np.abs(step).max())
    return replace(model, calibration=tuple(coefficients.tolist()))
