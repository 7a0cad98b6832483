"""K-nearest-neighbour voting over weighted TF-IDF vectors of labelled examples.

A few abusive words make a long text toxic, but barely affect cosine similarity when all words are
weighted equally. Terms are therefore also weighted by their association with the label (supervised
term weighting; Debole and Sebastiani, 2003). Every term in the examples keeps a positive weight, so
similarity falls back on the remaining terms when no discriminative term is shared.
"""

from dataclasses import dataclass

import numpy as np

from larder.llm.batches import lengths_to_offsets, concat_ranges
from larder.llm.block_max import BlockMaxIndex

_MIN_LIFT_WEIGHT = 1e-9
_EXAMPLES_PER_BATCH = 512


@dataclass(frozen=True)
class TermWeighting:
    """Supervised term weighting, computed as the product of two logistic curves.

    Attributes:
        half_association: G-test statistic at which the association curve equals 0.5. About one in
            250,000 terms reaches 20 by chance.
        half_lift: Lift (a term's rate in toxic examples over its rate in clean ones) at which the
            lift curve equals 0.5. Lift is needed because even common words are statistically
            significant in a large sample.
        lift_power: Exponent controlling how steeply the lift curve decays below ``half_lift``.
    """

    half_association: float = 20.0
    half_lift: float = 4.0
    lift_power: float = 12.0

    def relevance(self, doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
        """Compute term weights from the clean and toxic document frequencies and class sizes."""

        def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
            counts = (successes, trials - successes)
            return sum(n * np.log(np.maximum(n, 1) / max(trials, 1)) for n in counts)

        per_class_ll = sum(map(log_likelihood, doc_freqs, class_sizes))
        g_stat = 2 * (
            per_class_ll - log_likelihood(doc_freqs.sum(axis=0), class_sizes.sum())
        )
        # Smooth with one pseudocount, split in proportion to class size, to keep both rates above 0.
        clean, toxic = doc_freqs / np.maximum(class_sizes, 1)[:, None] + 1 / max(
            class_sizes.sum(), 1
        )
        lift_weight = logistic(self.lift_power * np.log(toxic / clean / self.half_lift))
        # Half the G statistic is the log-likelihood ratio of association versus independence.
        log_odds = (np.where(toxic > clean, g_stat, 0) - self.half_association) / 2
        return logistic(log_odds) * np.maximum(lift_weight, _MIN_LIFT_WEIGHT)


@dataclass(frozen=True)
class Examples:
    """Labelled texts in CSR layout: ``bounds`` holds row offsets into ``terms`` and ``counts``."""

    doc_id: np.ndarray
    toxic: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def entries(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (position in ``indices``, term, count) arrays for the selected examples."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        offsets = concat_ranges(self.bounds[indices], lengths)
        return (
            np.arange(len(indices)).repeat(lengths),
            self.terms[offsets],
            self.counts[offsets],
        )


class NeighbourIndex:
    """Nearest-neighbour index over a subset of examples, with weights fitted on that subset only."""

    def __init__(
        self,
        examples: Examples,
        indices: np.ndarray,
        idf: np.ndarray,
        weighting: TermWeighting,
    ):
        doc_freqs = np.zeros((2, len(idf)), np.int64)
        for label, label_freqs in enumerate(doc_freqs):
            for batch in _split_into_batches(indices[examples.toxic[indices] == label]):
                np.add.at(label_freqs, examples.entries(batch)[1], 1)
        self.relevance = weighting.relevance(
            doc_freqs, np.bincount(examples.toxic[indices], minlength=2)
        )
        self._scales = idf * self.relevance
        # Sort so that vectors with similar norms share blocks, which keeps block-max bounds tight.
        norms = np.concatenate(
            [
                self._vectors(examples, batch)[2]
                for batch in _split_into_batches(indices)
            ]
        )
        order = indices[np.argsort(norms, kind="stable")]
        vectors = (
            self._vectors(examples, batch)[:2] for batch in _split_into_batches(order)
        )
        terms, weights = map(np.concatenate, zip(*vectors, strict=True))
        offsets = lengths_to_offsets(np.diff(examples.bounds)[order])
        self._index = BlockMaxIndex(offsets, terms, weights, len(idf))
        self.doc_id = examples.doc_id[order]
        self.toxic = examples.toxic[order]

    def _vectors(
        self, examples: Examples, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the terms, L2-normalized weights and original norms of the selected examples."""
        rows, terms, counts = examples.entries(indices)
        weights = self._weights(terms, counts)
        norms = np.sqrt(np.bincount(rows, weights**2, len(indices)))
        return terms, (weights / norms[rows]).astype(np.float32), norms

    def _weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self._scales[terms]

    def vote(
        self, terms: np.ndarray, counts: np.ndarray, num_neighbours: int
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a text's toxic vote share, and its neighbours' indices and cosine similarities.

        Each vote has weight ``(1 - cosine distance) ** 2``. A clean vote of weight 1 is always
        added as a prior, so that a few distant neighbours cannot classify a text as toxic.
        """
        weights = self._weights(terms, counts)
        weights /= np.sqrt(weights @ weights)
        indices, similarities = self._index.nearest(terms, weights, num_neighbours)
        votes = similarities**2
        return votes @ self.toxic[indices] / (votes.sum() + 1), indices, similarities


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(indices, len(indices) // _EXAMPLES_PER_BATCH + 1)
