"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Each term's posting list is split into blocks of consecutive examples, and the index stores the
maximum weight per block (Ding and Suel, 2011). Because a query is a whole document, its terms are
first sorted by maximum score contribution, as in MaxScore (Turtle and Flood, 1995). The block
maxima of the leading terms give a score threshold that at least k examples are guaranteed to reach.
Combined with the maximum contribution of the remaining terms, they also give an upper bound per
block. Blocks that cannot reach the threshold are pruned, and the few remaining candidates are
scored over all their terms.
"""

from collections.abc import Iterator

import numpy as np

from larder.llm.batches import lengths_to_offsets, concat_ranges, find_runs

_FIRST_TERMS = 24
# Leading terms are added until the rest can contribute at most this fraction of the threshold.
_TRAILING_SHARE = 0.25
# Safety margin, well above the floating-point error from summation order or score rounding.
_MARGIN = 1 - 1e-6


class BlockMaxIndex:
    """Inverted index of examples in CSR format: row ``offsets``, ``terms``, positive ``weights``."""

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        self._bounds = offsets
        self._terms = terms
        self._weights = weights
        self._block_size = block_size
        self._query = np.zeros(n_terms)
        self._n_blocks = -(-(len(offsets) - 1) // block_size)
        # A cell is a (term, block) pair. Each term's cells are stored contiguously, in block order.
        n_cells = np.zeros(n_terms, np.int64)
        for _, entries in self._blocks():
            n_cells[terms[entries]] += 1
        self._first_cell = lengths_to_offsets(n_cells)
        total_cells = n_cells.sum()
        self._cell_block, self._cell_start, self._cell_length = np.empty(
            (3, total_cells), np.int32
        )
        self._cell_maximum = np.empty(total_cells, weights.dtype)
        self._term_maximum = np.zeros(n_terms, weights.dtype)
        self._posted_place = np.empty(len(terms), np.min_scalar_type(block_size))
        self._posted_weight = np.empty_like(weights)
        next_cell = self._first_cell[:-1].copy()
        for block, entries in self._blocks():
            self._post(block, entries, next_cell)

    def _blocks(self) -> Iterator[tuple[int, slice]]:
        starts = [*self._bounds[: -1 : self._block_size], self._bounds[-1]]
        return enumerate(map(slice, starts, starts[1:]))

    def _post(self, block: int, entries: slice, next_cell: np.ndarray) -> None:
        """Sort a block's entries by term and record each term's postings in its next free cell."""
        lengths = np.diff(
            self._bounds[block * self._block_size :][: self._block_size + 1]
        )
        order = np.argsort(self._terms[entries])
        self._posted_place[entries] = np.repeat(np.arange(len(lengths)), lengths)[order]
        self._posted_weight[entries] = self._weights[entries][order]
        block_terms, starts = find_runs(self._terms[entries][order])
        cells = next_cell[block_terms]
        maxima = np.maximum.reduceat(self._posted_weight[entries], starts)
        next_cell[block_terms] += 1
        self._cell_block[cells], self._cell_start[cells] = block, entries.start + starts
        self._cell_length[cells] = np.diff(starts, append=len(order))
        self._cell_maximum[cells] = maxima
        self._term_maximum[block_terms] = np.maximum(
            self._term_maximum[block_terms], maxima
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples by dot product and their scores, highest first.

        Scores are rounded to single precision so that summation order cannot break ties; the lower
        example index wins instead. Examples that share no term with the query are excluded.
        """
        candidates = self._hopeful(terms, weights, k)
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        entries = concat_ranges(self._bounds[candidates], lengths)
        self._query[terms] = weights
        products = self._query.take(self._terms[entries]) * self._weights[entries]
        self._query[terms] = 0
        scores = np.add.reduceat(products, lengths.cumsum() - lengths).astype(
            np.float32
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k].astype(float)

    def _hopeful(self, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return the sorted indices of the candidates that cannot be pruned from the top ``k``."""
        term_bounds = weights * self._term_maximum[terms]
        order = np.argsort(term_bounds)
        # trailing_bounds[n] is the maximum combined contribution of the n lowest-impact terms.
        trailing_bounds = np.concatenate([[0], term_bounds[order].cumsum()])
        n_trailing = max(len(terms) - _FIRST_TERMS, 0)
        while True:
            leading = order[n_trailing:]
            starts = self._first_cell[terms[leading]]
            lengths = self._first_cell[terms[leading] + 1] - starts
            cells = concat_ranges(starts, lengths)
            query_weights = weights[leading].repeat(lengths)
            blocks = self._cell_block[cells]
            cell_bounds = query_weights * self._cell_maximum[cells]
            lower_bounds = np.zeros(self._n_blocks)
            np.maximum.at(lower_bounds, blocks, cell_bounds)
            threshold = _kth_largest_cutoff(lower_bounds, k)
            max_trailing = (
                trailing_bounds.searchsorted(_TRAILING_SHARE * threshold, side="right")
                - 1
            )
            if n_trailing <= max_trailing:
                break
            n_trailing = max(max_trailing, len(terms) - 3 * len(leading))
        should_scan = (
            np.bincount(blocks, cell_bounds) + trailing_bounds[n_trailing] >= threshold
        )[blocks]
        examples, scores = self._read(cells[should_scan], query_weights[should_scan])
        return examples[
            scores + trailing_bounds[n_trailing] >= _kth_largest_cutoff(scores, k)
        ]

    def _read(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the postings in ``cells`` and return their examples and partial dot products."""
        lengths = self._cell_length[cells]
        postings = concat_ranges(self._cell_start[cells], lengths)
        block_starts = (self._cell_block[cells] * self._block_size).repeat(lengths)
        products = query_weights.repeat(lengths) * self._posted_weight[postings]
        scores = np.bincount(block_starts + self._posted_place[postings], products)
        examples = (scores > 0).nonzero()[0]
        return examples, scores[examples]


def _kth_largest_cutoff(values: np.ndarray, k: int) -> float:
    """Return a cutoff just below the k-th largest value, or 0 if there are fewer than ``k``."""
    return _MARGIN * np.partition(values, -k)[-k] if len(values) >= k else 0.0
