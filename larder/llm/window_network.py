"""A small network that predicts a hidden token from the tokens on both sides of it.

The embeddings of the neighbours are laid side by side and go through one tanh layer. The output is
an adaptive softmax (Grave et al., 2017): it picks one of three tiers, and then one of that tier's
``branches``. In the first tier, that is already one of the commonest tokens. In the second it is a
class, whose own softmax picks a member (Goodman, 2001). In the third it is a group of rare tokens,
and a last softmax picks one of its cells. So a token costs the less the more often it occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from larder.llm.batches import find_runs

_COMMON, _FREQUENT, _RARE = _TIERS = range(3)
_MAX_LOGIT = 40
_SORT_BATCH_SIZE = 32_768
# With so few rows, a layer stays in the processor's cache and BLAS skips repacking it.
_COMPUTE_BATCH_SIZE = 480
_UPDATE_BATCH_SIZE = 32_768
_CACHE_LINE = 64


class _Layers(NamedTuple):
    embeddings: np.ndarray
    to_hidden: np.ndarray
    to_tier: np.ndarray
    to_branch: np.ndarray
    to_member: np.ndarray
    to_cell: np.ndarray
    cell_biases: np.ndarray


class _SoftmaxHead(NamedTuple):
    """One softmax for a run of tokens.

    Attributes:
        layer: The name of a stack of output matrices.
        stretches: Which of them serves which rows.
        right: The choice that leads to each row's token.
        biased_by: For cells, each row's group.
    """

    layer: str
    stretches: list[tuple[int, slice]]
    right: np.ndarray
    biased_by: np.ndarray | None = None


class _ForwardPass:
    """Takes one run of tokens after another through the layers, in arrays that it reuses."""

    def __init__(self, layers: _Layers):
        self._layers = layers
        n_inputs, n_hidden = layers.to_hidden.shape
        widths = {
            stack.shape[-1]
            for stack in (layers.to_tier, layers.to_branch, layers.to_cell)
        }
        self._inputs, self._hidden = self._room(n_inputs), self._room(n_hidden)
        self._odds = {width: self._room(width) for width in widths}
        self._row_starts = {
            width: np.arange(_COMPUTE_BATCH_SIZE) * width for width in widths
        }
        self._ones = np.ones(max(widths), layers.to_hidden.dtype)

    def forward(self, windows: np.ndarray) -> np.ndarray:
        """The hidden layer."""
        inputs = self._inputs[: len(windows)]
        hidden = self._hidden[: len(windows)]
        self._layers.embeddings.take(
            windows, 0, inputs.reshape(*windows.shape, -1), "clip"
        )
        np.tanh(np.matmul(inputs, self._layers.to_hidden, out=hidden), out=hidden)
        # The last unit is always on, which makes its outgoing weights the biases.
        hidden[:, -1] = 1
        return hidden

    def odds(self, choice: _SoftmaxHead, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """The odds of every choice, their totals, and the flat places of the right ones."""
        matrices = getattr(self._layers, choice.layer)
        n_rows, width = len(hidden), matrices.shape[-1]
        odds = self._odds[width][:n_rows]
        _segmented_matmul(hidden, matrices, choice.stretches, odds)
        if choice.biased_by is not None:
            odds += self._layers.cell_biases.take(choice.biased_by, axis=0)
        np.exp(odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=odds), out=odds)
        return (
            odds,
            odds.dot(self._ones[:width]),
            self._row_starts[width][:n_rows] + choice.right,
        )

    def _room(self, width: int) -> np.ndarray:
        return _aligned_zeros(
            (_COMPUTE_BATCH_SIZE, width), self._layers.to_hidden.dtype
        )


class _TrainingPass(_ForwardPass):
    """A pass that also goes backward, and adds the gradient to ``slopes``."""

    def __init__(self, layers: _Layers, slopes: _Layers):
        super().__init__(layers)
        self._slopes = slopes
        self._blame, self._spare = (
            self._room(layers.to_hidden.shape[1]) for _ in range(2)
        )
        # Scattered additions are fast only on flat arrays, and a complex one adds two numbers.
        pairs = slopes.embeddings.view(np.result_type(slopes.embeddings, np.complex64))
        self._pairs = pairs.ravel()
        self._pair_places = np.arange(pairs.size).reshape(pairs.shape)

    def learn(self, windows: np.ndarray, choices: list[_SoftmaxHead]) -> None:
        """Add the gradient of one run."""
        hidden = self.forward(windows)
        rows = slice(len(hidden))
        inputs = self._inputs[rows]
        blame = self._blame[rows]
        spare = self._spare[rows]
        self._backward(choices[0], hidden, blame)
        for choice in choices[1:]:
            blame += self._backward(choice, hidden, spare)
        blame *= np.subtract(1, np.square(hidden, out=spare), out=spare)
        self._slopes.to_hidden[:] += inputs.T @ blame
        of_inputs = np.matmul(blame, self._layers.to_hidden.T.copy(), out=inputs)
        seen = self._pair_places.take(windows, axis=0).ravel()
        np.add.at(self._pairs, seen, of_inputs.view(self._pairs.dtype).ravel())

    def _backward(
        self, choice: _SoftmaxHead, hidden: np.ndarray, blame: np.ndarray
    ) -> np.ndarray:
        """Add a softmax's gradient, and put that of the hidden layer into ``blame``."""
        transposed = getattr(self._layers, choice.layer).swapaxes(1, 2)
        slopes = getattr(self._slopes, choice.layer)
        errors, totals, right = self.odds(choice, hidden)
        errors.reshape(-1)[right] -= totals
        errors *= np.reciprocal(totals, out=totals)[:, None]
        for number, rows in choice.stretches:
            own = slopes[number]
            own += hidden[rows].T.dot(errors[rows])
        return _segmented_matmul(errors, transposed, choice.stretches, blame)


@dataclass(frozen=True)
class WindowNetwork:
    """The network's shape. Its weights are one flat vector, which makes them easy to average.

    Attributes:
        reach: How many tokens on each side are seen.
        embedding: The numbers per token seen; it must be even.
        hidden: The width of the hidden layer.
        branches: The choices within each tier, and the members of a class.
        cells: The cells of a group of rare tokens. Each is an id with its own embedding.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    branches: int = 64
    cells: int = 64

    @property
    def n_own_ids(self) -> int:
        """The ids of the first two tiers, which stand for one token each. The cells follow."""
        return self.branches * (1 + self.branches)

    @property
    def n_ids(self) -> int:
        """The ids that can be predicted. The next one stands for what lies beyond a text's ends."""
        return self.n_own_ids + self.branches * self.cells

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Weights that predict each id about as often as it was counted, in any window."""

        def log_shares(uses: np.ndarray) -> np.ndarray:
            return np.log(uses / uses.sum(axis=-1, keepdims=True))

        size = sum(map(prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(weights)
        by_branch = counts.reshape(-1, self.branches).T + 0.01
        tiers = np.split(by_branch, [1, 1 + self.branches], axis=1)
        per_branch = np.array([tier.sum(axis=1) for tier in tiers])
        layers.to_tier[:, -1] = log_shares(per_branch.sum(axis=1))
        layers.to_branch[:, -1] = log_shares(per_branch)
        layers.to_member[:, -1] = log_shares(tiers[_FREQUENT])
        layers.to_cell[:, -1], layers.cell_biases[:] = 0, log_shares(tiers[_RARE])
        return weights

    def log_probabilities(
        self, weights: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """For every token of the texts between ``bounds``: its log-probability given its window."""
        through = _ForwardPass(self._layers(_aligned_copy(weights)))
        found = np.empty(len(ids))
        for at, targets, windows in self._batches(
            *self._spans(ids, bounds), _SORT_BATCH_SIZE
        ):
            shares = np.ones(len(at))
            for rows, choices in self._runs(targets):
                hidden = through.forward(windows[rows])
                for choice in choices:
                    odds, totals, right = through.odds(choice, hidden)
                    shares[rows] *= odds.take(right) / totals
            found[at] = np.log(shares)
        return found

    def train(
        self,
        state: np.ndarray,
        ids: np.ndarray,
        bounds: np.ndarray,
        batch_tokens: int,
        learning_rate: float,
    ) -> None:
        """Take AdaGrad steps over every token once, on the weights and squares in ``state``."""
        weights, squares = map(_aligned_copy, state)
        gradient = _aligned_zeros(weights.shape, weights.dtype)
        through = _TrainingPass(self._layers(weights), self._layers(gradient))
        spans, order = self._spans(ids, bounds)
        np.random.default_rng(len(ids)).shuffle(order)
        for _, targets, windows in self._batches(spans, order, batch_tokens):
            for rows, choices in self._runs(targets):
                through.learn(windows[rows], choices)
            _adagrad_step(weights, squares, gradient, learning_rate)
        state[:] = weights, squares

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Of the summed negative log-probability of ``targets``, sorted by tier and branch.

        The biases of the cells are their counted shares, and are not trained.
        """
        gradient = np.zeros_like(weights)
        through = _TrainingPass(self._layers(weights), self._layers(gradient))
        for rows, choices in self._runs(targets):
            through.learn(windows[rows], choices)
        return gradient

    @cached_property
    def _paths(self) -> np.ndarray:
        """Three rows: each id's tier, its branch, and its place in that class or group."""
        place, branch = np.divmod(np.arange(self.n_ids), self.branches)
        firsts = np.array([0, 1, 1 + self.branches])
        tier = firsts.searchsorted(place, side="right") - 1
        return np.stack([tier, branch, place - firsts[tier]]).astype(np.uint16)

    def _spans(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping spans of the padded texts, and the number of the one around each token.

        A span is a single item, so that a token and its window are fetched in one access.
        """
        padded = np.insert(
            ids.astype(np.uint16), np.repeat(bounds, self.reach), self.n_ids
        )
        item = np.dtype((np.void, (2 * self.reach + 1) * padded.itemsize))
        count = max(len(padded) - 2 * self.reach, 0)
        spans = np.ndarray(count, item, padded, strides=padded.strides)
        return spans, np.flatnonzero(padded[self.reach :] != self.n_ids)

    def _batches(
        self, spans: np.ndarray, order: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stretches of ``order``, sorted by tier and branch: places in it, ids and windows."""
        around = np.delete(np.arange(2 * self.reach + 1), self.reach)
        tier, branch, _ = self._paths
        keys = (tier * self.branches + branch).astype(
            np.min_scalar_type(3 * self.branches)
        )
        for start in range(0, len(order), size):
            seen = (
                spans[order[start : start + size]]
                .view(np.uint16)
                .reshape(-1, len(around) + 1)
            )
            at = np.argsort(keys.take(seen[:, self.reach]), kind="stable")
            seen = seen.take(at, axis=0)
            yield start + at, seen[:, self.reach], seen[:, around].astype(
                np.intp, order="C"
            )

    def _runs(self, targets: np.ndarray) -> Iterator[tuple[slice, list[_SoftmaxHead]]]:
        """Short runs of targets of one tier, and the choices that lead to them."""
        tiers, branches, places = self._paths.take(targets, axis=1)
        every = slice(None)
        for tier, (first, end) in enumerate(
            pairwise(tiers.searchsorted(range(4)).tolist())
        ):
            n_runs = -((first - end) // _COMPUTE_BATCH_SIZE)
            cuts = [first + (end - first) * run // n_runs for run in range(n_runs)]
            for rows in map(slice, cuts, [*cuts[1:], end]):
                choices = [
                    _SoftmaxHead("to_tier", [(0, every)], tiers[rows]),
                    _SoftmaxHead("to_branch", [(tier, every)], branches[rows]),
                ]
                if tier == _FREQUENT:
                    choices.append(
                        _SoftmaxHead(
                            "to_member", _class_segments(branches[rows]), places[rows]
                        )
                    )
                elif tier == _RARE:
                    choices.append(
                        _SoftmaxHead(
                            "to_cell", [(0, every)], places[rows], branches[rows]
                        )
                    )
                yield rows, choices

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_ids + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (1, self.hidden, len(_TIERS)),
            (len(_TIERS), self.hidden, self.branches),
            (self.branches, self.hidden, self.branches),
            (1, self.hidden, self.cells),
            (self.branches, self.cells),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        shapes = self._shapes()
        parts = (
            weights[a:b] for a, b in pairwise(accumulate(map(prod, shapes), initial=0))
        )
        return _Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )


def _segmented_matmul(
    values: np.ndarray,
    matrices: np.ndarray,
    stretches: list[tuple[int, slice]],
    out: np.ndarray,
) -> np.ndarray:
    """Each stretch of rows times its matrix. A matrix for all rows is worth a contiguous copy."""
    if len(stretches) == 1:
        return np.matmul(
            values, np.ascontiguousarray(matrices[stretches[0][0]]), out=out
        )
    for number, rows in stretches:
        values[rows].dot(matrices[number], out[rows])
    return out


def _adagrad_step(
    weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, learning_rate: float
) -> None:
    """One AdaGrad step, which leaves the ``gradient`` zero. Each part is fetched only once."""
    room = _aligned_zeros((min(len(weights), _UPDATE_BATCH_SIZE),), weights.dtype)
    for start in range(0, len(weights), _UPDATE_BATCH_SIZE):
        part = slice(start, start + _UPDATE_BATCH_SIZE)
        own = weights[part]
        summed = squares[part]
        step = gradient[part]
        spare = room[: len(step)]
        summed += np.multiply(step, step, out=spare)
        step /= np.sqrt(summed, out=spare)
        step *= learning_rate
        own -= step
        step.view(np.uint8).fill(0)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """An array that starts on a cache line, so that no vector instruction straddles two."""
    size = prod(shape) * dtype.itemsize
    room = np.zeros(size + _CACHE_LINE, np.uint8)
    start = -room.ctypes.data % _CACHE_LINE
    return room[start : start + size].view(dtype).reshape(shape)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_zeros(values.shape, values.dtype)
    copy[:] = values
    return copy


def _class_segments(classes: np.ndarray) -> list[tuple[int, slice]]:
    numbers, starts = (values.tolist() for values in find_runs(classes))
    return list(zip(numbers, map(slice, starts, [*starts[1:], None]), strict=True))
