"""A linear-chain conditional random field (CRF) with binary labels and named features."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fieldops.llm import arrays

Chain = Sequence[Collection[str]]

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF: ``weights`` score the true label; ``transitions[a][b]`` scores b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Iterable[Collection[str]]) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        false_score = true_score = 0.0
        position, backpointers = None, []
        for position, features in enumerate(chain):
            if position:
                to_false = false_score + false_to_false, true_score + true_to_false
                to_true = false_score + false_to_true, true_score + true_to_true
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                false_score = max(to_false)
                true_score = max(to_true)
            true_score += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [] if position is None else [true_score > false_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], l2: float = 0.3
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    objective = CrfLoss(chains, labels, l2)
    parameters = _minimise(
        objective.loss_and_gradient, np.zeros(len(objective.names) + 4)
    )
    weights = dict(zip(objective.names, parameters[:-4].tolist(), strict=True))
    return LinearChainCrf(weights, parameters[-4:].reshape(2, 2).tolist())


class CrfLoss:
    """Training loss over a vector of feature weights followed by the four transition scores."""

    def __init__(
        self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]], l2: float
    ):
        items = [features for chain in chains for features in chain]
        self.names = sorted({name for features in items for name in features})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        columns = np.array(
            [feature_ids[name] for features in items for name in features], np.int64
        )
        offsets = arrays.lengths_to_offsets([len(features) for features in items])
        self._features = arrays.SparseRows(columns, np.ones(len(columns)), offsets)
        self._items = arrays.offsets_to_row_indices(offsets)
        self._labels = np.array(
            [label for chain in labels for label in chain], np.int64
        )
        self._l2 = l2

        # Vectorize across chains: process all items at position 1, then position 2, and so on.
        starts = arrays.lengths_to_offsets([len(chain) for chain in chains])
        positions = (
            np.arange(len(items)) - starts[arrays.offsets_to_row_indices(starts)]
        )
        steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )
        self._steps = steps[1:-1]
        self._later = np.flatnonzero(positions)
        transition_ids = 2 * self._labels[self._later - 1] + self._labels[self._later]
        self._seen_transitions = np.bincount(transition_ids, minlength=4)

    def loss_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and gradient by log-space forward-backward, normalised at each step."""
        transitions = parameters[-4:].reshape(2, 2)
        non_initial = self._later
        scores = self._features.dot(parameters)
        emissions = np.stack([np.zeros_like(scores), scores], axis=1)

        log_norm = np.logaddexp(0, scores)
        alpha = emissions - log_norm[:, None]
        beta = np.zeros_like(emissions)
        for idx in self._steps:
            logits = (
                np.logaddexp.reduce(alpha[idx - 1, :, None] + transitions, axis=1)
                + emissions[idx]
            )
            log_norm[idx] = np.logaddexp.reduce(logits, axis=1)
            alpha[idx] = logits - log_norm[idx, None]
        emissions -= log_norm[:, None]
        for idx in reversed(self._steps):
            next_scores = (emissions[idx] + beta[idx])[:, None]
            beta[idx - 1] = np.logaddexp.reduce(transitions + next_scores, axis=2)

        errors = np.exp(alpha + beta)[:, 1] - self._labels
        pair_marginals = np.exp(
            alpha[non_initial - 1, :, None]
            + transitions
            + (emissions + beta)[non_initial, None]
        )
        gradient = np.concatenate(
            [
                np.bincount(
                    self._features.columns, errors[self._items], len(self.names)
                ),
                pair_marginals.sum(axis=0).ravel() - self._seen_transitions,
            ]
        )
        gold_score = (scores * self._labels).sum() + parameters[
            -4:
        ] @ self._seen_transitions
        penalty = self._l2 / 2 * parameters @ parameters
        return log_norm.sum() - gold_score + penalty, gradient + self._l2 * parameters


def _minimise(objective, x: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex (value, gradient) objective by L-BFGS with backtracking."""
    value, gradient = objective(x)
    history = []
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction <= _TOLERANCE * max(value, 1):
            break
        while (trial := objective(x - direction))[
            0
        ] > value - 1e-4 * gradient @ direction:
            direction /= 2
        history = [*history, (-direction, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        x, (value, gradient) = x - direction, trial
    return x
