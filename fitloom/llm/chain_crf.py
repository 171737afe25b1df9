"""A linear-chain conditional random field (CRF) with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCrf:
    """CRF that scores a label sequence as ``features @ weights`` per item labelled 1, plus ``transitions[from, to]``.

    Methods operate on a batch of chains: chain ``i`` spans the rows of ``features`` from ``offsets[i]`` to
    ``offsets[i + 1]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire chain."""
        _, forward, backward = self._messages(features, offsets)
        return _softmax(forward + backward)[:, 1]

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._messages(features, offsets)
        last_idx = offsets[1:][np.diff(offsets) > 0] - 1
        from_idx = np.delete(np.arange(len(labels)), last_idx)
        pair_scores = (
            forward[from_idx, :, None]
            + self.transitions
            + (emissions + backward)[from_idx + 1, None, :]
        )
        n_expected = _softmax(pair_scores.reshape(-1, 4)).sum(axis=0)
        n_observed = np.bincount(
            2 * labels[from_idx] + labels[from_idx + 1], minlength=4
        )

        score = emissions[:, 1] @ labels + self.transitions.ravel() @ n_observed
        errors = _softmax(forward + backward)[:, 1] - labels
        return np.logaddexp(*forward[last_idx].T).sum() - score, np.append(
            errors @ features, n_expected - n_observed
        )

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log emission, forward and backward scores per item and label; backward excludes the item itself."""
        emissions = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step, starts, ends in _iter_chain_steps(offsets):
            prev_scores = forward[starts + step - 1]
            next_scores = emissions[ends - step] + backward[ends - step]
            forward[starts + step] += np.logaddexp(
                prev_scores[:, :1] + self.transitions[0],
                prev_scores[:, 1:] + self.transitions[1],
            )
            backward[ends - step - 1] = np.logaddexp(
                next_scores[:, :1] + self.transitions[:, 0],
                next_scores[:, 1:] + self.transitions[:, 1],
            )
        return emissions, forward, backward


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2: float,
    max_iter: int = 60,
) -> ChainCrf:
    """Fit a CRF by MAP estimation with a Gaussian prior. Empty input leaves all label sequences equally likely."""

    def build_crf(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).loss(features, offsets, labels)
        return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

    return build_crf(
        _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
    )


def _iter_chain_steps(
    offsets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each time step from 1, with the start and end offsets of all chains longer than that step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts, ends = offsets[order], offsets[order + 1]
    n_active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)))
    return ((step, starts[:n], ends[:n]) for step, n in enumerate(n_active, start=1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Callable, parameters: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while -gradient @ step > 1e-6 * (1 + value):
            new_value, new_gradient = objective(parameters + step)
            if new_value <= value + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        parameters = parameters + step
        value = new_value
        gradient = new_gradient
    return parameters


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
