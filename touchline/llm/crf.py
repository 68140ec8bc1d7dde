"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from touchline.llm.fitting import minimize_adam, sigmoid

_L2_PENALTY = 1.0


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the item indices across all sequences for each timestep after the first."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    timesteps = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[longest_first], -timesteps)
    return [
        starts[:num_active] + timestep
        for timestep, num_active in zip(timesteps, active_counts)
    ]


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the sum-product message from an item to its neighbor, as the log-odds of label 1."""
    positive_score = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return positive_score - np.logaddexp(
        transitions[0, 0], log_odds + transitions[1, 0]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each item's forward and backward log-odds. Both include the item's own emission score."""
    forward = emissions.copy()
    backward = emissions.copy()
    for indices in columns:
        forward[indices] += _compute_message(forward[indices - 1], transitions)
    for indices in reversed(columns):
        backward[indices - 1] += _compute_message(backward[indices], transitions.T)
    return forward, backward


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF: label 1 has emission score ``features @ weights + bias``, and i -> j scores ``transitions[i, j]``.

    Sequences are concatenated in ``features``, and ``offsets`` marks their boundaries.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        emissions = (features * self.weights).sum(axis=1) + self.bias
        forward, backward = _forward_backward(
            emissions, self.transitions, _indices_by_timestep(offsets)
        )
        return sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, steps: int = 150
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, with L2 regularization on standardized features."""
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    timestep_indices = _indices_by_timestep(offsets)
    next_indices = np.concatenate([np.zeros(0, int), *timestep_indices])
    observed_counts = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        emissions = design_matrix @ parameters[:-4]
        transitions = parameters[-4:]
        forward, backward = _forward_backward(
            emissions, transitions.reshape(2, 2), timestep_indices
        )
        alpha = forward[next_indices - 1]
        beta = backward[next_indices]
        pair_scores = (
            np.stack([np.zeros_like(alpha), beta, alpha, alpha + beta])
            + transitions[:, None]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        errors = sigmoid(forward + backward - emissions) - labels
        return (
            np.concatenate([errors @ design_matrix, expected_counts - observed_counts])
            + _L2_PENALTY * parameters
        )

    fitted = minimize_adam(
        compute_gradient, np.zeros(design_matrix.shape[1] + 4), steps, rate=0.15
    )
    weights = fitted[:-5] / scale
    return LinearChainCRF(
        weights, float(fitted[-5] - mean @ weights), fitted[-4:].reshape(2, 2)
    )
