"""A linear-chain conditional random field: forward-backward inference and supervised training.

Arrays have shape (labels, words). Sequences are concatenated, and ``starts`` is a mask of the
first word of each sequence.
"""

from dataclasses import dataclass

import numpy as np

# Chunk size in words. The forward and backward recursions are vectorized across chunks.
STRETCH = 256


@dataclass(frozen=True)
class Features:
    """Sparse word features.

    ``owners`` and ``features`` are parallel arrays of distinct-word and feature indices. ``codes``
    maps each position in the text to its distinct word.
    """

    owners: np.ndarray
    features: np.ndarray
    codes: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each label and word."""
        vocab_size = self.codes.max(initial=-1) + 1
        word_scores = np.array(
            [
                np.bincount(self.owners, row[self.features], vocab_size)
                for row in weights
            ]
        )
        return word_scores.take(self.codes, axis=1)

    def totals(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sum the per-word ``values`` by label and feature into an array with ``size`` columns."""
        word_totals = (np.bincount(self.codes, row) for row in values)
        return np.array(
            [np.bincount(self.features, row[self.owners], size) for row in word_totals]
        )


def marginals(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each word, given the whole sequence."""
    forward, emissions, backward = _forward_backward(scores, transitions, starts)
    joint = forward * emissions * backward
    return joint / joint.sum(axis=0)


def fit(
    word_features: Features,
    labels: np.ndarray,
    starts: np.ndarray,
    shape: tuple[int, int],
    num_steps: int = 40,
    l2_penalty: float = 3.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights of ``shape`` and transitions by L2-regularized maximum likelihood."""
    active_features, compact_indices = np.unique(
        word_features.features, return_inverse=True
    )
    word_features = Features(word_features.owners, compact_indices, word_features.codes)
    one_hot = np.eye(shape[0])[:, labels]
    non_starts = np.flatnonzero(~starts)
    observed_counts = one_hot[:, non_starts - 1] @ one_hot[:, non_starts].T
    weights = np.zeros((shape[0], len(active_features)))
    transitions = np.zeros((shape[0], shape[0]))
    optimizers = _Adam(weights, rate=0.1), _Adam(transitions, rate=0.2)
    for _ in range(num_steps):
        forward, emissions, backward = _forward_backward(
            word_features.scores(weights), transitions, starts
        )
        joint = forward * emissions * backward
        left = (forward * emissions)[:, non_starts - 1]
        right = (emissions * backward)[:, non_starts]
        factors = np.exp(transitions)
        expected_counts = factors * (
            left / (left * (factors @ right)).sum(axis=0) @ right.T
        )
        residuals = one_hot - joint / joint.sum(axis=0)
        optimizers[0].step(
            word_features.totals(residuals, len(active_features)) - l2_penalty * weights
        )
        optimizers[1].step(observed_counts - expected_counts - l2_penalty * transitions)
    full_weights = np.zeros(shape, np.float32)
    full_weights[:, active_features] = weights
    return full_weights, transitions


class _Adam:
    """Adam optimizer for gradient ascent. Updates the parameters in place."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters, self._rate = parameters, rate
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1
        self._parameters += (
            self._rate * self._mean / (1 - 0.8**self._steps) / denominator
        )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward messages, emission potentials and backward messages for each word."""
    emissions = np.exp(scores - scores.max(axis=0))
    factors = np.exp(transitions)
    ends = np.roll(starts, -1)
    backward = _messages(emissions[:, ::-1], factors, ends[::-1])[:, ::-1]
    return _messages(emissions, factors.T, starts), emissions, backward


def _messages(
    emissions: np.ndarray, factors: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the message passed to each word from the preceding words.

    Each chunk starts from a uniform message and is recomputed until the message from the previous
    chunk converges. The effect of the initial message decays quickly, so two passes usually suffice.
    """
    num_labels, num_words = emissions.shape
    padding = -num_words % STRETCH
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = np.ascontiguousarray(
        emissions.reshape(num_labels, -1, STRETCH).transpose(2, 0, 1)
    )
    reset_mask = np.pad(starts, (0, padding)).reshape(-1, STRETCH).T
    messages = np.empty_like(emissions)
    incoming = np.ones((num_labels, emissions.shape[2] + 1))
    stale_chunks = np.arange(emissions.shape[2])
    while len(stale_chunks):
        message = incoming[:, stale_chunks]
        buffer = emissions.take(stale_chunks, axis=2)
        for step, resets in enumerate(reset_mask[:, stale_chunks]):
            message[:, resets] = 1
            belief = message * buffer[step]
            buffer[step] = message
            message = factors @ (belief / belief.sum(axis=0))
        messages[:, :, stale_chunks] = buffer
        changed = ~np.isclose(
            message, incoming[:, stale_chunks + 1], rtol=1e-12, atol=0
        ).all(axis=0)
        incoming[:, stale_chunks + 1] = message
        stale_chunks = (
            stale_chunks[changed & (stale_chunks + 1 < emissions.shape[2])] + 1
        )
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
