"""A small convolutional network that classifies fixed-length windows of bytes."""

from typing import NamedTuple

import numpy as np

# Windows contain byte values, padded with this ID past the end of the text.
PADDING_ID = 256
VOCAB_SIZE = 257

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

BATCH_SIZE = 128
LEARNING_RATE = 0.03

# Adam's decay rates for the first and second moment estimates.
ADAM_BETAS = (0.9, 0.999)


class ByteNetwork(NamedTuple):
    """Convolutions of several widths over one-hot bytes, max pooling, ReLU and a softmax layer.

    Each filter bank has shape (width, vocab_size, n_filters). Since the input is one-hot, a
    convolution is a sum of table lookups.
    """

    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of ``windows``."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), BATCH_SIZE):
            feature_maps = self._responses(windows[start : start + BATCH_SIZE])
            pooled[start : start + BATCH_SIZE] = _max_pool(feature_maps)
        return self._softmax(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in :meth:`parameters` order."""
        feature_maps = self._responses(windows)
        pooled = _max_pool(feature_maps)
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (pooled > 0), len(self.banks)
        )
        bank_grads = []
        for bank, feature_map, pooled_grad in zip(
            self.banks, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            bank_grad = np.zeros_like(bank)
            for tap, tap_grad in enumerate(bank_grad):
                byte_ids = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    tap_grad, (byte_ids, np.arange(tap_grad.shape[1])), pooled_grad
                )
            bank_grads.append(bank_grad)
        return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters."""
        return [*self.banks, self.weights, self.bias]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute each filter bank's feature map, with shape (position, window, filter)."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for bank in self.banks:
            n_positions = len(byte_ids) - len(bank) + 1
            feature_map = bank[0].take(byte_ids[:n_positions], axis=0)
            for tap in range(1, len(bank)):
                feature_map += bank[tap].take(byte_ids[tap : tap + n_positions], axis=0)
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fc->wc", pooled, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [feature_map.max(axis=0, initial=0) for feature_map in feature_maps]
    )


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network on windows labelled 0, 1, ... using Adam with linear learning rate decay.

    About a third of the windows in each batch are truncated, so the model also learns short texts.
    """
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    n_classes = labels.max() + 1
    window_size = windows.shape[1]
    n_filters = max(FILTERS_PER_WIDTH, n_classes)
    network = ByteNetwork(
        [init_weights(width, VOCAB_SIZE, n_filters) for width in FILTER_WIDTHS],
        init_weights(len(FILTER_WIDTHS) * n_filters, n_classes),
        np.zeros(n_classes, np.float32),
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        lengths = rng.integers(window_size // 8, 3 * window_size, size=(BATCH_SIZE, 1))
        batch = np.where(
            np.arange(window_size) < lengths, windows[batch_indices], PADDING_ID
        )
        grads = network.gradients(batch, labels[batch_indices])
        bias_correction = (1 - ADAM_BETAS[1] ** step) ** 0.5 / (
            1 - ADAM_BETAS[0] ** step
        )
        step_size = LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments
        ):
            first_moment += (1 - ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - ADAM_BETAS[1]) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
