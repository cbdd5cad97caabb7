"""A log-bilinear model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The model predicts a vector by summing the context token embeddings, each multiplied by a
position-specific matrix. A token's logit is the dot product of that vector and its output embedding,
plus its bias. NCE training classifies observed tokens against noise samples, which avoids
normalization; scoring uses the exact softmax.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from studylake.llm.arrays import sizes_to_offsets

# EOS token id, also used to left-pad the context at the start of a text.
BOUNDARY = 0

_TRAINING_BATCH_SIZE = 2048
_NOISE_GROUP_SIZE = 64
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.2
_SCORING_BATCH_SIZE = 8192
_SOFTMAX_ROWS = 256


class LogBilinear:
    """Log-bilinear model. Weights and AdaGrad accumulators share one flat `state` so replicas can be averaged."""

    def __init__(self, prior: np.ndarray, context: int, dimensions: int, seed: int = 0):
        """Initialize the model to approximate `prior`, which is also the NCE noise distribution."""
        self.prior, self.context = prior, context
        vocab_size = len(prior)
        self._shapes = [
            (vocab_size, dimensions),
            (context, dimensions, dimensions),
            (vocab_size, dimensions),
            (vocab_size,),
        ]
        rng = np.random.default_rng(seed)
        weights = [
            rng.normal(0, 0.1, self._shapes[0]),
            np.tile(np.eye(dimensions) / context, (context, 1, 1)),
            rng.normal(0, 0.1, self._shapes[2]),
            np.log(prior),
        ]
        self._extents = list(
            pairwise(sizes_to_offsets([weight.size for weight in weights]).tolist())
        )
        flat_weights = np.concatenate([weight.ravel() for weight in weights])
        self.state = np.concatenate([flat_weights, np.ones_like(flat_weights)]).astype(
            np.float32
        )

    def train(
        self, token_ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one pass of mini-batch AdaGrad over the given texts."""
        weights, grad_sq_sum = np.split(self.state, 2)
        for window, mask in self._windows(token_ids, offsets, _TRAINING_BATCH_SIZE):
            noise = rng.choice(
                len(self.prior),
                (len(mask) // _NOISE_GROUP_SIZE, _NOISE_SAMPLES),
                p=self.prior,
            )
            gradient = self.gradient(window, mask, noise)
            grad_sq_sum += gradient * gradient
            weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    def gradient(
        self, window: np.ndarray, mask: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood over the window positions where `mask` is true.

        Each row of `noise` holds the samples shared by one equal-sized group of consecutive positions.
        """
        input_embeddings, context_matrices, output_embeddings, biases = self._weights()
        nce_bias = biases - np.log(noise.shape[1] * self.prior).astype(biases.dtype)
        targets = window[self.context :]
        embedded = input_embeddings.take(window, axis=0)
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings[noise]
        predicted = self._predict(embedded)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])

        grad_pos = (
            _sigmoid(
                -np.einsum("nd,nd->n", predicted, target_vectors) - nce_bias[targets]
            )
            * mask
        )
        grad_neg = -_sigmoid(
            noise_vectors @ grouped.mT + nce_bias[noise][:, :, None]
        ) * mask.reshape(len(noise), 1, -1)
        grad_predicted = grad_pos[:, None] * target_vectors + (
            grad_neg.mT @ noise_vectors
        ).reshape(predicted.shape)

        grad_input = np.zeros_like(embedded)
        grad_context = np.empty_like(context_matrices)
        for position, matrix in enumerate(context_matrices):
            rows = slice(position, position + len(targets))
            grad_input[rows] += grad_predicted @ matrix.T
            grad_context[position] = embedded[rows].T @ grad_predicted
        output_ids = np.concatenate([targets, noise.ravel()])
        grad_output = np.concatenate(
            [
                grad_pos[:, None] * predicted,
                (grad_neg @ grouped).reshape(noise.size, -1),
            ]
        )
        grad_bias = np.bincount(
            output_ids,
            np.concatenate([grad_pos, grad_neg.sum(axis=2).ravel()]),
            len(biases),
        )
        grads = [
            self._per_symbol(window, grad_input),
            grad_context,
            self._per_symbol(output_ids, grad_output),
            grad_bias,
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads],
            dtype=self.state.dtype,
            casting="same_kind",
        )

    def log_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability given its context in the same text, using a full softmax."""
        input_embeddings, _, output_embeddings, biases = self._weights()
        output_layer = np.column_stack([output_embeddings, biases])
        results = [np.zeros(0)]
        for window, mask in self._windows(token_ids, offsets, _SCORING_BATCH_SIZE):
            predicted = np.pad(
                self._predict(input_embeddings.take(window, axis=0)),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            log_probs = np.einsum(
                "nd,nd->n", predicted, output_layer.take(window[self.context :], axis=0)
            )
            for start in range(0, len(log_probs), _SOFTMAX_ROWS):
                rows = slice(start, start + _SOFTMAX_ROWS)
                log_probs[rows] -= _log_normalisers(output_layer, predicted[rows])
            results.append(log_probs[mask])
        return np.concatenate(results)

    def _weights(self) -> list[np.ndarray]:
        return [
            self.state[start:end].reshape(shape)
            for (start, end), shape in zip(self._extents, self._shapes)
        ]

    def _predict(self, embedded: np.ndarray) -> np.ndarray:
        size = len(embedded) - self.context
        return sum(
            embedded[position : position + size] @ matrix
            for position, matrix in enumerate(self._weights()[1])
        )

    def _per_symbol(self, token_ids: np.ndarray, grads: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(token_ids, column, len(self.prior)) for column in grads.T]
        )

    def _windows(
        self, token_ids: np.ndarray, offsets: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of target tokens prefixed with their context, each with a mask of non-padding targets."""
        starts = np.repeat(offsets[:-1], self.context)
        n_trailing_pads = (
            -(len(token_ids) + len(starts) - self.context) % _NOISE_GROUP_SIZE
        )
        pad_idx = np.concatenate([starts, np.full(n_trailing_pads, len(token_ids))])
        stream = np.insert(token_ids, pad_idx, BOUNDARY)
        mask = np.insert(np.ones(len(token_ids), bool), pad_idx, False)
        for start in range(self.context, len(stream), batch_size):
            yield stream[start - self.context : start + batch_size], mask[
                start : start + batch_size
            ]


def _log_normalisers(output_layer: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each prediction's logits.

    NCE keeps the softmax denominators near 1, so the numerically stable fallback is rarely needed.
    """
    logits = output_layer @ predicted.T
    with np.errstate(all="ignore"):
        log_z = np.log(
            np.ones(len(output_layer), output_layer.dtype) @ np.exp(logits, out=logits)
        )
    return (
        log_z
        if (np.abs(log_z) < 50).all()
        else np.logaddexp.reduce(output_layer @ predicted.T)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
