"""A small neural network that predicts a masked token's class from its left and right context."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BOUNDARY = 0
"""The padding symbol for window positions beyond either end of a text."""
_BATCH_TOKENS = 2048


class ContextWindows:
    """The symbols of a batch of texts, with the context window around each one."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, radius: int) -> None:
        self.symbols = symbols
        padded = np.insert(symbols, bounds.repeat(radius), BOUNDARY)
        is_token = padded != BOUNDARY
        offsets = [offset for offset in range(-radius, radius + 1) if offset]
        self._contexts = np.column_stack(
            [np.roll(padded, -offset)[is_token] for offset in offsets]
        )

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return a row of context symbols per token position, excluding the token itself."""
        return self._contexts.take(positions, axis=0).astype(np.intp)


class _ForwardCache(NamedTuple):
    """Forward pass values cached for backpropagation. Tokens are sorted by class group."""

    contexts: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    spans: list[tuple[int, slice]]
    """For each softmax, its level in the hierarchy and the slice of tokens it applies to."""
    logits: np.ndarray
    """Indexed by branch, level and token, and shifted so that the maximum of each softmax is 0."""
    taken: np.ndarray
    """The flat index into `logits` of the target branch, for each level and token."""


@dataclass(frozen=True)
class WindowNetwork:
    """A classifier that feeds concatenated context embeddings through one ReLU hidden layer.

    The output is a two-level hierarchical softmax (Morin and Bengio, 2005) that predicts a group of
    classes and then a class within it, so each token needs 2 * sqrt(classes) logits. The weights are
    one flat vector, passed to each method, so that they are easy to average.
    """

    class_of_symbol: np.ndarray
    classes: int
    radius: int
    embedding: int
    hidden: int

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights, with output biases set to predict `class_priors`."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, w_hidden, _, _, b_out = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, math.sqrt(2 / len(w_hidden)), w_hidden.shape)
        grouped_priors = np.full((self._branches, self._branches), 1e-30)
        grouped_priors.flat[: self.classes] = class_priors
        b_out[:, :, 0] = np.log([grouped_priors.sum(axis=1), *grouped_priors])
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: ContextWindows
    ) -> np.ndarray:
        """Return the log-probability of each token's class, given its context."""
        layers = self._layers(weights)
        log_probs = np.zeros(len(windows.symbols))
        for start in range(0, len(log_probs), _BATCH_TOKENS):
            positions = np.arange(start, min(start + _BATCH_TOKENS, len(log_probs)))
            positions, (*_, logits, target_indices) = self._forward(
                layers, windows, positions
            )
            target_logits = logits.take(target_indices)
            log_probs[positions] = (
                target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
            ).sum(axis=0)
        return log_probs

    def gradient(
        self, weights: np.ndarray, windows: ContextWindows, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss over the tokens at `positions`."""
        _, w_hidden, _, w_out, _ = layers = self._layers(weights)
        contexts, inputs, hidden, spans, logits, target_indices = self._forward(
            layers, windows, positions
        )[1]
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / (d_logits.sum(axis=0) * len(positions))
        d_logits.reshape(-1)[target_indices] -= 1 / len(positions)

        gradient = np.zeros_like(weights)
        d_hidden = np.zeros_like(hidden)
        d_embeddings, d_w_hidden, d_b_hidden, d_w_out, d_b_out = self._layers(gradient)
        for head, (level, span) in enumerate(spans):
            d_head = d_logits[:, level, span]
            d_w_out[head], d_b_out[head, :, 0] = d_head @ hidden[span], d_head.sum(
                axis=1
            )
            d_hidden[span] += d_head.T @ w_out[head]
        d_hidden *= hidden > 0
        d_w_hidden[:] = inputs.T @ d_hidden
        d_b_hidden[:] = np.ones(len(positions), weights.dtype) @ d_hidden
        flat_indices = self._embedding_cells.take(contexts, axis=0)
        np.add.at(
            d_embeddings.reshape(-1),
            flat_indices.ravel(),
            (d_hidden @ w_hidden.T).ravel(),
        )
        return gradient

    def train(
        self,
        weights: np.ndarray,
        windows: ContextWindows,
        learning_rate: float,
        batch_size: int,
        seed: list[int],
    ) -> np.ndarray:
        """Run one epoch of RMSProp over the tokens in random order and return the new weights."""
        weights, mean_sq_grad = weights.copy(), np.zeros_like(weights)
        order = np.random.default_rng(seed).permutation(len(windows.symbols))
        for step, start in enumerate(range(0, len(order), batch_size), 1):
            gradient = self.gradient(
                weights, windows, order[start : start + batch_size]
            )
            mean_sq_grad += (gradient**2 - mean_sq_grad) * (1 / min(step, 1000))
            weights -= learning_rate * gradient / np.sqrt(mean_sq_grad + 1e-10)
        return weights

    def _forward(
        self, layers: list[np.ndarray], windows: ContextWindows, positions: np.ndarray
    ) -> tuple[np.ndarray, _ForwardCache]:
        embeddings, w_hidden, b_hidden, w_out, b_out = layers
        classes = self.class_of_symbol.take(windows.symbols.take(positions)).astype(
            np.uint16
        )
        order = classes.argsort(kind="stable")
        positions = positions.take(order)
        paths = np.array(divmod(classes.take(order), self._branches))
        group_offsets = paths[0].searchsorted(np.arange(self._branches + 1)).tolist()
        spans = [
            (0, slice(None)),
            *((1, slice(*bounds)) for bounds in pairwise(group_offsets)),
        ]

        contexts = windows.around(positions)
        inputs = embeddings.take(contexts, axis=0).reshape(len(positions), -1)
        hidden = inputs @ w_hidden
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)
        logits = np.empty((self._branches, *paths.shape), hidden.dtype)
        for head, (level, span) in enumerate(spans):
            np.add(
                w_out[head] @ hidden[span].T, b_out[head], out=logits[:, level, span]
            )
        logits -= logits.max(axis=0)
        target_indices = paths.astype(np.intp) * paths.size + np.arange(
            paths.size
        ).reshape(paths.shape)
        return positions, _ForwardCache(
            contexts, inputs, hidden, spans, logits, target_indices
        )

    @cached_property
    def _branches(self) -> int:
        return math.isqrt(self.classes - 1) + 1

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (len(self.class_of_symbol), self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (1 + self._branches, self._branches, self.hidden),
            (1 + self._branches, self._branches, 1),
        ]

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        return np.arange(math.prod(self._shapes[0])).reshape(self._shapes[0])

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers = []
        for shape in self._shapes:
            layers.append(weights[: math.prod(shape)].reshape(shape))
            weights = weights[math.prod(shape) :]
        return layers
