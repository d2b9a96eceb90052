"""A small byte-level convolutional neural network, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved with each chunk's byte
embeddings and max-pooled. A hidden layer maps the pooled activations and a repetition score to a
logit. The text's probability is the sigmoid of the mean logit over all chunks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from funnelmill.llm.arrays import flatten, run_indices, positions_in_runs

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 8, 24, 16

# Chunks overlap by WIDTH - 1 bytes, so every convolution window falls entirely within a chunk.
STRIDE = 96
CHUNK = STRIDE + WIDTH - 1

_PADDING_ID = 256
_QUARTERS, _STEADINESS_SCALE = 4, 40
_CHUNKS_PER_BATCH = 128
_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 4
_CUT_SHARE = 0.15
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.1


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every prediction starts at 0.5."""
    shapes = (WIDTH * EMBEDDING, FILTERS), (FILTERS + 1, HIDDEN)
    layers = [rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes]
    embedding = rng.normal(0, 0.3, (_PADDING_ID + 1, EMBEDDING))
    weights = embedding, *layers, np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)
    return Weights(*(param.astype(np.float32) for param in weights))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract `CHUNK` byte ids from each start offset, padding past the end of the text."""
    indices = starts[:, None] + np.arange(CHUNK)
    byte_ids = data.take(indices, mode="clip") if len(data) else indices
    return np.where(indices < ends[:, None], byte_ids, np.int64(_PADDING_ID))


def _pool(maxima: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Max-pool each filter over a chunk's quarters and append a repetition score.

    The score measures how often consecutive quarters have equal maxima. That only happens in
    repetitive text, which a filter a few bytes wide cannot detect on its own.
    """
    is_text = chunks[:, 2 * STRIDE // _QUARTERS :: STRIDE // _QUARTERS] != _PADDING_ID
    match_rates = (np.abs(np.diff(maxima, axis=1)) < 1e-4).mean(axis=2) * is_text
    repetition = (
        _STEADINESS_SCALE * match_rates.sum(axis=1) / np.maximum(is_text.sum(axis=1), 1)
    )
    return np.column_stack([maxima.max(axis=1), repetition.astype(maxima.dtype)])


def _convolve_and_pool(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the pooled filter activations for each chunk."""
    embedded = weights.embedding.take(chunks, axis=0)
    maxima = np.full((len(chunks) * STRIDE // WIDTH, FILTERS), -np.inf, embedded.dtype)
    # Windows that start WIDTH bytes apart are contiguous, so a reshape turns them into a matrix.
    for offset in range(WIDTH):
        windows = embedded[:, offset : offset + STRIDE].reshape(-1, WIDTH * EMBEDDING)
        np.maximum(maxima, windows @ weights.filters, out=maxima)
    return _pool(
        maxima.reshape(len(chunks), _QUARTERS, -1, FILTERS).max(axis=2), chunks
    )


def _hidden_activations(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ weights.hidden + weights.hidden_bias)


def predict_proba(weights: Weights, texts: pa.BinaryArray) -> np.ndarray:
    """Return the probability of label 1 for each full text. The last chunk is right-aligned."""
    data, offsets = flatten(texts)
    last_starts = np.maximum(np.diff(offsets) - CHUNK, 0)
    counts = -(-last_starts // STRIDE) + 1
    text_ids = run_indices(counts)
    starts = offsets[text_ids] + np.minimum(
        positions_in_runs(counts) * STRIDE, last_starts[text_ids]
    )
    pooled = np.empty((len(text_ids), len(weights.hidden)))
    for batch_start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        pooled[batch] = _convolve_and_pool(
            weights, _extract_chunks(data, starts[batch], offsets[text_ids[batch] + 1])
        )
    logits = _hidden_activations(weights, pooled) @ weights.output
    return _sigmoid(np.bincount(text_ids, logits, len(texts)) / counts + weights.bias)


def loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute mean log loss and gradients, given a fixed number of consecutive chunks per label."""
    embedded = weights.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
    activations = weights.filters.T @ windows.reshape(-1, WIDTH * EMBEDDING).T
    max_indices = activations.reshape(FILTERS, len(chunks), STRIDE).argmax(axis=2).T
    rows = np.arange(len(chunks))[:, None]
    max_windows = windows[rows, max_indices]
    quarters = activations.reshape(FILTERS, len(chunks), _QUARTERS, -1)
    pooled = _pool(quarters.max(axis=3).transpose(1, 2, 0), chunks)
    hidden = _hidden_activations(weights, pooled)
    logits = (hidden @ weights.output).reshape(len(labels), -1).mean(
        axis=1
    ) + weights.bias

    grad_logits = np.repeat(
        _sigmoid(logits) - labels, len(chunks) // len(labels)
    ) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights.output) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights.hidden[:FILTERS].T
    grad_embedded = (grad_pooled[:, :, None] * weights.filters.T).reshape(-1, EMBEDDING)
    byte_ids = sliding_window_view(chunks, WIDTH, axis=1)[rows, max_indices].ravel()
    gradients = Weights(
        embedding=np.stack(
            [np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in grad_embedded.T],
            axis=1,
        ),
        filters=np.einsum("cfw,cf->wf", max_windows, grad_pooled),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ hidden,
        bias=grad_logits.sum(keepdims=True),
    )
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients


def train(texts: pa.BinaryArray, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train with Adam on class-balanced batches of chunks sampled at random offsets.

    The smoothed prior log odds are added to the bias afterwards. If either class has no examples,
    training is skipped and the model predicts that prior for every text.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    data, offsets = flatten(texts)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        sampled = np.concatenate(
            [rng.choice(rows, _TEXTS_PER_CLASS) for rows in class_indices]
        )
        text_ids = np.repeat(sampled, _CHUNKS_PER_TEXT)
        text_starts = offsets[text_ids]
        ends = offsets[text_ids + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - CHUNK, text_starts), endpoint=True
        )
        # Short texts are rare, so truncate some chunks to train the network on padded input.
        is_truncated = np.repeat(
            rng.random(len(sampled)) < _CUT_SHARE, _CHUNKS_PER_TEXT
        )
        lengths = np.where(
            is_truncated, rng.integers(3 * WIDTH, CHUNK, len(text_ids)), CHUNK
        )
        ends = np.minimum(ends, starts + lengths)
        targets = labels[sampled].astype(np.float32)
        _, gradients = loss_and_gradients(
            weights, _extract_chunks(data, starts, ends), targets
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(weights, gradients, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    prior_odds = (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    return weights._replace(bias=weights.bias + math.log(prior_odds))
