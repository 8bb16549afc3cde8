"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
inflected forms share parameters. Filters of several widths are convolved over the full text, their
activations are max-pooled, and a logistic output layer produces the score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlens.llm import arrays

_STEM_LETTERS = 4
# Chunk size, in words, for convolving long texts. Chunking does not change the activations.
_STRETCH = 1 << 15
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else arrays.SPACE for b in range(256)], np.uint8
)
_SKETCH_SIZE = 8
# Number of hash ranges for counting features. Ranges are processed sequentially to save memory.
_RANGES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Each epoch is one full pass over the examples."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 6
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.1
    seed: int = 42


class TextCnn(NamedTuple):
    """A trained network. Of the 2^32 hash buckets, only those used in training are stored; the rest map to row 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        buckets, indices, offsets = _hash_words(texts)
        vectors = self.embeddings[self.rows(buckets)].sum(axis=1)
        pooled = np.array(
            [
                self._pool(vectors, indices[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        return self.output(pooled)[1]

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Look up the embedding row index of each bucket."""
        positions = np.searchsorted(self.buckets, buckets, side="right") - 1
        return np.where(self.buckets[positions] == buckets, positions, 0).astype(
            np.int32
        )

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each word. Narrow filters and the end of the text are zero-padded."""
        max_width, n_filters, n_dims = self.kernels.shape
        activations, *partials = (self.kernels.reshape(-1, n_dims) @ vectors.T).reshape(
            max_width, n_filters, -1
        )
        for shift, partial in enumerate(partials, 1):
            activations[:, :-shift] += partial[:, shift:]
        return activations

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and the sigmoid scores."""
        hidden = np.maximum(pooled + self.kernel_bias, 0).astype(np.float64)
        return hidden, np.exp(
            -np.logaddexp(0, -((hidden * self.weights).sum(axis=1) + self.bias))
        )

    def _pool(self, vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
        pooled = np.full(len(self.weights), -np.inf if len(words) else 0, np.float32)
        for start in range(0, len(words), _STRETCH):
            chunk = vectors.take(
                words[start : start + _STRETCH + len(self.kernels) - 1], axis=0
            )
            np.maximum(
                pooled, self.convolve(chunk)[:, :_STRETCH].max(axis=1), out=pooled
            )
        return pooled


def train_cnn(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Fit all weights by gradient descent on the log loss. If either class has no examples, every text scores 0."""
    rng = np.random.default_rng(config.seed)
    examples, labels = _deduplicate_examples(texts, labels)
    del texts
    arrays.release_memory()
    network, kernel_mask = _init_network(examples, labels, config, rng)
    if labels.all() or not labels.any():
        return network._replace(bias=np.array([-np.inf]))

    for example in examples:
        example[:] = network.rows(example)
    dense_params = (network.kernels, network.kernel_bias, network.weights, network.bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in dense_params]
    steps_per_epoch = math.ceil(len(examples) / config.batch_size)
    total_steps = config.epochs * steps_per_epoch
    epochs = (
        np.array_split(rng.permutation(len(examples)), steps_per_epoch)
        for _ in range(config.epochs)
    )
    for step, batch in enumerate(chain.from_iterable(epochs), 1):
        masked = [
            examples[i]
            * (rng.random(examples[i].shape, np.float32) >= config.word_dropout)
            for i in batch
        ]
        (kernel_grad, *other_grads), rows, row_grads = gradients(
            network, masked, labels[batch]
        )
        lr_scale = min(1, 2 * (1 - step / total_steps))
        # Use SGD for embeddings, since adaptive updates would overfit on rare words. Use Adam for the rest.
        np.subtract.at(
            network.embeddings,
            rows,
            (config.embedding_rate * lr_scale * row_grads).astype(np.float32),
        )
        network.embeddings[0] = 0
        for param, grad, (mean, mean_sq) in zip(
            dense_params, (kernel_grad * kernel_mask, *other_grads), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-4)
            )
            param -= config.learning_rate * lr_scale * direction
    return network


def gradients(
    network: TextCnn, examples: list[np.ndarray], labels: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss, returning (dense gradients, embedding rows, embedding gradients).

    Because of max pooling, only the words in each filter's highest-activation window contribute.
    """
    max_width = len(network.kernels)
    argmax_windows = []
    for rows in examples:
        vectors = network.embeddings.take(rows[:, 0], axis=0) + network.embeddings.take(
            rows[:, 1], axis=0
        )
        padded = np.concatenate([rows, np.zeros((max_width, 2), rows.dtype)])
        argmax_windows.append(
            padded[
                np.arange(max_width)[:, None] + network.convolve(vectors).argmax(axis=1)
            ]
        )
    rows = np.array(argmax_windows)
    vectors = network.embeddings[rows].sum(axis=3)
    hidden, scores = network.output((vectors * network.kernels).sum(axis=(1, 3)))
    errors = (scores - labels) / len(labels)
    pooled_grad = errors[:, None] * network.weights * (hidden > 0)
    conv_grad = pooled_grad[:, None, :, None]
    grads = (
        (conv_grad * vectors).sum(axis=0),
        pooled_grad.sum(axis=0),
        errors @ hidden,
        errors.sum(keepdims=True),
    )
    return grads, rows, (conv_grad * network.kernels)[:, :, :, None]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (word, stem) buckets of each distinct word, each token's index into them, and per-text offsets."""
    data, offsets = arrays.to_utf8_bytes(pc.utf8_lower(texts))
    words, indices, offsets = arrays.split_words(
        arrays.from_utf8_bytes(_PUNCTUATION_TO_SPACE.take(data), offsets)
    )
    words = pc.utf8_trim(words, "«»¡¿‘’“”„…–—")
    stem_hashes = arrays.mix64(
        arrays.hash_strings(pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS))
    )
    return (
        np.stack([arrays.hash_strings(words), stem_hashes], axis=1).astype(np.uint32),
        indices,
        offsets,
    )


def _deduplicate_examples(
    texts: pa.ChunkedArray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashed examples and labels, dropping texts with no words and later near-duplicates within each label.

    Duplicates would make every rare word in a text appear predictive of its label.
    """
    hashed_texts = (
        buckets[indices[start:end]]
        for chunk in texts.chunks
        for buckets, indices, offsets in map(
            _hash_words, arrays.iter_slices(chunk, 1 << 20)
        )
        for start, end in zip(offsets, offsets[1:])
    )
    seen, examples, example_labels = set(), [], []
    for example, label in zip(hashed_texts, labels.tolist()):
        words = example[:, 0]
        trigrams = arrays.mix64(
            arrays.mix64(arrays.mix64(words) + np.roll(words, 1)) + np.roll(words, 2)
        )
        sketch = {
            (label, trigram) for trigram in np.sort(trigrams)[:_SKETCH_SIZE].tolist()
        }
        if len(sketch - seen) > len(sketch) // 4:
            examples.append(example)
            example_labels.append(label)
        seen |= sketch
    return examples, np.array(example_labels, bool)


def _unique_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _encode_bigrams(example: np.ndarray) -> np.ndarray:
    """Pack the buckets of each pair of adjacent words into one 64-bit integer."""
    return np.stack([example[:-1, 0], example[1:, 0]], axis=1).view(np.uint64).ravel()


def _score_features(
    examples: list[np.ndarray],
    labels: np.ndarray,
    featurize: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each hash range, yield the features seen in multiple examples and their gain in positive rate (0 to 1).

    The rate is estimated by its Wilson lower confidence bound (z = 3) to discount chance correlations.
    """
    empty = featurize(np.zeros((0, 2), np.uint32))
    base_rate = labels.sum() / (len(labels) + 1)
    range_size = np.iinfo(empty.dtype).max // _RANGES + 1
    for range_idx in range(_RANGES):
        per_doc = [
            _unique_sorted(np.sort(ids[ids // range_size == range_idx]))
            for ids in map(featurize, examples)
        ]
        all_ids, pos_ids = (
            np.sort(np.concatenate([empty, *docs]))
            for docs in (per_doc, compress(per_doc, labels))
        )
        features = _unique_sorted(all_ids[1:][all_ids[1:] == all_ids[:-1]])
        n, n_pos = (
            ids.searchsorted(features, "right") - ids.searchsorted(features)
            for ids in (all_ids, pos_ids)
        )
        lower_bound = (n_pos + 4.5 - 3 * np.sqrt(n_pos * (n - n_pos) / n + 2.25)) / (
            n + 9
        )
        yield features, np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _init_network(
    examples: list[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return the initial network and a mask of the kernel weights that lie within each filter's width.

    Max pooling passes gradients to only a few words of a long text, so a randomly initialised network
    rarely finds the predictive ones. Three embedding dimensions are therefore seeded with feature scores:
    the word's unigram score, and the gain over unigrams of the best bigrams that it starts and ends.
    """
    oov_entry = np.zeros(1, np.uint32), np.zeros(1)
    buckets, unigram_scores = map(
        np.concatenate, zip(oov_entry, *_score_features(examples, labels, np.ravel))
    )
    widths = np.repeat(config.widths, config.filters_per_width)
    network = TextCnn(
        buckets,
        embeddings=0.01
        * rng.standard_normal((len(buckets), config.dimensions), np.float32),
        kernels=0.1
        * rng.standard_normal(
            (max(widths), len(widths), config.dimensions), np.float32
        ),
        kernel_bias=np.where(widths > 1, -1.0, 0.0),
        weights=np.full(len(widths), 12 / len(widths)),
        bias=np.array([-3.0]),
    )
    network.embeddings[:, 0] = 2 * unigram_scores
    for bigrams, bigram_scores in _score_features(examples, labels, _encode_bigrams):
        rows = network.rows(bigrams.view(np.uint32).reshape(-1, 2))
        np.maximum.at(
            network.embeddings,
            (rows, [1, 2]),
            (bigram_scores - unigram_scores[rows].max(axis=1))[:, None],
        )
    for position, kernel in enumerate(network.kernels[:2]):
        kernel[widths > 1, 1 + position] += 1
    network.kernels[:, :, 0] += 1 / widths
    kernel_mask = (np.arange(max(widths))[:, None] < widths)[:, :, None]
    network.kernels[:] *= kernel_mask
    network.embeddings[0] = 0
    return network, kernel_mask
