"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's vector is the sum of three rows of one embedding table: two indexed by the word's hash, so that a single
collision does not make two words indistinguishable, and one by its stem's hash, so that inflections share parameters.
Filters of several widths are convolved over the vectors and max-pooled over the text, and a logistic layer turns
the pooled features into a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forkcast.llm.texts import (
    as_numpy,
    sizes_to_bounds,
    byte_view,
    changes,
    from_bytes,
    parent_indices_and_positions,
    slices,
    split_words,
)

STEM_LETTERS = 4
WORD_BATCH_SIZE = 8192
_HASHES_PER_WORD = 3
_GATE_WEIGHT = 2
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)
_OTHER_PUNCTUATION = "¡¿«»‹›“”„‘’…–—"


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


@dataclass(frozen=True)
class HashedTexts:
    """Tokenized texts: ``bounds`` splits ``words`` by text, and each word indexes its embedding rows in ``hashes``."""

    words: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: int) -> "HashedTexts":
        word_ids = [np.zeros(0, np.int32)]
        sizes = [np.zeros(0, int)]
        hashes = [np.zeros((0, _HASHES_PER_WORD), np.int32)]
        for batch in slices(texts, 2 << 20):
            data, bounds = byte_view(texts[batch])
            words, bounds = split_words(from_bytes(_PUNCTUATION_TO_SPACE[data], bounds))
            encoded = pc.ascii_lower(words).dictionary_encode()
            normalized = pc.utf8_lower(
                pc.utf8_trim(encoded.dictionary, _OTHER_PUNCTUATION)
            )
            stems = pc.utf8_slice_codeunits(
                normalized, 0, STEM_LETTERS
            ).dictionary_encode()
            word_hashes = _hash_words(normalized)
            stem_hashes = _hash_words(stems.dictionary)[as_numpy(stems.indices)]
            word_ids.append(as_numpy(encoded.indices) + sum(map(len, hashes)))
            sizes.append(np.diff(bounds))
            slots = np.stack(
                (word_hashes, word_hashes >> 32, stem_hashes >> 16), axis=1
            ) % (buckets // _HASHES_PER_WORD)
            # Embedding rows are interleaved by hash function.
            hashes.append(
                slots.astype(np.int32) * _HASHES_PER_WORD
                + np.arange(_HASHES_PER_WORD, dtype=np.int32)
            )
        return cls(
            np.concatenate(word_ids),
            sizes_to_bounds(np.concatenate(sizes)),
            np.concatenate(hashes),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def pick(self, indices: np.ndarray) -> "HashedTexts":
        sizes = np.diff(self.bounds)[indices]
        text_idx, position = parent_indices_and_positions(sizes)
        used_ids, word_ids = np.unique(
            self.words[self.bounds[indices][text_idx] + position], return_inverse=True
        )
        return HashedTexts(word_ids, sizes_to_bounds(sizes), self.hashes[used_ids])

    def windows(
        self, starts: np.ndarray, text_idx: np.ndarray, width: int
    ) -> np.ndarray:
        """Return ``width`` word ids from each start position, padded with -1 past the end of the text."""
        positions = starts[..., None] + np.arange(width)
        return np.where(
            positions < self.bounds[text_idx + 1][..., None],
            self.words.take(positions, mode="clip"),
            -1,
        )


@dataclass
class TextCnn:
    """A text CNN model. ``kernel`` has one row per filter, with narrower filters zero-padded to the widest window."""

    embeddings: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.kernel.shape[1] // self.embeddings.shape[1]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. A text without words activates no filter."""
        hashed = HashedTexts.of(texts, len(self.embeddings))
        return self.probability(self.pool(hashed, self.word_vectors(hashed)))

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (
            1
            + np.exp(
                -np.clip(
                    (pooled @ self.weights + self.bias).astype(np.float64), -30, 30
                )
            )
        )

    def word_vectors(self, texts: HashedTexts) -> np.ndarray:
        """Return one vector per row of ``texts.hashes``, followed by a zero vector for padding."""
        vectors = np.zeros(
            (len(texts.hashes) + 1, self.embeddings.shape[1]), np.float32
        )
        for rows in texts.hashes.T:
            vectors[:-1] += self.embeddings.take(rows, axis=0)
        return vectors

    def responses(
        self, texts: HashedTexts, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield, per batch of words, its start offset, each word's text index, and each filter's response per word."""
        for batch_start in range(0, len(texts.words), WORD_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + WORD_BATCH_SIZE, len(texts.words))
            )
            text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
            window_vectors = vectors.take(
                texts.windows(starts, text_idx, self.width), axis=0
            ).reshape(len(starts), -1)
            yield batch_start, text_idx, self.kernel @ window_vectors.T

    def pool(
        self, texts: HashedTexts, vectors: np.ndarray, argmax: np.ndarray | None = None
    ) -> np.ndarray:
        """Max-pool each filter's ReLU activation per text. If given, ``argmax`` receives the positions of the maxima."""
        maxima = np.full((len(texts), len(self.kernel)), -np.inf, np.float32)
        for batch_start, text_idx, responses in self.responses(texts, vectors):
            text_starts = np.flatnonzero(changes(text_idx))
            maxima[text_idx[text_starts]] = np.maximum(
                maxima[text_idx[text_starts]],
                np.maximum.reduceat(responses, text_starts, axis=1).T,
            )
            if argmax is not None:
                filter_idx, positions = np.nonzero(
                    responses == maxima.T.take(text_idx, axis=1)
                )
                argmax[text_idx[positions], filter_idx] = batch_start + positions
        return np.maximum(maxima + self.kernel_bias, 0)


@dataclass(frozen=True)
class CnnLearner:
    """Trains a ``TextCnn`` by minimising log loss with AdaGrad. Deterministic for the same texts in the same order."""

    buckets: int = _HASHES_PER_WORD << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.05
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> TextCnn:
        """Train a model. Unless both labels are present, it gives every text the same score, below 0.5."""
        rng = np.random.default_rng(self.seed)
        hashed = HashedTexts.of(texts, self.buckets)
        model = self._initial_model(hashed, labels, rng)
        if len(np.unique(labels)) < 2:
            model.weights[:] = 0
            return model
        accumulators = {
            name: np.full(len(values), 0.1, np.float32)
            for name, values in vars(model).items()
        }
        steps = max(self.min_steps, self.epochs * len(labels) // self.batch_texts)
        for batch in rng.integers(len(labels), size=(steps, self.batch_texts)):
            for name, (rows, gradient) in self.gradients(
                model, hashed.pick(batch), labels[batch]
            ).items():
                accumulators[name][rows] += (
                    (gradient**2).mean(axis=1) if gradient.ndim > 1 else gradient**2
                )
                getattr(model, name)[rows] -= (
                    self.learning_rate * gradient.T / np.sqrt(accumulators[name][rows])
                ).T
        return model

    def _one_word_filters(self) -> np.ndarray:
        return np.flatnonzero(np.repeat(self.widths, self.filters_per_width) == 1)

    def _learnt_dimensions(self) -> np.ndarray:
        """Return a mask of the trainable embedding dimensions: all but the last few, which are fixed gates."""
        num_gates = max(len(self._one_word_filters()) - 1, 0).bit_length()
        return np.arange(self.dimensions) < max(self.dimensions - num_gates, 1)

    def _reach(self) -> np.ndarray:
        """Return a mask of the trainable kernel entries: those within their filter's width, excluding gates."""
        width_mask = (
            np.arange(max(self.widths))
            < np.repeat(self.widths, self.filters_per_width)[:, None]
        )
        return np.kron(width_mask, self._learnt_dimensions())

    def _initial_model(
        self, texts: HashedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise the first embedding dimension to each hash's log-count ratio for label 1 (Li et al., 2017).

        Max pooling passes gradients only to the words at the argmax, which a rare word would seldom reach by chance,
        so every filter starts with a positive weight on that dimension. A word's gates encode the index of one unigram
        filter and suppress the others. Several predictive words then activate several filters and outweigh a single one.
        """
        doc_freq = np.zeros((2, self.buckets), np.float32)
        for text_idx, label in enumerate(labels):
            doc_freq[
                label,
                np.unique(
                    texts.hashes[
                        texts.words[texts.bounds[text_idx] : texts.bounds[text_idx + 1]]
                    ]
                ),
            ] += 1
        expected = doc_freq[0] * (doc_freq[1].sum() + 1) / (doc_freq[0].sum() + 1)
        smoothing = 1 + np.sqrt(labels.sum()) / 4
        embeddings = 0.01 * rng.standard_normal(
            (self.buckets, self.dimensions), np.float32
        )
        embeddings[:, 0] = np.log((doc_freq[1] + smoothing) / (expected + smoothing))

        kernel_mask = self._reach()
        kernel = 0.1 * rng.standard_normal(kernel_mask.shape, np.float32) * kernel_mask
        kernel[:, 0] += 0.5
        kernel_bias, weights = (
            np.full(len(kernel), initial_value, np.float32)
            for initial_value in (-0.5, 1 / len(kernel))
        )

        unigram_filters = self._one_word_filters()
        gate_dims = np.flatnonzero(~self._learnt_dimensions())
        signs = (
            2
            * (
                (np.arange(len(unigram_filters))[:, None] >> np.arange(len(gate_dims)))
                & 1
            )
            - 1
        )
        embeddings[:, gate_dims] = 0
        first_hash_rows = embeddings[::_HASHES_PER_WORD]
        first_hash_rows[:, gate_dims] = np.resize(
            signs, (len(first_hash_rows), len(gate_dims))
        )
        kernel[unigram_filters, 0], kernel[np.ix_(unigram_filters, gate_dims)] = (
            0.5,
            _GATE_WEIGHT * signs,
        )
        kernel_bias[unigram_filters], weights[unigram_filters] = (
            -0.75 - _GATE_WEIGHT * len(gate_dims),
            1,
        )
        return TextCnn(embeddings, kernel, kernel_bias, weights, np.float32([-3]))

    def gradients(
        self, model: TextCnn, texts: HashedTexts, labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return ``(rows, gradient)`` of the summed loss for each parameter, covering only the rows it depends on."""
        vectors = model.word_vectors(texts)
        argmax = np.zeros((len(texts), len(model.kernel)), np.int64)
        pooled = model.pool(texts, vectors, argmax)
        error = (model.probability(pooled) - labels).astype(np.float32)
        text_idx, filter_idx = np.nonzero(pooled)
        pooled_grad = error[text_idx] * model.weights[filter_idx]
        word_ids = texts.windows(argmax[text_idx, filter_idx], text_idx, model.width)

        kernel_grad = np.zeros_like(model.kernel)
        vector_grad = np.zeros_like(vectors)
        np.add.at(
            kernel_grad,
            filter_idx,
            pooled_grad[:, None] * vectors[word_ids].reshape(-1, model.kernel.shape[1]),
        )
        np.add.at(
            vector_grad,
            word_ids.ravel(),
            (pooled_grad[:, None] * model.kernel[filter_idx]).reshape(
                -1, self.dimensions
            ),
        )
        used_ids = np.unique(word_ids[word_ids >= 0])
        rows, hash_to_row = np.unique(
            texts.hashes[used_ids].ravel(), return_inverse=True
        )
        embedding_grad = np.zeros((len(rows), self.dimensions), np.float32)
        np.add.at(
            embedding_grad,
            hash_to_row,
            np.repeat(vector_grad[used_ids], _HASHES_PER_WORD, axis=0),
        )
        return {
            "embeddings": (rows, embedding_grad * self._learnt_dimensions()),
            "kernel": (..., kernel_grad * self._reach()),
            "kernel_bias": (
                ...,
                np.bincount(filter_idx, pooled_grad, len(model.kernel)),
            ),
            "weights": (..., error @ pooled),
            "bias": (..., error.sum(keepdims=True)),
        }
