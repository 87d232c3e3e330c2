"""A bidirectional GRU with attention pooling that scores windows of words for toxicity.

Each word embedding is concatenated with the sum of the word's character 4-gram embeddings, so the model handles unseen
spellings of known words. Texts are split into overlapping windows and take the maximum window score, so a short toxic
passage is not diluted in a long document.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.gru import (
    Adam,
    GruForwardPass,
    Weights,
    init_layer,
    random_weights,
    row_gradients,
    sigmoid,
)
from blotter.llm.ragged import (
    MULTIPLIER,
    code_points,
    item_sums,
    sizes_to_offsets,
    span_indices,
)
from blotter.llm.words import split_words

WINDOW = 24
STRIDE = 18
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 16

_NGRAM_SIZE = 4
_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…–—"
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_CLASS = 16
_SAMPLED_WINDOWS = 7
_WORD_DROPOUT = 0.5
_MIN_DOC_FREQUENCY = 3
_PRIOR_SCALE = 3.0

# With the usual tiny epsilon, Adam would update words that merely occur near a toxic word as fast as the word itself.
_EPSILON = 1e-3


@dataclass(frozen=True)
class Reading:
    """A tokenised batch of texts. `tokens` indexes into `words`, and `grams` holds their character 4-gram hashes.

    The last word is the empty string, used to pad short windows.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    words: pa.Array
    grams: pa.Array
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenise the texts into lowercase words, stripping leading and trailing punctuation."""
        raw_words, offsets = split_words(texts)
        encoded = pc.utf8_trim(
            pc.utf8_lower(raw_words), _STRIP_CHARS
        ).dictionary_encode()
        words = pa.concat_arrays(
            [encoded.dictionary, pa.array([""], encoded.dictionary.type)]
        )
        char_codes, char_offsets = code_points(words, "<", ">")
        hashes = np.zeros(len(char_codes), np.uint64)
        for shift in range(_NGRAM_SIZE):
            hashes = hashes * MULTIPLIER + np.roll(char_codes, -shift)
        n_grams = np.maximum(np.diff(char_offsets) - _NGRAM_SIZE + 1, 0)
        grams = pa.array(hashes[span_indices(char_offsets[:-1], n_grams)])
        tokens = np.append(encoded.indices.to_numpy(), np.int32(len(words) - 1))
        return cls(tokens, offsets, words, grams, sizes_to_offsets(n_grams))

    def n_windows(self) -> np.ndarray:
        """Return the number of windows per text. An empty text has one window."""
        return np.maximum(-((WINDOW - np.diff(self.offsets)) // STRIDE), 0) + 1

    def windows(
        self, text_ids: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and attention mask for the given windows, both indexed by (position, window)."""
        positions = (
            self.offsets[text_ids] + STRIDE * window_ids + np.arange(WINDOW)[:, None]
        )
        mask = positions < self.offsets[text_ids + 1]
        tokens = self.tokens[np.where(mask, positions, -1)]
        mask[0] = True
        return tokens, mask


class WindowForwardPass:
    """A forward pass through both GRU directions and attention pooling that computes `logits` for each window."""

    def __init__(self, weights: Weights, vectors: np.ndarray, mask: np.ndarray) -> None:
        self._heads = weights["heads"]
        self._layers = GruForwardPass(weights, "forward", vectors), GruForwardPass(
            weights, "backward", vectors[::-1]
        )
        self._states = self._layers[0].states, self._layers[1].states[::-1]
        projected = self._states[0] @ self._heads[0] + self._states[1] @ self._heads[1]
        attention_scores = np.where(mask, projected[..., 0], -np.inf)
        self._evidence = projected[..., 1]
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Backpropagate `d_logits` and return the gradients for the word vectors and weights."""
        d_evidence = self._attention * d_logits
        d_projected = np.stack(
            (d_evidence * (self._evidence - self._pooled), d_evidence), axis=-1
        )
        d_forward, forward_gradients = self._layers[0].backward(
            d_projected @ self._heads[0].T
        )
        d_backward, backward_gradients = self._layers[1].backward(
            (d_projected @ self._heads[1].T)[::-1]
        )
        d_heads = np.stack(
            [
                (states.swapaxes(1, 2) @ d_projected).sum(axis=0)
                for states in self._states
            ]
        )
        gradients = {"heads": d_heads, "bias": d_logits.sum(keepdims=True)}
        return (
            d_forward + d_backward[::-1],
            gradients | forward_gradients | backward_gradients,
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """Word and 4-gram vocabularies with model weights. Out-of-vocabulary items share a final, all-zero embedding."""

    words: pa.Array
    grams: pa.Array
    weights: Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's maximum window probability, that window's word offset, and the window count."""
        batch = Reading.of(texts)
        vectors = _word_vectors(
            self.weights, *self.feature_ids(batch), batch.gram_offsets
        )
        n_windows = batch.n_windows()
        text_ids = np.arange(len(texts)).repeat(n_windows)
        window_ids = span_indices(0, n_windows)
        logits = np.empty(len(text_ids))
        for start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            chunk = slice(start, start + _WINDOW_BATCH_SIZE)
            tokens, mask = batch.windows(text_ids[chunk], window_ids[chunk])
            logits[chunk] = WindowForwardPass(
                self.weights, vectors.take(tokens, axis=0), mask
            ).logits
        top_indices = np.lexsort((-logits, text_ids))[sizes_to_offsets(n_windows)[:-1]]
        return sigmoid(logits[top_indices]), STRIDE * window_ids[top_indices], n_windows

    def feature_ids(self, batch: Reading) -> list[np.ndarray]:
        """Return the embedding table indices for the batch's words and 4-grams."""
        features = (batch.words, self.words), (batch.grams, self.grams)
        return [
            pc.index_in(values, vocab).fill_null(len(vocab)).to_numpy()
            for values, vocab in features
        ]


def _word_vectors(
    weights: Weights,
    word_ids: np.ndarray,
    gram_ids: np.ndarray,
    gram_offsets: np.ndarray,
) -> np.ndarray:
    gram_sums = [
        item_sums(values.take(gram_ids), gram_offsets, values.dtype)
        for values in weights["grams"].T
    ]
    return np.column_stack((weights["words"].take(word_ids, axis=0), *gram_sums))


def _init_network(
    corpus: Reading, labels: np.ndarray, rng: np.random.Generator
) -> AttentionNetwork:
    """Initialise a network, excluding words and 4-grams below the minimum document frequency to avoid overfitting.

    The first dimension of each embedding is set from the feature's toxicity prior and initially connected to the
    output. Without this warm start, a few dozen labelled texts are not enough to learn which windows matter.
    """
    text_ids = np.arange(len(labels)).repeat(np.diff(corpus.offsets))
    pairs = np.sort(text_ids << 32 | corpus.tokens[:-1])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    word_freqs = [
        np.bincount(pairs & 0xFFFFFFFF, labels[pairs >> 32] == label, len(corpus.words))
        for label in (0, 1)
    ]
    encoded = corpus.grams.dictionary_encode()
    n_grams = np.diff(corpus.gram_offsets)
    gram_freqs = [
        np.bincount(encoded.indices.to_numpy(), counts.repeat(n_grams))
        for counts in word_freqs
    ]

    weights = {
        "heads": random_weights(rng, 0.5, 2, HIDDEN_SIZE, 1).repeat(2, axis=2),
        "bias": np.full(1, -2, np.float32),
    }
    for direction, name in enumerate(("forward", "backward")):
        weights |= init_layer(rng, name, 2 * EMBEDDING_SIZE, HIDDEN_SIZE, memory=1.0)
        weights[f"{name}.input"][2, ::EMBEDDING_SIZE] = weights["heads"][
            direction, :, 1
        ]
    vocabs = {}
    for name, features, counts in (
        ("words", corpus.words, word_freqs),
        ("grams", encoded.dictionary, gram_freqs),
    ):
        is_frequent = sum(counts) >= _MIN_DOC_FREQUENCY
        vocabs[name] = features.filter(is_frequent)
        weights[name] = np.zeros((len(vocabs[name]) + 1, EMBEDDING_SIZE), np.float32)
        weights[name][:-1, 0] = _PRIOR_SCALE * _toxicity_prior(*counts)[is_frequent]
    return AttentionNetwork(**vocabs, weights=weights)


def _toxicity_prior(
    n_clean: np.ndarray, n_toxic: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return how far the Wilson lower bound of each feature's toxic rate exceeds the base rate, scaled to [0, 1]."""
    n = n_clean + n_toxic + 1e-9
    base_rate = (n_toxic.sum() + 1) / (n_clean.sum() + n_toxic.sum() + 2)
    lower_bound = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / n + z**2 / 4)
    ) / (n + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, learning_rate: float, seed: int
) -> AttentionNetwork:
    """Train on texts labelled 0 or 1, sampling a class-balanced minibatch at each step.

    Labels apply to whole texts, so the loss uses each text's highest-scoring window, selected from its previous top
    window and a new random sample of windows.
    """
    rng = np.random.default_rng(seed)
    corpus = Reading.of(texts)
    network = _init_network(corpus, labels, rng)
    weights, (word_ids, gram_ids) = network.weights, network.feature_ids(corpus)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    n_windows = corpus.n_windows()
    top_windows = np.zeros(len(texts), np.int64)
    optimiser = Adam(weights, _EPSILON)

    def forward(
        text_ids: np.ndarray, window_ids: np.ndarray, dropout: float
    ) -> tuple[WindowForwardPass, list[np.ndarray]]:
        tokens, mask = corpus.windows(text_ids, window_ids)
        words, inverse = np.unique(tokens, return_inverse=True)
        ids = np.where(
            rng.random(len(words)) < dropout, len(network.words), word_ids[words]
        )
        sizes = corpus.gram_offsets[words + 1] - corpus.gram_offsets[words]
        grams = gram_ids[span_indices(corpus.gram_offsets[words], sizes)]
        vectors = _word_vectors(weights, ids, grams, sizes_to_offsets(sizes))
        return WindowForwardPass(
            weights, vectors[inverse.reshape(tokens.shape)], mask
        ), [inverse, ids, grams, sizes]

    for step in range(steps if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        candidates = np.vstack(
            (
                top_windows[batch],
                rng.integers(n_windows[batch], size=(_SAMPLED_WINDOWS, len(batch))),
            )
        )
        outputs, _ = forward(
            np.tile(batch, len(candidates)), candidates.ravel(), dropout=0.0
        )
        top_windows[batch] = candidates[
            outputs.logits.reshape(candidates.shape).argmax(axis=0),
            np.arange(len(batch)),
        ]

        window_pass, (inverse, ids, grams, sizes) = forward(
            batch, top_windows[batch], _WORD_DROPOUT
        )
        errors = sigmoid(window_pass.logits) - labels[batch].astype(np.float32)
        d_vectors, gradients = window_pass.backward(errors / len(batch))
        d_words, d_gram_sums = np.hsplit(row_gradients(inverse, d_vectors)[1], 2)
        rows = {}
        for name, row_ids, d_rows in (
            ("words", ids, d_words),
            ("grams", grams, d_gram_sums.repeat(sizes, axis=0)),
        ):
            rows[name], gradients[name] = row_gradients(row_ids, d_rows)
        optimiser.step(gradients, rows, learning_rate * (1 - step / steps))
        weights["words"][-1] = weights["grams"][-1] = 0
    return network
