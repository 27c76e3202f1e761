"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, and k-max pooling.

Each word is hashed to several buckets, two for the whole word and the rest for its prefixes, so that a single hash
collision can't make two words identical and unseen forms of a known stem still contribute. A word's vector is the sum
of its buckets' learned embeddings, concatenated with one fixed evidence channel per bucket that measures how strongly
the bucket indicates the positive class. Pooling keeps each filter's top k activations, so that several weak signals
can add up to a positive prediction. Gradients flow only to those windows; the evidence channels let pooling select the
informative words of a long text from the start of training.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.llm.batches import (
    lengths_to_offsets,
    enumerate_runs,
    hash_strings,
    split_words,
)

BUCKET_BITS = 20
STEM_LETTERS = (3, 5, 7)
BUCKETS_PER_WORD = 2 + len(STEM_LETTERS)
LEARNED_CHANNELS = 5
CHANNELS = BUCKETS_PER_WORD + LEARNED_CHANNELS
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
REACH = max(WIDTHS)
MAXIMA = 3
PADDING = 0
WINDOWS_PER_STEP = 1 << 15

EPOCHS = 4
MIN_STEPS = 400
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.3
WEIGHT_DECAY = 1e-4
PURITY = 0.8
MAX_EVIDENCE = 12.0


class HashedTexts(NamedTuple):
    """A batch of texts whose words are row indices into a bucket ``table``. Each text ends in `REACH` padding words."""

    table: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def buckets(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the hash buckets for a range of words."""
        return self.table.take(self.words[start:stop], axis=0)

    def take(self, indices: np.ndarray) -> "HashedTexts":
        """Select the texts at the given indices, in that order."""
        lengths = np.diff(self.bounds)[indices]
        text_idx, position = enumerate_runs(lengths)
        return HashedTexts(
            self.table,
            self.words[self.bounds[indices][text_idx] + position],
            lengths_to_offsets(lengths),
        )


def hash_texts(texts: pa.Array) -> HashedTexts:
    """Hash the words of each text, ignoring case and surrounding punctuation."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, n), str(n), " "
        )
        for n in STEM_LETTERS
    )
    word_hashes, *stem_hashes = (
        hash_strings(strings) for strings in (normalized, *stems)
    )
    vocab_buckets = (
        np.column_stack([word_hashes, word_hashes >> np.uint64(32), *stem_hashes])
        % np.uint64((1 << BUCKET_BITS) - 1)
        + 1
    )
    padded_table = np.vstack(
        [vocab_buckets.astype(np.int32), np.full(BUCKETS_PER_WORD, PADDING, np.int32)]
    )
    word_ids = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:].repeat(REACH), len(vocab_buckets)
    )
    return HashedTexts(padded_table, word_ids, lengths_to_offsets(words.counts + REACH))


def concatenate(batches: Sequence[HashedTexts]) -> HashedTexts:
    """Concatenate batches of hashed texts, preserving order."""
    batches = batches or [hash_texts(pa.array([], pa.string()))]
    row_offsets = lengths_to_offsets([len(batch.table) for batch in batches]).tolist()
    return HashedTexts(
        np.vstack([batch.table for batch in batches]),
        np.concatenate(
            [
                batch.words + row_offset
                for batch, row_offset in zip(batches, row_offsets)
            ]
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(batch.bounds) for batch in batches])
        ),
    )


class TextCnn(NamedTuple):
    """A trained model. ``filters`` is indexed by word offset, filter and channel, and is zero beyond each width."""

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: HashedTexts) -> np.ndarray:
        """Return each text's positive-class probability. All windows are evaluated, in chunks to bound memory."""
        pooled = np.full(
            (len(texts.bounds) - 1, len(self.weights), MAXIMA), -np.inf, np.float32
        )
        vectors = self._vectors(texts.table, self.evidence[texts.table])
        for start in range(0, len(texts.words) - REACH + 1, WINDOWS_PER_STEP):
            word_ids = texts.words[start : start + WINDOWS_PER_STEP + REACH - 1]
            activations = self._convolve(
                vectors.take(word_ids, axis=0), texts.bounds - start
            )
            first, last = np.searchsorted(
                texts.bounds, [start + 1, start + activations.shape[1]]
            )
            _, top_values = _pop_top_activations(
                activations, np.maximum(texts.bounds[first - 1 : last + 1] - start, 0)
            )
            pooled[first - 1 : last] = np.sort(
                np.dstack([pooled[first - 1 : last], top_values])
            )[..., -MAXIMA:]
        return self._output(pooled)[1]

    def gradients(
        self, texts: HashedTexts, evidence: np.ndarray, labels: np.ndarray
    ) -> tuple[list, tuple]:
        """Return mean log loss gradients for the four dense parameters and, as (buckets, rows), for the embeddings."""
        buckets = texts.buckets()
        vectors = self._vectors(buckets, evidence)
        activations = self._convolve(vectors, texts.bounds)
        top_indices, pooled = _pop_top_activations(activations, texts.bounds)
        features, probabilities = self._output(pooled)
        logit_grads = (probabilities - labels) / len(labels)
        pooled_grads = np.outer(logit_grads, self.weights / MAXIMA)[..., None] * (
            pooled + self.filter_bias[:, None] > 0
        )
        word_positions = np.add.outer(np.arange(REACH), top_indices)
        filter_grads = (
            np.einsum("tfm,otfmc->ofc", pooled_grads, vectors[word_positions])
            * _filter_mask()
        )
        embedding_grads = np.einsum(
            "tfm,ofc->otfmc", pooled_grads, self.filters[..., BUCKETS_PER_WORD:]
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=(0, 2)),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, (buckets[word_positions], embedding_grads[..., None, :])

    def _vectors(self, buckets: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                evidence,
                sum(self.embeddings.take(column, axis=0) for column in buckets.T),
            ]
        )

    def _convolve(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each filter's activation for each window. Windows that cross a text boundary are masked with -inf."""
        num_windows = len(vectors) - REACH + 1
        activations = (
            np.hstack(self.filters)
            @ np.hstack([vectors[i : i + num_windows] for i in range(REACH)]).T
        )
        boundary_windows = (offsets[1:, None] - np.arange(1, REACH)).ravel()
        activations[
            :,
            boundary_windows[
                (boundary_windows >= 0) & (boundary_windows < num_windows)
            ],
        ] = -np.inf
        return activations

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias[:, None], 0).mean(
            axis=2, dtype=float
        )
        return features, 0.5 + 0.5 * np.tanh((features @ self.weights + self.bias) / 2)


def train(texts: HashedTexts, labels: np.ndarray, seed: int = 42) -> TextCnn:
    """Train a model on 0/1 labels, using Adam for the dense parameters and SGD for the embeddings.

    If there are no texts, return the untrained model, which predicts negative for every input.
    """
    rng = np.random.default_rng(seed)
    train_indices = _deduplicate_by_minhash(texts, labels)
    evidence, leave_one_out_evidence = _log_likelihood_ratios(
        texts, labels, train_indices
    )
    model = _init_model(evidence, rng)
    dense_params = [model.filters, model.filter_bias, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in dense_params] for _ in range(2)
    )
    num_steps = (
        max(MIN_STEPS, EPOCHS * len(train_indices) // TEXTS_PER_STEP)
        if len(train_indices)
        else 0
    )
    for step, batch_indices in zip(
        range(1, num_steps + 1), _shuffled_batches(train_indices, rng)
    ):
        batch = texts.take(batch_indices)
        lr_decay = 1 - step / (num_steps + 1)
        word_labels = labels[batch_indices].repeat(np.diff(batch.bounds))[:, None]
        batch_evidence = leave_one_out_evidence[word_labels, batch.buckets()]
        dense_grads, (buckets, embedding_grads) = model.gradients(
            batch, batch_evidence, labels[batch_indices]
        )
        np.subtract.at(
            model.embeddings,
            buckets,
            (EMBEDDING_RATE * lr_decay * embedding_grads).astype(np.float32),
        )
        for param, grad, m, v in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                LEARNING_RATE
                * lr_decay
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _pop_top_activations(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top activations' window indices and values by text, filter and rank, and mask them in place."""
    filter_indices = np.arange(len(activations))
    segments = np.split(activations, offsets[1:-1], axis=1)
    top_indices = np.empty((len(segments), len(filter_indices), MAXIMA), np.int64)
    top_values = np.empty(top_indices.shape, activations.dtype)
    for rank in range(MAXIMA):
        max_indices = (
            np.array([segment.argmax(axis=1) for segment in segments])
            + offsets[:-1, None]
        )
        top_indices[..., rank], top_values[..., rank] = (
            max_indices,
            activations[filter_indices, max_indices],
        )
        activations[filter_indices, max_indices] = -np.inf
    return top_indices, top_values


def _filter_mask() -> np.ndarray:
    return (np.arange(REACH)[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH))[..., None]


def _init_model(evidence: np.ndarray, rng: np.random.Generator) -> TextCnn:
    num_filters = len(WIDTHS) * FILTERS_PER_WIDTH
    filters = rng.normal(0, 0.3, (REACH, num_filters, CHANNELS)) * _filter_mask()
    filters[..., :BUCKETS_PER_WORD] = np.abs(filters[..., :BUCKETS_PER_WORD])
    embeddings = np.zeros((1 << BUCKET_BITS, LEARNED_CHANNELS), np.float32)
    dense_params = (
        filters,
        np.full(num_filters, 0.01),
        np.full(num_filters, 0.1),
        np.full(1, -2),
    )
    return TextCnn(
        evidence, embeddings, *(param.astype(np.float32) for param in dense_params)
    )


def _shuffled_batches(
    indices: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(indices), max(1, len(indices) // TEXTS_PER_STEP)
        )


def _deduplicate_by_minhash(texts: HashedTexts, labels: np.ndarray) -> np.ndarray:
    """Return one text index per MinHash and label, since duplicates would make all of a text's words look predictive."""
    first_index_by_key = {}
    for text_idx, span in enumerate(pairwise(texts.bounds)):
        word_buckets = texts.buckets(*span)[:, 0]
        first, second, third = (
            word_buckets[i : i + len(word_buckets) - 2].astype(np.uint64)
            for i in range(3)
        )
        trigrams = (
            first << np.uint64(2 * BUCKET_BITS)
            | second << np.uint64(BUCKET_BITS)
            | third
        )[:-1]
        minhash = (trigrams * np.uint64(0x9E3779B97F4A7C15)).min(
            initial=np.iinfo(np.uint64).max
        )
        first_index_by_key.setdefault((minhash, labels[text_idx]), text_idx)
    return np.array(list(first_index_by_key.values()), np.int64)


def _log_likelihood_ratios(
    texts: HashedTexts, labels: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each bucket's log-likelihood ratio of indicating the positive class versus being independent of the label.

    The second result holds the leave-one-out ratios, with one negative or one positive text removed. Training uses the
    variant that excludes the current text, which avoids target leakage and matches what the model sees on new texts.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text_idx in indices:
        counts[
            labels[text_idx], texts.buckets(*texts.bounds[text_idx : text_idx + 2])
        ] += 1
    counts[:, PADDING] = 0
    class_priors = (counts.sum(axis=1, dtype=float) + 1) / (counts.sum(dtype=float) + 2)
    class_log_ratios = np.log([1 - PURITY, PURITY] / class_priors).astype(np.float32)
    ratios = class_log_ratios @ counts
    return _squash_ratios(ratios), _squash_ratios(
        ratios - class_log_ratios[:, None] * (counts > 0)
    )


def _squash_ratios(ratios: np.ndarray) -> np.ndarray:
    return 3 * np.tanh(np.maximum(ratios, 0) / MAX_EVIDENCE)
