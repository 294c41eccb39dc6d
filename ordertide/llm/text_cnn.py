"""A small convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence classification").

A word's vector is the sum of the hashed embeddings of the word and its approximate stems, so inflected forms unseen in
training still get their stem's embedding. Filters of several widths are convolved over the whole text, followed by
top-k max pooling and a logistic output layer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.arrays import distinct, parent_indices, scramble, window_hashes
from ordertide.llm.texts import WordSpans, iter_row_slices, split_by_bounds

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
EMBEDDING_DIM = 8
# Pool the top k activations per filter, so that one isolated word contributes less than several.
POOL_TOP_K = 3
EMBEDDING_SLOTS = 2**18
# Stems are approximated by fixed-length prefixes of a word and by stripping its suffix.
_STEM_BYTES, _ENDING_BYTES = (4, 6), 2
_FEATURES_PER_WORD = len(_STEM_BYTES) + 2
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_PADDING_LENGTH = max(_MAX_KERNEL_WIDTH - 1, POOL_TOP_K)
# Embedding index for padding and out-of-vocabulary words. Its vector stays zero.
_PADDING_INDEX = EMBEDDING_SLOTS
_POSITIONS_PER_BATCH = 2**16
_STEPS, _BATCH = 500, 16
_LEARNING_RATE, _EMBEDDING_RATE = 0.03, 0.02
_WORDS_PER_SWAP, _MOST_SWAPS = 20, 8
# Prior on the number of words or stems that predict the positive class on their own.
_EXPECTED_MARKERS = 10
_SKETCH_SIZE = 16


class TextCnn:
    """Model weights. `tags` stores the feature hash assigned to each embedding slot, to detect slot collisions."""

    def __init__(
        self, tags: np.ndarray, embeddings: np.ndarray, rng: np.random.Generator
    ):
        n_filters = FILTERS_PER_WIDTH * len(KERNEL_WIDTHS)
        self.tags, self.embeddings = tags, embeddings
        self.within_width = (
            np.arange(_MAX_KERNEL_WIDTH)[:, None]
            < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        )[:, :, None]
        self.filters = (
            rng.normal(0, 0.3, (_MAX_KERNEL_WIDTH, n_filters, EMBEDDING_DIM))
            * self.within_width
        ).astype(np.float32)
        self.filters[0, :, 0] = np.abs(self.filters[0, :, 0])
        self.output = np.full((n_filters, POOL_TOP_K), 0.1, np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability. Texts with no words or only unknown words score the same."""
        features, counts = _hash_features(texts)
        feature_ids, starts = _pad_sequences(self.rows(features), counts)
        ends = np.append(starts[1:], len(feature_ids))
        pooled = np.zeros((len(texts), *self.output.shape), np.float32)
        for begin in range(
            0, len(feature_ids) - _MAX_KERNEL_WIDTH + 1, _POSITIONS_PER_BATCH
        ):
            activations = self.convolve(
                self.embed(
                    feature_ids[
                        begin : begin + _POSITIONS_PER_BATCH + _MAX_KERNEL_WIDTH - 1
                    ]
                )
            )
            for text_idx in np.flatnonzero(
                (starts < begin + _POSITIONS_PER_BATCH) & (ends > begin)
            ):
                candidates = np.hstack(
                    [
                        pooled[text_idx],
                        activations[
                            :, max(starts[text_idx] - begin, 0) : ends[text_idx] - begin
                        ],
                    ]
                )
                pooled[text_idx] = np.partition(candidates, -POOL_TOP_K)[
                    :, -POOL_TOP_K:
                ]
        return self.classify(np.sort(pooled))

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return the positive-class probability from each text's top-k activations per filter, sorted ascending."""
        return _sigmoid(
            (pooled * self.output).sum(axis=(1, 2), dtype=np.float64) + self.bias
        )

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each feature."""
        slots = (features % EMBEDDING_SLOTS).astype(np.int32)
        return np.where(
            self.tags.take(slots) == features, slots, np.int32(_PADDING_INDEX)
        )

    def embed(self, feature_ids: np.ndarray) -> np.ndarray:
        """Sum each word's feature embeddings. The sum is clipped, so one predictive stem is enough to saturate it."""
        return np.clip(
            sum(self.embeddings.take(column, axis=0) for column in feature_ids.T), -1, 1
        )

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a valid (unpadded) convolution and return activations of shape (filters, positions)."""
        n_positions = len(vectors) - _MAX_KERNEL_WIDTH + 1
        return sum(
            self.filters[offset] @ vectors[offset : offset + n_positions].T
            for offset in range(_MAX_KERNEL_WIDTH)
        )


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Train a model on 0/1 labels after dropping near-duplicates. With no training texts, every score is 0.5."""
    rng = np.random.default_rng(seed)
    keep_mask = _deduplicate_examples(texts, labels)
    texts = texts.filter(keep_mask)
    labels = labels[keep_mask]
    model = TextCnn(*_init_embeddings(texts, labels), rng)
    all_words, examples = _encode_examples(model, texts)
    dense_params = [model.filters, model.output, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if examples else 0):
        batch = rng.integers(len(examples), size=_BATCH)
        counts = np.array([len(examples[idx]) for idx in batch])
        feature_ids, starts = _pad_sequences(
            np.concatenate([examples[idx] for idx in batch]), counts
        )
        # Randomly replace words to avoid overfitting to those that are absent from the other class by chance.
        swap_text_idx = parent_indices(
            np.minimum(counts // _WORDS_PER_SWAP, _MOST_SWAPS)
        )
        swap_positions = (
            starts[swap_text_idx]
            + _PADDING_LENGTH
            + rng.integers(counts[swap_text_idx])
        )
        feature_ids[swap_positions] = rng.choice(all_words, len(swap_positions))
        gradients = _backpropagate(model, feature_ids, starts, labels[batch])
        # Use Adam for the dense weights. Embeddings use plain SGD so that updates to rare words stay small.
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        for weights, gradient, first_moment, second_moment in zip(
            dense_params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
    return model


def _backpropagate(
    model: TextCnn, feature_ids: np.ndarray, starts: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Update the embeddings in place and return the log loss gradients for the filters, output weights and bias."""
    vectors = model.embed(feature_ids)
    activations = model.convolve(vectors)
    top_k_per_text = (
        np.argsort(text_activations)[:, -POOL_TOP_K:]
        for text_activations in np.split(activations, starts[1:], axis=1)
    )
    top_k_positions = np.stack(list(top_k_per_text)) + starts[:, None, None]
    pooled = np.maximum(
        activations[np.arange(len(activations))[:, None], top_k_positions], 0
    )
    grad_logits = (model.classify(pooled) - labels) / len(labels)
    grad_top_k = grad_logits[:, None, None] * model.output * (pooled > 0)

    # Axes: window offset, text, filter, activation rank, embedding dimension.
    windows = top_k_positions + np.arange(_MAX_KERNEL_WIDTH)[:, None, None, None]
    grad_vectors = np.einsum("tfr,ofd->otfrd", grad_top_k, model.filters).astype(
        np.float32
    )
    grad_vectors *= np.abs(vectors[windows]) < 1
    np.subtract.at(
        model.embeddings,
        feature_ids[windows],
        _EMBEDDING_RATE * grad_vectors[..., None, :],
    )
    model.embeddings[_PADDING_INDEX] = 0
    grad_filters = (
        np.einsum("tfr,otfrd->ofd", grad_top_k, vectors[windows]) * model.within_width
    )
    return [
        grad_filters,
        np.einsum("t,tfr->fr", grad_logits, pooled),
        grad_logits.sum(keepdims=True),
    ]


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes, one row per word, and the word count of each text."""
    words = WordSpans(pc.utf8_lower(texts), letters_only=True)
    lengths = words.end - words.begin
    stems = (
        words.bytes.packed(words.begin, np.minimum(lengths, size))
        | np.uint64(size << 56)
        for size in _STEM_BYTES
    )
    suffix_stripped = words.bytes.packed(
        words.begin, np.maximum(lengths - _ENDING_BYTES, 0)
    ) ^ scramble(lengths)
    return (
        np.stack([words.hashes(), *map(scramble, [*stems, suffix_stripped])], axis=1),
        words.counts,
    )


def _pad_sequences(
    feature_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each text so that no filter spans two texts. Return the padded ids and each text's start offset."""
    padded = np.full(
        (len(feature_ids) + _PADDING_LENGTH * (len(counts) + 1), feature_ids.shape[1]),
        _PADDING_INDEX,
        np.int32,
    )
    padded[
        np.arange(len(feature_ids)) + _PADDING_LENGTH * (parent_indices(counts) + 1)
    ] = feature_ids
    return padded, np.cumsum(counts) - counts + _PADDING_LENGTH * np.arange(len(counts))


def _iter_text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's feature hashes. They are large but cheap to compute, so each training stage recomputes them."""
    for rows in iter_row_slices(texts):
        features, counts = _hash_features(texts[rows])
        yield from split_by_bounds(features, np.append(0, np.cumsum(counts)))


def _encode_examples(
    model: TextCnn, texts: pa.Array
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the embedding indices of all words, preceded by one padding row, and a view of them for each text."""
    bounds = np.cumsum([1, *map(len, _iter_text_features(texts))])
    all_words = np.full((bounds[-1], _FEATURES_PER_WORD), _PADDING_INDEX, np.int32)
    examples = split_by_bounds(all_words, bounds)
    for example, features in zip(examples, _iter_text_features(texts)):
        example[:] = model.rows(features)
    return all_words, examples


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that drops texts whose bottom-k trigram hashes were mostly seen before with the same label.

    Near-duplicates would make every rare word in a text look predictive of its class.
    """
    keep_mask, seen = [], (set(), set())
    for features, label in zip(_iter_text_features(texts), labels):
        sketch = set(distinct(window_hashes(features[:, 0], 3))[:_SKETCH_SIZE].tolist())
        keep_mask.append(2 * len(sketch & seen[label]) <= len(sketch))
        seen[label].update(sketch)
    return np.array(keep_mask, bool)


def _sorted_features(texts: pa.Array) -> np.ndarray:
    """Return all feature hashes in sorted order, each listed once per text that contains it."""
    buffer = bytearray()
    for features in _iter_text_features(texts):
        buffer += distinct(features.ravel()).tobytes()
    all_features = np.frombuffer(buffer, np.uint64)
    all_features.sort()
    return all_features


def _count_occurrences(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, queries, side="right") - np.searchsorted(
        sorted_values, queries
    )


def _init_embeddings(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return slot tags and initial embeddings. Dimension 0 scores how likely a feature is to predict the class alone.

    Max pooling passes gradients to few words, so random initialization would need many labels to find these features.
    """
    all_features = _sorted_features(texts)
    is_duplicate = all_features[1:] == all_features[:-1]
    features = all_features[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
    doc_freq = _count_occurrences(all_features, features)
    positive_doc_freq = _count_occurrences(
        _sorted_features(texts.filter(labels == 1)), features
    )

    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    marker_precision = 1 - 0.05 * (1 - base_rate)
    log_likelihood_ratio = positive_doc_freq * np.log(marker_precision / base_rate) + (
        doc_freq - positive_doc_freq
    ) * np.log((1 - marker_precision) / (1 - base_rate))
    marker_prob = _sigmoid(
        log_likelihood_ratio - np.log1p(len(features) / _EXPECTED_MARKERS)
    )

    priority_order = np.argsort(
        -(marker_prob + doc_freq / (len(labels) + 1)), kind="stable"
    )
    slots, best_idx = np.unique(
        features[priority_order] % EMBEDDING_SLOTS, return_index=True
    )
    tags = np.zeros(EMBEDDING_SLOTS, np.uint64)
    embeddings = np.zeros((EMBEDDING_SLOTS + 1, EMBEDDING_DIM), np.float32)
    tags[slots] = features[priority_order[best_idx]]
    embeddings[slots] = np.random.default_rng(0).normal(
        0, 0.002, (len(slots), EMBEDDING_DIM)
    )
    # Raise to a power to suppress low-confidence features, since a long text contains many by chance.
    embeddings[slots, 0] = marker_prob[priority_order[best_idx]] ** 4
    return tags, embeddings


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
