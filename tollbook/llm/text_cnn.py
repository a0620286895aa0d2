"""A small convolutional network over hashed word embeddings (based on Kim, 2014).

A word's vector is the sum of the embeddings of the word and its prefixes, looked up by feature
hashing, so inflected forms share weights and no vocabulary is stored. Filters of several widths are
convolved over the vectors and max-pooled per passage. The output layer takes each filter's max and
mean over passages, which capture the strongest match in a text and how widespread such matches are.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    sorted_unique,
)
from tollbook.llm.corpus import text_slices
from tollbook.llm.labelled import sigmoid
from tollbook.llm.words import NON_ALPHANUMERICS, Words, hash_values

N_BUCKETS = 1 << 20
EMBEDDING_DIM = 8
STEM_LENGTHS = (3, 5)
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_WIDTH = int(FILTER_WIDTHS.max())
PASSAGE_WORDS = 64
PASSAGES_PER_BATCH = 128

TEXTS_PER_BATCH = 32
EPOCHS = 2
MIN_STEPS = 400
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.5
WEIGHT_DECAY = 1e-4
# A bucket's association with a class rarely exceeds this many standard deviations by chance.
NOISE_DEVIATIONS = 3.5
# Buckets seen at least this often are randomly initialized so that filters can distinguish them.
COMMON_COUNT = 20
INIT_SCALE = 0.2


class Passages:
    """Texts split into rows of word ids, which overlap so that no filter misses a position.

    ``buckets`` holds the embedding rows of each word id. The padding id is the vocabulary size.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, NON_ALPHANUMERICS, fold_case=True)
        vocabulary = words.vocabulary.view(pa.large_string())
        forms = [
            vocabulary,
            *(pc.utf8_slice_codeunits(vocabulary, 0, n) for n in STEM_LENGTHS),
        ]
        hashes = [_form_hashes(form, seed) for seed, form in enumerate(forms)]
        self.buckets = (np.stack(hashes) % N_BUCKETS).astype(np.int32)

        self.counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        self.text_of, self.firsts = (
            parent_row_indices(self.counts),
            lengths_to_offsets(self.counts)[:-1],
        )
        starts = (
            words.bounds[self.text_of] + concat_ranges(0, self.counts) * PASSAGE_WORDS
        )
        positions = starts[:, None] + np.arange(PASSAGE_WORDS + MAX_WIDTH - 1)
        positions[positions >= words.bounds[self.text_of + 1, None]] = len(words)
        self.words = np.append(words.ids, np.int32(len(vocabulary)))[positions]

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the embedding vector for each word id."""
        return np.pad(
            embeddings.take(self.buckets, axis=0).sum(axis=0), ((0, 1), (0, 0))
        )


def predict(network: dict, texts: pa.Array) -> np.ndarray:
    """Return the probability of class 1 for each text."""
    passages = Passages(texts)
    vectors = passages.vectors(network["embeddings"])
    batches = np.array_split(
        passages.words, -(-len(passages.words) // PASSAGES_PER_BATCH)
    )
    max_responses = [
        _convolve(vectors, word_ids, network["filters"]).max(axis=0)
        for word_ids in batches
    ]
    return _forward_head(network, passages, np.concatenate(max_responses))[-1]


def train(texts: pa.Array, labels: np.ndarray) -> dict:
    """Fit a network by gradient descent on the cross-entropy loss. Training is deterministic."""
    rng = np.random.default_rng(0)
    network = init_network(_bucket_counts(texts, labels), rng)
    batches = [
        (
            Passages(texts[start : start + TEXTS_PER_BATCH]),
            labels[start : start + TEXTS_PER_BATCH],
        )
        for start in range(0, len(labels), TEXTS_PER_BATCH)
    ]
    if not batches:
        return network
    n_epochs = max(EPOCHS, -(-MIN_STEPS // len(batches)))
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(n_epochs)]
    )
    first_moments, second_moments = {}, {}
    for step, batch_index in enumerate(batch_order, start=1):
        passages, batch_labels = batches[batch_index]
        word_grads, layer_grads = compute_gradients(network, passages, batch_labels)
        lr_scale = 1 - step / (len(batch_order) + 1)
        updated_ids = np.flatnonzero(word_grads.any(axis=1))
        for buckets in passages.buckets[:, updated_ids]:
            np.subtract.at(
                network["embeddings"],
                buckets,
                EMBEDDING_LEARNING_RATE * lr_scale * word_grads[updated_ids],
            )
        # Dense layers use Adam; embeddings use plain SGD to avoid overfitting to rare words.
        for name, gradient in layer_grads.items():
            gradient = gradient + WEIGHT_DECAY * network[name]
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
            )
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            network[name] -= (
                LEARNING_RATE * lr_scale * first_moments[name] / (1 - 0.9**step) / rms
            )
    return network


def init_network(counts: np.ndarray, rng: np.random.Generator) -> dict:
    """Initialize a network from per-class bucket counts. Until trained, it scores any text 0.5."""
    embeddings = np.zeros((N_BUCKETS, EMBEDDING_DIM), np.float32)
    common_buckets = np.flatnonzero(counts.sum(axis=0) >= COMMON_COUNT)
    embeddings[common_buckets] = rng.normal(
        0, INIT_SCALE, (len(common_buckets), EMBEDDING_DIM)
    )
    embeddings[:, 0] = _bucket_class_bias(counts)
    filters = rng.normal(0, 0.1, (MAX_WIDTH, EMBEDDING_DIM, len(FILTER_WIDTHS)))
    filters[0, 0] += 0.5
    return {
        "embeddings": embeddings,
        "filters": (filters * _filter_width_mask()).astype(np.float32),
        "thresholds": rng.uniform(0, 1, len(FILTER_WIDTHS)),
        "output": np.zeros(2 * len(FILTER_WIDTHS)),
        "bias": np.zeros(1),
    }


def compute_gradients(
    network: dict, passages: Passages, labels: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return the gradients of the mean cross-entropy for each word vector and each dense layer."""
    vectors = passages.vectors(network["embeddings"])
    filters = network["filters"]
    responses = _convolve(vectors, passages.words, filters)
    max_positions = responses.argmax(axis=0)
    max_responses = np.take_along_axis(responses, max_positions[None], axis=0)[0]
    activations, pooled, probabilities = _forward_head(network, passages, max_responses)

    logit_grads = (probabilities - labels) / len(labels)
    max_grads, mean_grads = np.split(
        logit_grads[:, None] * network["output"], 2, axis=1
    )
    is_max = activations == pooled[passages.text_of, : len(FILTER_WIDTHS)]
    max_grads = max_grads / np.add.reduceat(is_max, passages.firsts, dtype=np.int64)
    mean_grads = mean_grads / passages.counts[:, None]
    response_grads = (
        max_grads[passages.text_of] * is_max + mean_grads[passages.text_of]
    ) * (activations > 0)

    word_grads = np.zeros(vectors.shape)
    filter_grads = np.zeros(filters.shape)
    for tap in range(MAX_WIDTH):
        word_ids = np.take_along_axis(passages.words, max_positions + tap, axis=1)
        filter_grads[tap] = np.einsum("pf,pfd->df", response_grads, vectors[word_ids])
        for dimension, weights in enumerate(filters[tap]):
            input_grads = (response_grads * weights).ravel()
            word_grads[:, dimension] += np.bincount(
                word_ids.ravel(), input_grads, len(vectors)
            )
    return word_grads[:-1], {
        "filters": filter_grads * _filter_width_mask(),
        "thresholds": -response_grads.sum(axis=0),
        "output": logit_grads @ pooled,
        "bias": logit_grads.sum(keepdims=True),
    }


def _form_hashes(forms: pa.Array, seed: int) -> np.ndarray:
    encoded = forms.view(pa.large_binary()).dictionary_encode()
    return hash_values(encoded.dictionary, seed)[encoded.indices.to_numpy()]


def _filter_width_mask() -> np.ndarray:
    return np.arange(MAX_WIDTH)[:, None, None] < FILTER_WIDTHS


def _convolve(
    vectors: np.ndarray, word_ids: np.ndarray, filters: np.ndarray
) -> np.ndarray:
    """Return the filter responses, indexed by position, passage and filter."""
    inputs = vectors.take(word_ids.T, axis=0)
    taps = (
        inputs[tap : tap + PASSAGE_WORDS].reshape(-1, EMBEDDING_DIM)
        for tap in range(MAX_WIDTH)
    )
    return sum(map(np.matmul, taps, filters)).reshape(PASSAGE_WORDS, len(word_ids), -1)


def _forward_head(
    network: dict, passages: Passages, max_responses: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the activations of each passage, and the pooled features and score of each text."""
    activations = np.maximum(max_responses - network["thresholds"], 0)
    mean = np.add.reduceat(activations, passages.firsts) / passages.counts[:, None]
    pooled = np.hstack((np.maximum.reduceat(activations, passages.firsts), mean))
    return activations, pooled, sigmoid(pooled @ network["output"] + network["bias"])


def _bucket_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Count bucket occurrences per class, counting each distinct word once per text."""
    counts = np.zeros((2, N_BUCKETS))
    for rows in text_slices(texts):
        passages = Passages(texts[rows])
        vocab_size = passages.buckets.shape[1]
        text_word_pairs = (passages.text_of[:, None] * vocab_size + passages.words)[
            passages.words < vocab_size
        ]
        text_indices, word_ids = np.divmod(
            sorted_unique(text_word_pairs), max(vocab_size, 1)
        )
        np.add.at(
            counts, (labels[rows][text_indices], passages.buckets[:, word_ids]), 1
        )
    return counts


def _bucket_class_bias(counts: np.ndarray) -> np.ndarray:
    """Score each bucket's association with class 1 as log lift weighted by G-test significance.

    Max pooling backpropagates only to the argmax word. With zero initialization, the gradient would
    rarely reach the few predictive words in a long text; with these values, it does from the start.
    """
    expected = (
        counts.sum(axis=0)
        * (counts.sum(axis=1, keepdims=True) + 1)
        / (counts.sum() + 2)
    )
    g_statistic = 2 * (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
    z_scores = np.sqrt(np.maximum(g_statistic, 0)) * (counts[1] > expected[1])
    log_lift = np.log((counts[1] + 1) / (expected[1] + 1))
    return np.clip(z_scores - NOISE_DEVIATIONS, 0, 2) * log_lift
