"""Score document quality with a linear model over n-gram features.

Features are n-grams of words and of *word shapes*. A shape encodes only a word's leading and
trailing character classes and whether it repeats the previous word. Shapes generalize across
languages and capture navigation menus, all-caps text and repetition in out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tollbook.llm.arrays import to_flat_bytes, splitmix64, run_start_mask, sorted_unique
from tollbook.llm.corpus import apply_text_udf, text_slices
from tollbook.llm.labelled import SampleLimit, sigmoid, collect_training_sample
from tollbook.llm.nbsvm import decision_values, fit_nbsvm
from tollbook.llm.words import WHITESPACE, RollingHashes, Words

DEFAULT_SAMPLE_LIMIT = SampleLimit(max_rows=5000, max_bytes=32 << 20)
FEATURE_BITS = 21
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4, 6)
# Maps uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


def quality_score(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> Column:
    """Train on ``labels`` (``doc_id``, ``label``); return the probability of label 1 as a column.

    The column depends only on ``text`` and can be applied to any table that has it, without a
    shuffle. Training data comes from ``collect_training_sample``, capped by ``limit``. The model
    is two vectors of length ``2 ** FEATURE_BITS``.

    Identical texts get the same score, and empty texts get the model's base rate. If no documents
    are labelled, every score is 0.5.
    """
    texts, train_labels = collect_training_sample(docs, labels, limit)
    examples = []
    for batch_slice in text_slices(texts):
        features, counts = extract_ngram_features(texts[batch_slice])
        examples += np.split(features, np.cumsum(counts)[:-1])
    model = docs.sparkSession.sparkContext.broadcast(
        fit_nbsvm(examples, train_labels, 1 << FEATURE_BITS)
    )

    def score(texts: pa.Array) -> np.ndarray:
        return sigmoid(decision_values(*extract_ngram_features(texts), **model.value))

    return apply_text_udf(score, "double")


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as one flat array, plus the count per text."""
    words = Words(texts, WHITESPACE)
    keys = []
    for hashes, sizes in (
        (words.hashes(), WORD_NGRAMS),
        (_word_shape_hashes(words), SHAPE_NGRAMS),
    ):
        rolling_hashes = RollingHashes(hashes)
        for size in sizes:
            starts, text_idx = words.windows(size)
            features = (rolling_hashes.of(starts, size) >> (64 - FEATURE_BITS)).view(
                np.int64
            )
            keys.append(text_idx << FEATURE_BITS | features)
    text_idx, features = np.divmod(
        sorted_unique(np.concatenate(keys)), 1 << FEATURE_BITS
    )
    return features.astype(np.int32), np.bincount(text_idx, minlength=len(texts))


def _word_shape_hashes(words: Words) -> np.ndarray:
    data, offsets = to_flat_bytes(words.vocabulary)
    classes = SHAPE_OF_BYTE[np.frombuffer(data, np.uint8)].astype(np.uint64)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = (
        classes[first] << 16 | classes[np.minimum(first + 1, last)] << 8 | classes[last]
    )
    is_run_start = run_start_mask(words.ids)
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    return splitmix64(shapes[words.ids] << 1 | is_run_start)
