"""Tokenize texts inside Spark tasks. Token ids are little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tollbook.llm.arrays import from_flat_bytes, to_flat_bytes
from tollbook.llm.word_memory import WordCache
from tollbook.llm.words import WHITESPACE, Words

ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 3 << 20
REMEMBERED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 40
WORDS_PER_CALL = 256
WORD_SEPARATOR = b" ^ "
# Lowercase Latin-1 letters in UTF-8, with an optional leading capital and trailing period or comma.
PLAIN_WORD = r"^[A-Z]?(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+[.,]?$"
SPACING_PROBE = " Two  words,\tit's\n\n12 \u0301\u00e9\v.\f(x)\r\n".encode()
PLAIN_PROBE = [
    template.format(chr(code)).encode()
    for code in (*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))
    for template in ("{}", "The{}.", "{}n,")
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text as token ids, without special tokens, followed by ``end_id``.

    ``path`` is a JSON file in the ``tokenizers`` format. It is read once and broadcast. If the
    tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each worker
    then caches the ids of up to ``REMEMBERED_WORDS`` words and tokenizes only cache misses.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
        # A worker reuses its copy of a broadcast value, so state added to it persists across tasks.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat id array and per-text offsets. Pass about ``ENCODE_BYTES`` per call."""
        state = self._state.value
        if "tokenizer" not in state:
            state["tokenizer"] = _WorkerTokenizer(
                Tokenizer.from_str(state["definition"])
            )
        data, offsets = to_flat_bytes(state["tokenizer"].ids_of(texts))
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(np.frombuffer(data, ID_TYPE), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))


class _WorkerTokenizer:
    """A tokenizer with two fast paths, each enabled only if it preserves the ids of a probe text.

    The first tokenizes texts word by word. The second lowercases each ``PLAIN_WORD`` and splits off
    its punctuation, so that all its forms share one tokenization and skip the normalizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._full = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = tokenizer.pre_tokenizer
        self._memory = WordCache(REMEMBERED_WORDS, MAX_CACHED_WORD_BYTES)
        self._divider = _ids(tokenizer, WORD_SEPARATOR)
        self._ends_word = _word_end_mask(tokenizer)

        per_word_ids = np.concatenate(
            [_ids(tokenizer, word) for word in SPACING_PROBE.split()]
        )
        ignores_whitespace = np.array_equal(
            _ids(tokenizer, SPACING_PROBE), per_word_ids
        )
        self._goes_by_word = ignores_whitespace and len(self._divider) == 1

        normalized_probe = _normalize_plain_words(
            pa.array(PLAIN_PROBE, pa.large_binary())
        ).to_pylist()
        normalized_ids = _ids(self._bare, b" ".join(normalized_probe))
        preserves_ids = np.array_equal(
            _ids(tokenizer, b" ".join(PLAIN_PROBE)), normalized_ids
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._respells = preserves_ids and all(
            token.content[0] in "<[" for token in added_tokens
        )

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary column."""
        if not self._goes_by_word:
            return self._each(texts)
        words = Words(texts, WHITESPACE)
        if not self._respells:
            return _assemble_text_ids(
                words, self._memory.recall(words.vocabulary, self._divided)
            )
        parts = Words(_normalize_plain_words(words.vocabulary), WHITESPACE)
        return _assemble_text_ids(
            words,
            _assemble_text_ids(
                parts, self._memory.recall(parts.vocabulary, self._by_kind)
            ),
        )

    def _each(self, texts: pa.Array) -> pa.Array:
        ids_per_text = (
            _ids(self._full, text) for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array((ids.tobytes() for ids in ids_per_text), pa.large_binary())

    def _by_kind(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(False)
        ids = [
            self._undivided(words.filter(is_plain)),
            self._divided(words.filter(~is_plain)),
        ]
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(ids[0]) + np.cumsum(~is_plain)
        )
        return pa.concat_arrays(ids).take(positions - 1)

    def _undivided(self, plain_words: pa.Array) -> pa.Array:
        """Tokenize words in batches, splitting the ids after each end-of-word token."""

        def tokenize_batch(batch: pa.Array) -> pa.Array:
            ids = _ids(self._bare, b" ".join(batch.to_numpy(False)))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) != len(batch):
                return self._divided(batch)
            return from_flat_bytes(ids, np.append(0, ends) * ID_TYPE.itemsize)

        return _map_in_batches(plain_words, tokenize_batch)

    def _divided(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, or individually if one in a batch yields the separator id."""

        def tokenize_batch(batch: pa.Array) -> pa.Array:
            ids = _ids(self._full, WORD_SEPARATOR.join([*batch.to_numpy(False), b""]))
            is_separator = ids == self._divider
            if is_separator.sum() != len(batch):
                return self._each(batch)
            ends = np.flatnonzero(is_separator) - np.arange(len(batch))
            return from_flat_bytes(
                ids[~is_separator], np.append(0, ends) * ID_TYPE.itemsize
            )

        return _map_in_batches(words, tokenize_batch)


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    batch = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids, ID_TYPE
    )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens with the model's end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return ends_word


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase each ``PLAIN_WORD`` and insert a space before its punctuation."""
    data, offsets = to_flat_bytes(words)
    normalized = from_flat_bytes(data.lower(), offsets)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), normalized, words)


def _map_in_batches(words: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    starts = range(0, len(words), WORDS_PER_CALL)
    return pa.concat_arrays(
        [words[:0], *(func(words[start : start + WORDS_PER_CALL]) for start in starts)]
    )


def _assemble_text_ids(words: Words, vocabulary_ids: pa.Array) -> pa.Array:
    """Build each text's token ids from the token ids of the distinct words."""
    data, offsets = to_flat_bytes(vocabulary_ids.take(words.ids))
    return from_flat_bytes(data, offsets[words.bounds])
