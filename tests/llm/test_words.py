"""Test the vectorized helpers used inside Spark tasks against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import blank_words, plain_words
from tollbook.llm import tokens, word_memory
from tollbook.llm.arrays import slice_by_size, rebatch_by_key
from tollbook.llm.suffix_array import build_suffix_array
from tollbook.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tollbook.llm.words import WHITESPACE, NON_ALPHANUMERICS, RollingHashes, Words

TEXTS = st.lists(st.text("aB9 \n\x0b.-_é😀\u00a0", max_size=12), max_size=6)
fast_settings = settings(max_examples=150, deadline=None, database=None)


def split(words):
    flat_words = [word.decode() for word in words.values.to_pylist()]
    return [
        flat_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@fast_settings
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    column = pa.array(["before", *texts], pa.string())[1:]
    assert split(Words(column, WHITESPACE)) == list(map(blank_words, texts))
    assert split(Words(column, NON_ALPHANUMERICS, True)) == list(
        map(plain_words, texts)
    )


def test_removing_spans_preserves_remaining_text():
    words = Words(pa.array([" A b,\nc d ", "e f", "g"]), WHITESPACE)
    remaining = words.without(
        np.array([0, 0, 1]), np.array([0, 3, 0]), np.array([1, 4, 2])
    )
    assert remaining.to_pylist() == [b" b,\nc ", b"", b"g"]


def test_ngram_hash_is_position_independent():
    rolling_hashes = RollingHashes(
        Words(pa.array(["a b c a b", "b a"]), WHITESPACE).hashes()
    )
    first, shifted, repeated, swapped = rolling_hashes.of(np.array([0, 1, 3, 5]), 2)
    assert first == repeated
    assert len({first, shifted, swapped}) == 3


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


def test_slice_by_size_respects_limit_and_isolates_oversized_rows():
    bounds = [
        (part.start, part.stop)
        for part in slice_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_rebatch_by_key_never_splits_a_group():
    batches = [
        pa.record_batch({"k": pa.array(k, pa.int64())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1],
        [2] * 3,
        [3],
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(name), end_id=2)
    fragments = ["It", "'s", " ", "\n", "\x0b", "\u00a0", "\u0301", "ΟΣ", "İ", "42"]
    fragments += [
        "^",
        "<|endoftext|>",
        "<|Endoftext|>",
        " The",
        "ñu",
        ". ",
        ", ",
        "J\u030c",
        "÷",
    ]
    rng = np.random.default_rng(1)
    for _ in range(10):
        texts = ["".join(rng.choice(fragments, rng.integers(0, 30))) for _ in range(20)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_reference_tokenizer_on_latin_word_variants(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    encoder = DocumentEncoder(spark, path, end_id=2)
    template = "{0} {0}. A{0}, {0}b. Ab{0}., x{0}'s. .{0} AB{0}"
    for texts in (
        [""],
        [" "],
        [template.format(chr(code_point)) for code_point in range(1, 0x400)],
        ["a"],
    ):
        ids, _ = encoder.encode(pa.array(texts))
        assert ids.tolist() == [
            n for text in texts for n in (*reference_tokenizer.encode(text).ids, 2)
        ]


def test_cached_words_are_not_recomputed():
    cache = word_memory.WordCache(max_words=2, max_word_bytes=3)
    cache_misses = []

    def to_uppercase(words):
        cache_misses.append(sorted(words.to_pylist()))
        return pa.array([word.upper() for word in words.to_pylist()], pa.large_binary())

    for text in (b"a long", b"long b a", b"c b", b"c a"):
        actual = cache.recall(pa.array(text.split(), pa.large_binary()), to_uppercase)
        assert actual.to_pylist() == text.upper().split()
    assert cache_misses == [[b"a", b"long"], [b"b", b"long"], [b"c"], [b"c"]]


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_memory, "hash_values", lambda words: np.ones(len(words), np.uint64)
    )
    cache = word_memory.WordCache(9, 9)
    words = pa.array([b"a", b"b", b"c"], pa.large_binary())
    for _ in range(3):
        assert cache.recall(words, lambda uncached: uncached) == words
