"""Tests for minimum bin slack packing: brute-force checks and a text-to-sequence round trip."""

from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.bin_slack import pack_windows, solve_subset_sum
from tollbook.llm.packing import assemble_sequences, pack_documents, padded_length
from tollbook.llm.queries import packed_pieces
from tollbook.llm.settings import VOCABULARY_FILE, load_document_encoder
from tollbook.llm.tokens import resolve_tokenizer_path

fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(1, 70),
)
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    selected = solve_subset_sum(counts.items(), capacity)
    sums = map(
        sum,
        product(*(range(0, n * length + 1, length) for length, n in counts.items())),
    )
    assert all(n <= counts[length] for length, n in selected.items())
    assert sum(length * n for length, n in selected.items()) == max(
        s for s in sums if s <= capacity
    )


@fast_settings
@given(st.lists(st.integers(1, 50), max_size=30), st.integers(0, 16))
def test_tokens_are_packed_once_and_only_last_window_may_exceed_max_slack(
    lengths, max_slack
):
    windows = list(pack_windows(lengths, 16, max_slack))
    tokens = [
        (doc, start + n) for w in windows for doc, start, size in w for n in range(size)
    ]
    assert sorted(tokens) == [
        (doc, n) for doc, size in enumerate(lengths) for n in range(size)
    ]
    slacks = [16 - sum(piece.length for piece in window) for window in windows]
    assert all(0 <= slack <= max_slack for slack in slacks[:-1])


def test_documents_that_fit_exactly_are_not_split():
    windows = pack_windows([5, 4, 3, 3, 3, 2], 10, max_slack=0)
    lengths = sorted([piece.length for piece in window] for window in windows)
    assert lengths == [[4, 3, 3], [5, 3, 2]]


def test_pieces_reassemble_into_documents_and_sequences(spark):
    rows = [
        *((n, generate_text(n, n * 7 % 150)) for n in range(120)),
        *make_edge_case_rows(),
    ]
    encoder = load_document_encoder(spark)
    packed = pack_documents(
        make_documents_df(spark, rows), encoder, 256, pool_bytes=60_000
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed.collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)

    def reassemble(pieces, offset_col, total_col):
        pieces = sorted(pieces, key=lambda piece: piece[offset_col])
        offsets = [0, *accumulate(piece.length for piece in pieces)]
        assert [(p[offset_col], p[total_col]) for p in pieces] == [
            (pos, offsets[-1]) for pos in offsets[:-1]
        ]
        return b"".join(piece.ids for piece in pieces)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    assert {
        n: reassemble(pieces, "start", "doc_tokens")
        for n, pieces in by_document.items()
    } == {
        n: np.array([*tokenizer.encode(text).ids, 2], "<u4").tobytes()
        for n, text in normalize_rows(rows)
    }
    sequences = {
        n: reassemble(pieces, "offset", "sequence_tokens")
        for n, pieces in by_sequence.items()
    }
    assert max(map(len, sequences.values())) == 4 * 256
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids"))
        == sequences
    )


def test_packing_is_independent_of_partitioning_and_row_order(spark):
    rows = [(n, generate_text(n % 9, 20)) for n in range(60)]
    encoder = load_document_encoder(spark)
    single_partition, multi_partition = (
        collect_sorted_rows(
            pack_documents(
                make_documents_df(spark, input_rows, n), encoder, 256, pool_bytes=3000
            )
        )
        for input_rows, n in [(rows, 1), (rows[::-1], 5)]
    )
    assert single_partition == multi_partition


def test_heavily_duplicated_rows_are_all_packed_at_distinct_positions(spark):
    docs = make_documents_df(spark, [(1, "the same")] * 200)
    pieces = pack_documents(
        docs, load_document_encoder(spark), 6, pool_bytes=100
    ).collect()
    assert sum(piece.length for piece in pieces) == 600
    assert (
        max(Counter((piece.sequence_id, piece.offset) for piece in pieces).values())
        == 1
    )


def test_only_power_of_two_lengths_skip_padding(spark):
    lengths = spark.range(1).select(
        *(padded_length(lit(n), 4096) for n in (1, 3, 512, 4095))
    )
    assert tuple(lengths.first()) == (1, 4096, 512, 4096)


def test_sample_is_packed_with_little_padding_and_few_splits(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    doc_tokens = pieces.groupby("doc_id").doc_tokens.first()
    assert pieces.length.sum() == doc_tokens.sum()
    assert pieces.sequence_id.nunique() <= np.ceil(doc_tokens.sum() / 4096) + 1
    assert len(pieces) <= 1.02 * np.ceil(doc_tokens / 4096).sum()
