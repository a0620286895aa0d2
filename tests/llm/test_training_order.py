"""Tests for the keyed permutation and for writing and reading training shards."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    write_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm.feistel import FeistelPermutation
from tollbook.llm.queries import training_shards
from tollbook.llm.settings import VOCABULARY_FILE, load_document_encoder
from tollbook.llm.tokens import resolve_tokenizer_path
from tollbook.llm.training_order import (
    ShardLayout,
    read_index,
    read_layout,
    read_shards,
    write_document_shards,
    write_shards,
)


def make_sequences_df(spark, id_lists):
    rows = [
        (ids and np.array(ids, "<u4").tobytes(), [n], "x")
        for n, ids in enumerate(id_lists)
    ]
    return spark.createDataFrame(rows, "ids binary, doc_ids array<long>, slot string")


def shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices)
    assert list(permutation.inverse(slots)) == list(indices)


def test_permutation_is_uncorrelated_and_key_dependent():
    indices = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).forward(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.06
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(large_permutation.inverse(large_permutation.forward(indices))) == list(
        indices
    )


def test_sequences_are_written_to_permuted_slots_and_reads_can_resume(spark, tmp_path):
    id_lists = [*([n, n + 1, 7, 8] for n in range(20)), [5], [5], None]
    shard_dir = str(tmp_path / "with space")
    layout = write_shards(
        make_sequences_df(spark, id_lists), shard_dir, ShardLayout("k", 4, 100, 99, 5)
    )
    assert read_layout(spark, shard_dir) == layout
    assert [len(data) for data in shard_bytes(shard_dir)] == [40, 40, 40, 40, 24]

    stored = np.frombuffer(b"".join(shard_bytes(shard_dir)), "<u2").reshape(-1, 4)
    slots = FeistelPermutation(23, "k").forward(np.arange(23)).tolist()
    assert stored[slots].tolist() == [((ids or []) + [99] * 4)[:4] for ids in id_lists]
    assert collect_sorted_rows(
        read_index(spark, shard_dir), "sequence_no", "shard", "byte_offset", "doc_ids"
    ) == [(n, slot // 5, slot % 5 * 8, [n]) for n, slot in enumerate(slots)]
    resumed = collect_sorted_rows(read_shards(spark, shard_dir, first_slot=12))
    assert resumed == [(slot, stored[slot].tobytes()) for slot in range(12, 23)]


def test_write_shards_is_deterministic_and_never_overwrites(spark, tmp_path):
    sequences_df = make_sequences_df(spark, [[n, 70_000] for n in range(9)])
    for name, key in [("first", "k"), ("again", "k"), ("other", "j")]:
        write_shards(sequences_df, str(tmp_path / name), ShardLayout(key, 2, 70_001))
    first_run, rerun, other_key_run = (
        shard_bytes(tmp_path / name) for name in ("first", "again", "other")
    )
    assert first_run == rerun != other_key_run
    assert len(first_run[0]) == 9 * 2 * 4
    with pytest.raises(FileExistsError):
        write_shards(sequences_df, str(tmp_path / "first"), ShardLayout("k", 2, 70_001))


def test_out_of_range_token_id_is_rejected(spark, tmp_path):
    sequences_df = make_sequences_df(spark, [[70_000]])
    with pytest.raises(Exception, match="all below 100"):
        write_shards(sequences_df, str(tmp_path / "out"), ShardLayout("k", 2, 100))


def test_shards_preserve_all_tokens_of_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, generate_text(1, 90)),
        (1, generate_text(1, 90)),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows, partitions=1).sortWithinPartitions(
        "doc_id"
    )
    encoder = load_document_encoder(spark)
    shard_dir = str(tmp_path / "out")
    write_document_shards(
        docs_df, encoder, shard_dir, ShardLayout("k", 64, encoder.n_ids, 0, 1000)
    )
    slots_df = read_index(spark, shard_dir).join(read_shards(spark, shard_dir), "slot")
    sequences = slots_df.orderBy("sequence_no").collect()

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    expected = [
        i
        for _, text in normalize_rows(rows)
        for i in (*reference_tokenizer.encode(text).ids, 2)
    ]
    token_ids = np.frombuffer(b"".join(row.record for row in sequences), "<u2").tolist()
    assert token_ids == expected + [0] * (-len(expected) % 64)
    assert sum(row.n_tokens for row in sequences) == len(expected)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in normalize_rows(rows)
    }


def test_training_shards_checksum_matches_stored_record(spark, tmp_path):
    [row] = training_shards(
        spark, write_corpus(tmp_path, documents=[(1, None), (2, "")])
    ).collect()
    record = np.array([2, 2] + [0] * 4094, "<u2").tobytes()
    assert (row.slot, row.n_tokens, row.doc_ids) == (0, 2, [1, 2])
    assert row.record_crc32 == zlib.crc32(record)
