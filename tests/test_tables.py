"""Tests for versioned tables, CSV I/O and scratch storage."""

import csv
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_before_commit
from tollbook import BlockRange, Warehouse
from tollbook.plans.name_files import (
    import_contract_files,
    read_contract_list,
    read_names,
)
from tollbook.session import ADAPT_CACHED_PLANS, cached
from tollbook.sources import tables
from tollbook.sources.csv_files import (
    MissingColumnError,
    read_csv,
    write_csv_file,
    write_csv_folder,
)
from tollbook.sources.files import FileSystemClient
from tollbook.sources.scratch import IterationStore, materialize, shared_folder


@pytest.fixture
def notes(warehouse):
    return warehouse.block_table("notes", "note string")


@pytest.fixture
def noted(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "block_number long, note string"
    )


def test_unwritten_table_is_empty(notes):
    assert notes.read().dtypes == [("block_number", "bigint"), ("note", "string")]
    assert notes.read().isEmpty()


def test_earlier_versions_stay_readable(notes, noted):
    notes.append(noted((1, "a")))
    notes.append(noted((2, "b"), (-70, "c")))
    assert collect_sorted_rows(notes.added_since(1)) == [(-70, "c"), (2, "b")]
    notes.replace(noted((3, "d")))
    assert collect_sorted_rows(notes.read()) == [(3, "d")]
    assert collect_sorted_rows(notes.read(version=2), "note") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    with pytest.raises(ValueError, match="rewritten"):
        notes.added_since(1)


def test_compacting_small_appends_preserves_incremental_reads(
    notes, noted, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for block in range(4):
        notes.append(noted((block, "a")))
    assert len(notes.read().inputFiles()) == 2
    assert collect_sorted_rows(notes.read(), "block_number") == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_rows(notes.added_since(2), "block_number") == [(2,), (3,)]


def test_superseded_folders_exclude_retained_versions(notes, noted):
    notes.append(noted((1, "a"), (60, "b")))
    for note in "cd":
        notes.replace(noted((60, note)), partitions=[50])
    [folder] = notes.superseded_folders(keep_versions=2)
    assert collect_sorted_rows(notes.spark.read.parquet(folder)) == [(60, "b")]
    assert notes.superseded_folders(keep_versions=5) == []


def test_interrupted_write_leaves_table_unchanged(notes, noted):
    notes.append(noted((1, "a")))
    with stopped_before_commit(notes):
        notes.replace(noted((1, "b"), (99, "c")))
    assert collect_sorted_rows(notes.read()) == [(1, "a")]


def test_write_fails_on_concurrent_commit(notes, noted):
    with pytest.raises(FileExistsError):
        notes.append(
            noted((1, "slow")), audit=lambda _: notes.append(noted((2, "fast")))
        )
    assert collect_sorted_rows(notes.read()) == [(2, "fast")]


def test_merge_rewrites_only_affected_partitions(notes, noted):
    notes.append(noted((1, "a"), (2, "b"), (60, "c"), (110, "d")))
    notes.merge(
        noted((2, "new")), stale=noted((2, None), (60, None)).select("block_number")
    )
    assert collect_sorted_rows(notes.read()) == [(1, "a"), (2, "new"), (110, "d")]
    assert notes.changed_since(1) == [0, 50]


def test_merging_many_blocks_preserves_unmatched_rows(spark, notes, noted, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "20"})
    initial_rows = [
        (block, None if block % 3 else "old") for block in [*range(-50, 100), 1, 1]
    ]
    notes.append(noted(*initial_rows))
    initial_files = set(notes.read().inputFiles())
    scattered_blocks = [*range(-50, 50, 4), 2, 2]
    isolated_block = 99
    stale_keys = spark.createDataFrame(
        [(n,) for n in (*scattered_blocks, isolated_block, 500)], "block_number long"
    )
    retained_rows = [
        row for row in initial_rows if row[0] not in (*scattered_blocks, isolated_block)
    ]
    new_rows = [(2, "b"), (500, None)]
    for _ in range(2):
        notes.merge(noted(*new_rows), stale=stale_keys)
        assert Counter(map(tuple, notes.read().collect())) == Counter(
            retained_rows + new_rows
        )
    assert len(initial_files & set(notes.read().inputFiles())) == 2

    version = notes.version()
    notes.merge(noted(), stale=stale_keys.filter("false"))
    assert notes.version() == version


def test_replace_rejects_rows_outside_target_partitions(notes, noted):
    with pytest.raises(ValueError, match="other partitions"):
        notes.replace(noted((60, "a")), partitions=[0])


def test_block_range_read_prunes_files(notes, noted):
    notes.append(noted((-1, "a"), (49, "b"), (50, "c"), (99, "d"), (100, "e")))
    df = notes.read_blocks(BlockRange(50, 98))
    assert collect_sorted_rows(df) == [(50, "c")]
    assert len(df.inputFiles()) == 1


def test_multi_partition_scan_limits_range_predicates(spark, notes, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10"})
    notes.append(
        spark.range(0, 1500, 5).selectExpr("id AS block_number", "'a' AS note")
    )
    requested_blocks = spark.range(0, 1500, 35).toDF("block_number")
    notes.read_near(requested_blocks).explain()
    assert 0 < capsys.readouterr().out.count(" >= ") <= 8
    assert collect_sorted_rows(
        notes.read_listed(requested_blocks), "block_number"
    ) == collect_sorted_rows(requested_blocks)


def test_read_rejects_mismatched_partitioning(spark, warehouse, notes, noted):
    notes.append(noted((1, "a")))
    with pytest.raises(ValueError, match="partitioned by"):
        Warehouse(spark, warehouse.root, 7).block_table("notes", "note string").read()


def test_ordered_table_files_are_sorted_by_block(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fees = spark.range(120).selectExpr(
        "id * 7 % 120 AS block_number", "id AS block_fee"
    )
    warehouse.block_fees.replace(fees)
    paths = [urlparse(path).path for path in warehouse.block_fees.read().inputFiles()]
    blocks_per_file = sorted(
        pq.read_table(path)["block_number"].to_pylist() for path in paths
    )
    assert len(blocks_per_file) > 3
    assert [block for blocks in blocks_per_file for block in blocks] == list(range(120))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    schema = "row_id long, names string"
    rows = list(enumerate([*EDGE_CASE_TEXTS, None, "x" * 100_000]))
    path = write_csv_file(
        spark.createDataFrame(rows[::-1], schema), str(tmp_path), "names.csv"
    )
    assert collect_sorted_rows(read_csv(spark, path, schema)) == rows
    with open(path, newline="", encoding="utf-8") as file:
        lines = list(csv.reader(file))
    assert lines == [["", "NAMES"], *([str(index), name or ""] for index, name in rows)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_files_from_other_tools(spark, tmp_path, line_end):
    path = tmp_path / "names.csv"
    path.write_bytes(
        line_end.join([",CONTRACT,NAMES", '0,0xa,"A, ""B"""', "1,0xb,", ""]).encode()
    )
    names = read_csv(spark, str(path), "row_id long, contract string, names string")
    assert collect_sorted_rows(names) == [(0, "0xa", 'A, "B"'), (1, "0xb", None)]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    contents = {
        "plain": "CONTRACT\n0xa\n0xa\n",
        "swapped": ",NAMES,CONTRACT\n7,Alpha,0xa\n",
        "wide": '\ufeffCONTRACT,NOTE,NOTE,NAMES\n0xa,"x\ny",,Alpha\n0xb,,,""\n',
        "broken": ",contract,NAMES\n0,0xa,Alpha\n",
    }
    paths = {name: str(tmp_path / f"{name}.csv") for name in contents}
    for name, text in contents.items():
        Path(paths[name]).write_text(text, encoding="utf-8")
    assert collect_sorted_rows(read_contract_list(spark, paths["plain"])) == [
        (0, "0xa"),
        (1, "0xa"),
    ]
    assert collect_sorted_rows(read_names(spark, paths["swapped"])) == [
        (7, "0xa", "Alpha")
    ]
    with pytest.raises(MissingColumnError, match="NAMES"):
        read_names(spark, paths["plain"])

    records, rejected_files = import_contract_files(
        spark, {"plain": paths.pop("plain")}, paths
    )
    assert rejected_files == {"broken": "CONTRACT"}
    assert collect_sorted_rows(records) == [
        ("plain", 0, "0xa", None),
        ("plain", 1, "0xa", None),
        ("swapped", 0, "0xa", "Alpha"),
        ("wide", 0, "0xa", "Alpha"),
        ("wide", 1, "0xb", None),
    ]


def test_rerun_overwrites_csv_file(spark, tmp_path):
    for n_rows in (3, 0, 2):
        df = spark.range(n_rows).selectExpr("id AS row_id", "id")
        path = write_csv_file(df, str(tmp_path), "a.csv")
        assert read_csv(spark, path, "row_id long, id long").count() == n_rows


def test_publish_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    source = tmp_path / "draft"
    target = tmp_path / "target"
    source.write_text("new")
    target.write_text("old")
    client = FileSystemClient(spark, str(tmp_path))
    real_fs = client._system
    client._system = SimpleNamespace(
        rename=lambda *_: False, getUri=real_fs.getUri, getConf=real_fs.getConf
    )
    client.publish_over(str(source), str(target))
    assert target.read_text() == "new"


def test_published_csv_is_readable_after_manual_edit(spark, tmp_path):
    df = spark.range(1).selectExpr("id AS row_id", "'Old' AS names")
    path = Path(write_csv_file(df, str(tmp_path), "names.csv"))
    path.write_text(path.read_text().replace("Old", "New"))
    assert collect_sorted_rows(
        read_csv(spark, str(path), "row_id long, names string")
    ) == [(0, "New")]


def test_csv_folder_is_sorted_and_never_overwritten(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40).selectExpr("39 - id AS row_id", "0.5D AS amount")
    parts = sorted(Path(write_csv_folder(df, str(tmp_path), "a.csv")).glob("part-*"))
    lines = [line for part in parts for line in part.read_text().splitlines()[1:]]
    assert len(parts) > 1
    assert lines == [f"{index},0.50000000000000000000" for index in range(40)]
    with pytest.raises(FileExistsError):
        write_csv_folder(df, str(tmp_path), "a.csv")


def test_materialize_writes_to_shared_folder(spark):
    folder = urlparse(shared_folder(spark)).path
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_iteration_store_deletes_previous_iteration(spark):
    iterations = IterationStore()
    first_df = iterations.store(spark.range(3))
    files = [Path(urlparse(path).path) for path in first_df.inputFiles()]
    second_df = iterations.store(first_df.selectExpr("id + 1 AS id"))
    assert not any(file.exists() for file in files)
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]


def test_caching_preserves_session_config(spark):
    with cached(spark.range(1)):
        assert spark.conf.get(ADAPT_CACHED_PLANS, None) is None


def mock_session_without_shared_dir(master):
    """Return a mock session, since a real session's settings are fixed at startup."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_shared_dir("yarn"))


def test_local_session_creates_and_reuses_shared_folder():
    session = mock_session_without_shared_dir("local[2]")
    folder = shared_folder(session)
    assert Path(folder).is_dir()
    assert shared_folder(session) == folder
