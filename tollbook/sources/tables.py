"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and is committed by renaming a numbered manifest into place.
The manifest lists the directories in that version. Nothing is overwritten, so concurrent readers
are unaffected and earlier versions stay readable. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    sort_array,
)
from pyspark.sql.types import StructType

from tollbook.blocks import BlockRange
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.lots import apply_in_buckets
from tollbook.skew import deduplicate, join_skewed, no_broadcast, filter_by_blocks
from tollbook.sources.files import FileSystemClient
from tollbook.sources.scratch import COMPRESSION

PARTITION = "part"
# A partition spread over more directories than this is compacted into one.
MAX_FOLDERS = 24
# Limit the block range predicates per scan, since each is evaluated against every row.
MAX_RANGES = 8


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    ``partition_by`` is an integer SQL expression. Files are sorted by ``order_by``. With
    ``total_order``, their key ranges also don't overlap, at the cost of a sampling pass.
    """

    schema: str
    partition_by: str | None = None
    order_by: Sequence[str] = ()
    total_order: bool = False


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version.

    ``folders`` maps each partition to its directories, or to the files retained after a merge.
    ``added`` lists the directories appended in this version, or is None if it replaced rows.
    ``notes`` holds lineage metadata recorded by the writer.
    """

    number: int = 0
    partition_by: str | None = None
    folders: dict[int, list[str]] = field(default_factory=dict)
    added: list[str] | None = None
    notes: dict = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        """Return all directories that this version references, in whole or in part."""
        return {_folder_of(path) for paths in self.folders.values() for path in paths}


@dataclass(frozen=True)
class BlockDistribution:
    """Bounds and largest gap of a set of blocks in one partition, including gaps to its edges."""

    partition: int
    low: int
    high: int
    widest_gap: int


class Table:
    """A versioned Parquet table that reads as empty until its first write.

    Writes select the table's columns from the input and drop the rest. They shuffle the input to
    match the layout, unless ``ranged`` indicates that it is already partitioned accordingly.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, layout: TableLayout
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self.layout = layout

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, to which all written rows are cast."""
        return StructType.fromDDL(self.layout.schema)

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.path)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the latest. Version 0 is the empty table."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return TableVersion(partition_by=self.layout.partition_by)
        manifest = json.loads(self._files.read_text(self._version_path(number)))
        if manifest["partition_by"] != self.layout.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}"
            )
        folders = {
            int(partition): paths for partition, paths in manifest["folders"].items()
        }
        return TableVersion(**{**manifest, "folders": folders})

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of an earlier ``version``."""
        folders = self.version(version).folders
        selected = folders if partitions is None else partitions
        return self._scan(
            [path for part in sorted(selected) for path in folders.get(part, [])]
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``, collecting only those to the driver."""
        partitions_df = df.selectExpr(self.layout.partition_by or "0").distinct()
        return [part for (part,) in partitions_df.collect()]

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the rows that can match ``df``, using partition pruning."""
        return self.read(self.partitions_of(df))

    def changed_since(self, version: int) -> list[int]:
        """Return the partitions modified after ``version``."""
        before = self.version(version).folders
        after = self.version().folders
        return sorted(
            part for part in before | after if before.get(part) != after.get(part)
        )

    def added_since(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``. Raise if any rows were replaced since."""
        appends = [
            self.version(n + 1).added for n in range(version, self._latest_number())
        ]
        if None in appends:
            raise ValueError(f"{self.path} was rewritten after version {version}")
        return self._scan([folder for added in appends for folder in added])

    def superseded_folders(self, keep_versions: int = 10) -> list[str]:
        """List directories unused by the last ``keep_versions`` versions, for retention cleanup."""
        latest = self.version().number
        oldest_retained = max(latest - keep_versions + 1, 0)
        old_folders = set().union(
            *(self.version(n).all_folders() for n in range(oldest_retained))
        )
        unreferenced = (
            old_folders - self.version(min(oldest_retained, latest)).all_folders()
        )
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def append(
        self,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        ranged: bool = False,
    ) -> None:
        """Append ``df``. ``audit`` receives the staged rows and can raise to abort the commit."""
        current = self.version()
        staged = self._write(df, ranged)
        if audit:
            audit(self._scan(list(staged.values())))
        if staged or current.number == 0:
            updated = {
                part: [*current.folders.get(part, []), path]
                for part, path in staged.items()
            }
            self._compact(
                self._commit(current, current.folders | updated, list(staged.values()))
            )

    def append_unseen(self, df: DataFrame, keys: list[str]) -> None:
        """Deduplicate ``df`` on ``keys`` and append only new keys, making loads idempotent."""
        new_df = deduplicate(df, keys)
        if self.version().folders:
            new_df = new_df.join(no_broadcast(self.read_near(df)), keys, "left_anti")
        self.append(new_df)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        notes: dict | None = None,
        ranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, with ``df``."""
        current = self.version()
        staged = self._write(df, ranged)
        retained = {}
        if partitions is not None:
            replaced = set(partitions)
            if unexpected := staged.keys() - replaced:
                raise ValueError(
                    f"{self.name}: rows fall in other partitions: {sorted(unexpected)}"
                )
            retained = {
                part: paths
                for part, paths in current.folders.items()
                if part not in replaced
            }
        self._commit(
            current,
            retained | {part: [path] for part, path in staged.items()},
            notes=notes,
        )

    def stale_files(self, stale: DataFrame) -> set[str]:
        """Return the files containing a row that matches ``stale`` on all its columns."""
        return _find_matching_files(self.read_near(stale), stale)

    def merge(
        self,
        df: DataFrame,
        stale: DataFrame,
        prepartitioned_df: DataFrame | None = None,
        files: set[str] | None = None,
    ) -> None:
        """Atomically delete the rows that match ``stale`` on all its columns and insert ``df``.

        Only the ``stale_files`` are rewritten, regardless of partition size. Pass them as ``files``
        if already known. ``prepartitioned_df`` is inserted in the same commit, without a shuffle.
        """
        current = self.version()
        matched_files = self.stale_files(stale) if files is None else files
        rewritten = self._rewrite(
            self._scan(sorted(matched_files)), stale, self._conform(df)
        )
        added = (
            {}
            if prepartitioned_df is None
            else self._write(prepartitioned_df, ranged=True)
        )
        if matched_files or rewritten or added:
            matched_folders = set(map(_folder_of, matched_files))
            folders = {
                part: self._without(paths, matched_files, matched_folders)
                for part, paths in current.folders.items()
            }
            for part, path in (*rewritten.items(), *added.items()):
                folders.setdefault(part, []).append(path)
            self._compact(
                self._commit(
                    current, {part: paths for part, paths in folders.items() if paths}
                )
            )

    def _rewrite(
        self, existing_df: DataFrame, stale: DataFrame, df: DataFrame
    ) -> dict[int, str]:
        return self._write(
            _filter_by_keys(existing_df, stale, "left_anti").unionByName(df)
        )

    def _without(
        self, paths: list[str], files: set[str], folders: set[str]
    ) -> list[str]:
        expanded = sorted(folders.intersection(paths))
        child_files = [file for folder in expanded for file in self._files_in(folder)]
        return [
            path
            for path in paths + child_files
            if path not in files and path not in expanded
        ]

    def _files_in(self, path: str) -> list[str]:
        """Expand a manifest path, either a directory or a single file, into its data files."""
        if path != _folder_of(path):
            return [path]
        return [
            f"{path}/{name}"
            for name in self._files.names(f"{self.path}/{path}", "part-")
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [f"NULL AS `{name}`" for name in self.schema.names]
            return self._conform(self.spark.range(0).selectExpr(*null_exprs)).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _write(self, df: DataFrame, ranged: bool = False) -> dict[int, str]:
        """Stage ``df`` without committing it and return each partition's new directory."""
        layout = self.layout
        folder = f"write-{uuid4().hex}"
        df = self._conform(df)
        target = f"{self.path}/{folder}"
        if layout.partition_by is None:
            df.write.parquet(target, compression=COMPRESSION)
            return {0: folder}
        df = df.withColumn(PARTITION, expr(layout.partition_by))
        if not ranged:
            # Both strategies split large partitions across tasks and coalesce small ones.
            if layout.total_order:
                df = unpack_hex_columns(packed(df).repartitionByRange(*layout.order_by))
            else:
                df = unpack_hex_columns(packed(df).hint("rebalance", PARTITION))
        sorted_df = df.sortWithinPartitions(PARTITION, *layout.order_by)
        sorted_df.write.partitionBy(PARTITION).parquet(target, compression=COMPRESSION)
        names = self._files.names(target, f"{PARTITION}=")
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _compact(self, current: TableVersion) -> None:
        """Compact partitions fragmented by small streaming appends, without changing any rows."""
        counts = {
            part: len(set(map(_folder_of, paths)))
            for part, paths in current.folders.items()
        }
        if fragmented := [
            part for part, n_folders in counts.items() if n_folders > MAX_FOLDERS
        ]:
            compacted = {
                part: [path]
                for part, path in self._write(self.read(fragmented)).items()
            }
            self._commit(current, current.folders | compacted, added=[])

    def _commit(
        self,
        base: TableVersion,
        folders: dict[int, list[str]],
        added: list[str] | None = None,
        notes: dict | None = None,
    ) -> TableVersion:
        version = TableVersion(
            base.number + 1, self.layout.partition_by, folders, added, notes or {}
        )
        staging_path = f"{self.path}/_versions/draft-{uuid4().hex}"
        self._files.write_text(staging_path, json.dumps(asdict(version)))
        self._files.publish(staging_path, self._version_path(version.number))
        return version

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, relying on consecutive numbering."""
        number, stride = 0, 1
        while stride:
            if self._files.exists(self._version_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


class BlockTable(Table):
    """A table partitioned into ranges of ``span`` blocks, each keyed by its first block number."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, layout: TableLayout, span: int
    ) -> None:
        partition_by = f"block_number - pmod(block_number, {span})"
        order_by = ("block_number", *layout.order_by)
        block_layout = TableLayout(
            layout.schema, partition_by, order_by, layout.total_order
        )
        super().__init__(spark, root, name, block_layout)
        self.span = span

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows between the minimum and maximum block of ``df`` in each partition.

        If there are more than ``MAX_RANGES`` ranges, only the largest gaps between them are skipped.
        """
        if not self.version().folders:
            return self.read()
        by_partition = df.groupBy(expr(self.layout.partition_by))
        spans = by_partition.agg(F.min("block_number"), F.max("block_number")).collect()
        return self._read_spans(spans)

    def scatter_of(self, blocks: DataFrame) -> list[BlockDistribution]:
        """Return per-partition statistics of ``blocks``, valid for any table with this ``span``."""
        non_null_df = blocks.filter("block_number IS NOT NULL")
        offsets = sort_array(collect_set(pmod("block_number", lit(self.span))))
        start = expr(self.layout.partition_by).alias("start")
        offsets_df = non_null_df.groupBy(start).agg(offsets.alias("offsets"))
        gaps = f"zip_with(array(-1) || offsets, offsets || array({self.span}), (a, b) -> b - a)"
        bounds = "start + array_min(offsets)", "start + array_max(offsets)"
        stats_df = offsets_df.selectExpr("start", *bounds, f"array_max({gaps})")
        return [BlockDistribution(*row) for row in stats_df.collect()]

    def read_listed(
        self, blocks: DataFrame, block_stats: list[BlockDistribution] | None = None
    ) -> DataFrame:
        """Read only the given distinct ``blocks``, reusing ``block_stats`` if provided."""
        pruned_df = (
            self.read_near(blocks)
            if block_stats is None
            else self._read_scattered(block_stats)
        )
        return filter_by_blocks(pruned_df, blocks)

    def stale_files(
        self, stale: DataFrame, block_stats: list[BlockDistribution] | None = None
    ) -> set[str]:
        """Return the files to rewrite, including all files of partitions dense in stale blocks.

        If whole blocks are stale and their gaps are smaller than a file's average block range,
        scanning the partition would read every row to exclude at most one narrow file.
        """
        folders = self.version().folders
        if stale.columns != ["block_number"] or not folders:
            return super().stale_files(stale)
        files_to_rewrite, sparse_stats = set(), []
        for stats in self.scatter_of(stale) if block_stats is None else block_stats:
            paths = folders.get(stats.partition, [])
            files = [file for path in paths for file in self._files_in(path)]
            if stats.widest_gap * (len(files) + 1) <= self.span:
                files_to_rewrite.update(files)
            elif files:
                sparse_stats.append(stats)
        if sparse_stats:
            files_to_rewrite |= _find_matching_files(
                self._read_scattered(sparse_stats), stale
            )
        return files_to_rewrite

    def read_blocks(self, blocks: BlockRange) -> DataFrame:
        """Read a block range, pruning other partitions before file listing."""
        folders = self.version().folders
        overlapping = [
            part for part in folders if blocks.first - self.span < part <= blocks.last
        ]
        return self.read(overlapping).filter(blocks.covers())

    def append_unseen(self, df: DataFrame, keys: list[str]) -> None:
        """Append new keys. An initial load keyed by block can deduplicate in the write shuffle."""
        if (
            "block_number" not in keys
            or self.layout.total_order
            or self.version().folders
        ):
            super().append_unseen(df, keys)
            return
        deduped_df = apply_in_buckets(
            packed(df),
            lambda bucketed_df: deduplicate(bucketed_df, keys),
            span=self.span,
        )
        self.append(unpack_hex_columns(deduped_df), ranged=True)

    def _read_scattered(self, block_stats: list[BlockDistribution]) -> DataFrame:
        return self._read_spans(
            [(stats.partition, stats.low, stats.high) for stats in block_stats]
        )

    def _read_spans(self, spans: list[tuple[int, int, int]]) -> DataFrame:
        ranges = _coalesce_ranges(sorted((low, high) for _, low, high in spans))
        predicate = " OR ".join(
            f"block_number BETWEEN {low} AND {high}" for low, high in ranges
        )
        return self.read([part for part, _, _ in spans]).filter(predicate or "false")

    def _rewrite(
        self, existing_df: DataFrame, stale: DataFrame, df: DataFrame
    ) -> dict[int, str]:
        """Rewrite files, shuffling only the new rows and the blocks that contain stale rows."""
        if "block_number" not in stale.columns or self.layout.total_order:
            return super()._rewrite(existing_df, stale, df)
        changed_df = packed(df)
        if len(stale.columns) > 1:
            retained_df = _filter_by_keys(
                packed(filter_by_blocks(existing_df, stale)), stale, "left_anti"
            )
            changed_df = changed_df.unionByName(retained_df)
        changed_df = changed_df.withColumn(PARTITION, expr(self.layout.partition_by))
        changed_df = unpack_hex_columns(changed_df.hint("rebalance", PARTITION)).drop(
            PARTITION
        )
        return self._write(
            filter_by_blocks(existing_df, stale, "left_anti").unionByName(changed_df),
            ranged=True,
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if keys_df.columns == ["block_number"]:
        return filter_by_blocks(df, keys_df, how)
    return join_skewed(df, keys_df, keys_df.columns, how)


def _find_matching_files(existing_df: DataFrame, stale: DataFrame) -> set[str]:
    file_col = regexp_extract(input_file_name(), ".*/(write-.*)", 1).alias("_file")
    matched_df = _filter_by_keys(
        existing_df.select(*stale.columns, file_col), stale, "left_semi"
    )
    return {path for (path,) in matched_df.select("_file").distinct().collect()}


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges across their smallest gaps until at most ``MAX_RANGES`` remain."""
    if len(ranges) <= MAX_RANGES:
        return ranges
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges)]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        ranges[0][0],
        *sorted(bound for gap in largest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _folder_of(path: str) -> str:
    return path.partition("/part-")[0]
