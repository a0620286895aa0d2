"""Read the raw feeds of one chain in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tollbook.blocks import NO_BLOCKS, BlockRange
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.lots import apply_in_buckets
from tollbook.skew import BUCKET, deduplicate
from tollbook.sources.schemas import CALL_KEY, FEED_SCHEMAS, PRUNED_UPDATES_SCHEMA

FILES_PER_BATCH = 1000
FLAT_RESOURCE_COLUMNS = (
    "execution_resources.n_steps AS n_steps",
    "execution_resources.builtin_instance_counter AS builtins",
)
STAGED_COLUMNS = ("tx_hash", "trace_type", "caller", "contract", "function", "steps")
FLAT_UPDATE_COLUMNS = (
    "block_number",
    "fetched_at",
    "state_diff.storage_diffs",
    "error",
)


def select_stage_columns(traces: DataFrame) -> DataFrame:
    """Select the trace columns stored in the steps staging table."""
    return traces.select(*CALL_KEY, *STAGED_COLUMNS)


def stage_calls(traces: DataFrame) -> DataFrame:
    """The ``stage_columns`` of each call, partitioned by call so that a join need not move them.

    They travel as one value. A use that needs only some then shares the shuffle, where it would
    otherwise scan the feed again. Calls that lie in lots stay there.
    """
    keys = [BUCKET, *CALL_KEY] if BUCKET in traces.columns else CALL_KEY
    nested = traces.select(*keys, struct(*STAGED_COLUMNS).alias("staged"))
    return deduplicate(nested, CALL_KEY).select(*keys, "staged.*")


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Return one row per transaction hash."""
    return deduplicate(df, ["tx_hash"])


@dataclass(frozen=True)
class Feeds:
    """Reader for the feeds under ``root``, each a Parquet file or folder named ``<feed>.parquet``.

    Feeds have at-least-once delivery. ``traces``, ``transaction_rows`` and ``state_updates``
    keep duplicates so that jobs can filter before paying the cost of deduplication;
    ``calls`` and ``transactions`` are deduplicated.
    """

    spark: SparkSession
    root: str
    chain: str = "mainnet"
    blocks: BlockRange | None = None

    def within(self, blocks: BlockRange) -> Feeds:
        """Return a copy of this reader with scans limited to ``blocks``."""
        return replace(self, blocks=blocks)

    def raw(self, feed: str, schema: str | None = None) -> DataFrame:
        """Read an unfiltered feed, including all chains, blocks and duplicates."""
        reader = self.spark.read.schema(schema or FEED_SCHEMAS[feed])
        return reader.parquet(f"{self.root}/{feed}.parquet")

    def read(self, feed: str, schema: str | None = None) -> DataFrame:
        """Read a feed, filtering by chain and block range where those columns exist."""
        df = self.raw(feed, schema)
        columns = df.columns
        if "chain_id" in columns:
            df = df.filter(col("chain_id") == self.chain)
        if self.blocks is not None and "block_number" in columns:
            df = df.filter(self.blocks.covers())
        return df

    def traces(self) -> DataFrame:
        """Read traces with flattened ``n_steps``, ``builtins`` and ``steps`` (0 for null)."""
        steps_expr = "coalesce(execution_resources.n_steps, 0) AS steps"
        # Joins would infer this filter for only some consumers, which prevents shuffle reuse.
        filtered = self.read("traces").filter(
            "block_number IS NOT NULL AND trace_id IS NOT NULL"
        )
        flattened = filtered.selectExpr("*", *FLAT_RESOURCE_COLUMNS, steps_expr)
        return flattened.drop("chain_id", "execution_resources")

    def calls(self, *columns: str) -> DataFrame:
        """Return one row per call, with its key and the given columns of ``traces``."""
        return self.traces().select(*CALL_KEY, *columns).distinct()

    def packed_calls(self, *columns: str) -> DataFrame:
        """``calls`` with ``packed`` columns, partitioned by call as ``stage_calls`` are."""
        nested = packed(self.traces()).select(
            *CALL_KEY, struct(*columns).alias("named")
        )
        return deduplicate(nested, CALL_KEY).select(*CALL_KEY, "named.*")

    def gathered_calls(self, *columns: str) -> DataFrame:
        """Return ``calls``, deduplicated within buckets.

        Only the columns used downstream are shuffled, in packed form.
        """
        df = packed(self.traces().select(*CALL_KEY, *columns))
        return unpack_hex_columns(
            apply_in_buckets(df, lambda bucketed: deduplicate(bucketed, CALL_KEY))
        )

    def transaction_rows(self) -> DataFrame:
        """Read transaction rows with resources flattened into ``n_steps`` and ``builtins``."""
        flattened = self.read("chain_transactions").selectExpr(
            "*", *FLAT_RESOURCE_COLUMNS
        )
        return flattened.drop("chain_id", "execution_resources")

    def transactions(self) -> DataFrame:
        """Return deduplicated ``transaction_rows``."""
        return deduplicate_transactions(self.transaction_rows())

    def state_updates(self) -> DataFrame:
        """Read node responses, including failures, with ``storage_diffs`` as a top-level column."""
        return self.read("state_updates").selectExpr(*FLAT_UPDATE_COLUMNS)

    def update_outlines(self) -> DataFrame:
        """Read ``state_updates`` with storage keys pruned, for jobs that only count entries."""
        return self.read("state_updates", PRUNED_UPDATES_SCHEMA).selectExpr(
            *FLAT_UPDATE_COLUMNS
        )

    def headers(self) -> DataFrame:
        """Read block headers, one row per block produced by the chain."""
        return self.read("block_headers")

    def extent(self, *feeds: str) -> BlockRange:
        """Return the range from the lowest to the highest block in the given feeds."""
        block_numbers = reduce(
            DataFrame.union, (self.read(f).select("block_number") for f in feeds)
        )
        first, last = block_numbers.agg(
            F.min("block_number"), F.max("block_number")
        ).first()
        return NO_BLOCKS if first is None else BlockRange(first, last)


@dataclass(frozen=True)
class FeedStreams(Feeds):
    """Streaming reader that picks up feed files as they arrive.

    With ``interval`` (such as ``"1 minute"``), a job polls until stopped; otherwise it processes
    the available files and exits. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def raw(self, feed: str, schema: str | None = None) -> DataFrame:
        """Read an unfiltered feed as a file stream."""
        reader = self.spark.readStream.schema(schema or FEED_SCHEMAS[feed])
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream accepts a plain path only for a folder; a glob also matches a single file.
        return reader.parquet(f"{self.root}/{{{feed}.parquet}}")
