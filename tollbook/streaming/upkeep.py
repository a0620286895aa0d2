"""Shared helpers for starting streaming queries and incrementally updating derived tables.

Duplicates and late rows can arrive days apart, and none may be dropped as too late, so a watermark
could never evict streaming aggregation state. The jobs store their state in tables instead. Each
micro-batch first appends its new rows to a fact table, scanning only the block ranges it affects.
The result table is then updated incrementally from the last fact table version it processed.
Both steps are idempotent, so a job can resume after stopping at any point.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tollbook.session import cached
from tollbook.sources.feeds import FeedStreams
from tollbook.sources.tables import Table
from tollbook.sources.warehouse import Warehouse

INPUT = "_input"
WEEK_SECONDS = 7 * 24 * 3600


def follow(
    feeds: FeedStreams,
    warehouse: Warehouse,
    job_name: str,
    input_streams: Sequence[DataFrame],
    process_batch: Callable[..., None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, one DataFrame per input.

    The inputs are unioned into one query, so the job's tables have a single writer. The checkpoint
    is stored in the warehouse under ``job_name``.
    """
    input_columns = [df.columns for df in input_streams]
    tagged_streams = (
        df.withColumn(INPUT, lit(index)) for index, df in enumerate(input_streams)
    )
    combined_stream = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams
    )

    def dispatch_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            process_batch(
                *(
                    batch_df.filter(col(INPUT) == i).select(c)
                    for i, c in enumerate(input_columns)
                )
            )

    trigger = (
        {"processingTime": feeds.interval} if feeds.interval else {"availableNow": True}
    )
    writer = combined_stream.writeStream.foreachBatch(dispatch_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job_name}"
    ).start()


def refresh_changed_partitions(
    target: Table, sources: Sequence[Table], transform: Callable[..., DataFrame]
) -> None:
    """Recompute the partitions of ``target`` that changed in any of ``sources``.

    All tables must share the same partitioning. ``transform`` receives one DataFrame per source,
    containing those partitions.
    """
    processed_versions = target.version().notes
    latest_versions = {source.name: source.version().number for source in sources}
    partitions = set().union(
        *(
            source.changed_since(processed_versions.get(source.name, 0))
            for source in sources
        )
    )
    if partitions:
        target.replace(
            transform(*(source.read(partitions) for source in sources)),
            partitions,
            latest_versions,
        )


def merge_new_facts(
    target: Table,
    fact_table: Table,
    get_affected_partitions: Callable[[DataFrame], Collection[int]],
    merge_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge new rows from the append-only ``fact_table`` into ``target`` exactly once.

    ``get_affected_partitions`` returns the partitions of ``target`` that the new rows can affect.
    ``merge_rows`` receives the existing rows of those partitions and the new rows, and its result
    overwrites the partitions.
    """
    processed_version = target.version().notes.get(fact_table.name, 0)
    latest_version = fact_table.version().number
    if latest_version > processed_version:
        new_rows = fact_table.added_since(processed_version)
        partitions = get_affected_partitions(new_rows)
        target.replace(
            merge_rows(target.read(partitions), new_rows),
            partitions,
            {fact_table.name: latest_version},
        )


def weekly_partition_expr(timestamp_col: str) -> str:
    """Return a SQL expression that buckets a timestamp column into weekly partitions."""
    return f"unix_seconds({timestamp_col}) div {WEEK_SECONDS}"
