"""Shared document representation and helpers for processing text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from tollbook.llm.arrays import slice_by_size
from tollbook.sources.scratch import materialize

SLICE_BYTES = 2 << 20
# ``edition`` is a hash of the text. It distinguishes different texts that share the same id.
DOC_KEY = ["doc_id", "edition"]
DOC_KEY_SCHEMA = "doc_id long, edition int"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOC_KEY``, a non-null ``text`` and ``extra_cols``, dropping rows with a null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("edition"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the documents in ``excluded_keys`` and deduplicate the rest, keeping all columns.

    Duplicates are detected from the ids alone, so only their rows are shuffled for deduplication.
    """
    keyed_rows = select_keyed_texts(docs, struct("*").alias("row")).drop("text")
    filtered = keyed_rows.join(
        materialize(excluded_keys.select(*DOC_KEY)), DOC_KEY, "left_anti"
    )
    duplicate_ids = materialize(
        keyed_rows.groupBy("doc_id").count().filter("count > 1")
    )
    deduplicated = filtered.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        DOC_KEY
    )
    return (
        filtered.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` of text; an oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into size-bounded batches using ``text_slices``."""
    _use_system_memory_pool()
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over size-bounded batches; it must return the columns of ``schema`` by name."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in rebatch_by_text_size(batches, max_bytes)
        )

    return df.mapInArrow(apply, schema)


def apply_text_udf(func: Callable[[pa.Array], np.ndarray], result_type: str) -> Column:
    """Compute one number per row by applying ``func`` to ``text_or_empty`` in bounded slices."""

    def apply(texts: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        return pa.array(
            np.concatenate([func(texts[rows]) for rows in text_slices(texts)])
        )

    return arrow_udf(apply, result_type)(text_or_empty())


def _use_system_memory_pool() -> None:
    """Make Arrow share NumPy's allocator, so a worker does not retain the peaks of two heaps."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
