"""Word spans within a document, as zero-based, half-open ``[start, end)`` intervals."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    sort_array,
    struct,
    zip_with,
)

from tollbook.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, map_text_batches
from tollbook.llm.words import Words

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(df: DataFrame) -> DataFrame:
    """Sort each row's ``spans`` and merge overlapping or adjacent ones.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    starts, ends = col("_starts"), col("_ends")
    merged_starts = F.filter(
        starts, lambda start, i: start > coalesce(get(ends, i - 1), start - 1)
    )
    merged_ends = F.filter(
        ends, lambda end, i: end < coalesce(get(starts, i + 1), end + 1)
    )
    merged_spans = zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )
    boundary_cols = {
        "_starts": sort_array("spans.start"),
        "_ends": sort_array("spans.end"),
    }
    return (
        df.withColumns(boundary_cols)
        .withColumn("spans", merged_spans)
        .drop(*boundary_cols)
    )


def covered_word_count() -> Column:
    """Count the words covered by a row's merged ``spans``."""
    return expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")


def remove_spans(texts: DataFrame, spans: DataFrame, separators: bytes) -> DataFrame:
    """Remove merged ``spans`` from ``texts``, the output of ``select_keyed_texts``.

    The result also includes ``spans`` and the original word count, ``n_words``. Case, punctuation
    and line breaks are preserved in the remaining text.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], separators)
        starts, ends = (
            bounds.to_numpy() for bounds in batch["spans"].flatten().flatten()
        )
        remaining_text = words.without(
            pc.list_parent_indices(batch["spans"]).to_numpy(), starts, ends
        )
        passthrough_cols = {name: batch[name] for name in (*DOC_KEY, "spans")}
        return {
            **passthrough_cols,
            "n_words": words.counts,
            "text": remaining_text.view(pa.large_string()),
        }

    with_spans = texts.join(spans.select(*DOC_KEY, "spans"), DOC_KEY, "left")
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array()).cast(SPANS_TYPE)
    )
    schema = f"{DOC_KEY_SCHEMA}, spans {SPANS_TYPE}, n_words long, text string"
    return map_text_batches(with_spans, remove_from_batch, schema)
