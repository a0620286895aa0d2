"""Labelled training samples and fold assignment for fitting and evaluating classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, octet_length, xxhash64

from tollbook.llm.corpus import DOC_KEY, select_keyed_texts
from tollbook.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size of a training sample."""

    max_rows: int
    max_bytes: int


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("int(max(int(label)) > 0) AS label"))


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Collect distinct, untruncated texts and their labels in a reproducible pseudorandom order.

    Labelled documents are selected in ``doc_id`` hash order until ``limit`` is reached.
    Selection uses only ids and sizes, so only the sampled texts are shuffled and collected.
    """
    texts = select_keyed_texts(docs)
    sizes = texts.select(*DOC_KEY, octet_length("text").alias("n_bytes")).distinct()
    sort_keys = [xxhash64("doc_id"), *DOC_KEY]
    selected = (
        sizes.filter(col("n_bytes") <= limit.max_bytes)
        .join(resolve_labels(labels), "doc_id")
        .orderBy(*sort_keys)
        .limit(limit.max_rows)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= limit.max_bytes)
    )
    rows = (
        texts.join(broadcast(materialize(selected)), DOC_KEY)
        .select("text", "label")
        .distinct()
    )
    sample = (
        rows.withColumn("order", xxhash64("text", "label")).toArrow().sort_by("order")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
