"""Score documents for toxicity and flag them using per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from tollbook.llm.corpus import select_keyed_texts, apply_text_udf
from tollbook.llm.labelled import SampleLimit, resolve_labels, collect_training_sample
from tollbook.llm.text_cnn import predict, train
from tollbook.skew import join_skewed
from tollbook.sources.scratch import materialize

DEFAULT_BOUND = SampleLimit(max_rows=10_000, max_bytes=32 << 20)
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
MIN_TOXIC_EXAMPLES = 5


def toxicity_score(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = DEFAULT_BOUND
) -> Column:
    """Train on ``labels`` (``doc_id``, ``label``); return the probability of label 1 as a column.

    The column depends only on ``text`` and works on any DataFrame that has it, without a shuffle.
    The network has a fixed size and is fitted on rows from ``collect_training_sample``, capped by
    ``sample_limit``.

    Identical texts get the same score, and empty texts score like texts with no predictive words.
    If there are no labelled documents, every score is 0.5.
    """
    network = docs.sparkSession.sparkContext.broadcast(
        train(*collect_training_sample(docs, labels, sample_limit))
    )

    def score(texts: pa.Array) -> np.ndarray:
        return predict(network.value, texts)

    return apply_text_udf(score, "double")


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 on all labelled ``scores`` for each ``lang``.

    Ties go to the threshold nearest ``default``, then to the higher one. Languages with fewer than
    ``MIN_TOXIC_EXAMPLES`` toxic examples are omitted. Only histograms are shuffled by language.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scores.join(resolve_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(count("*").alias("n"), F.sum("label").alias("n_toxic"))
    )
    threshold_counts = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr("sum(IF(step >= cut, n_toxic, 0)) AS caught"),
            expr("sum(IF(step >= cut, n, 0)) AS flagged"),
            expr("sum(n_toxic) AS toxic"),
        )
        .filter(col("toxic") >= MIN_TOXIC_EXAMPLES)
    )
    f1 = expr("2 * caught / (flagged + toxic)")
    ranking_key = struct(f1, -F.abs(col("threshold") - default), "threshold")
    return threshold_counts.groupBy("lang").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    sample_limit: SampleLimit = DEFAULT_BOUND,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each row.

    A null language, or one with too few toxic labels, uses the ``default`` threshold. Duplicate
    input rows produce duplicate output rows.
    """
    texts = select_keyed_texts(docs, col("lang").cast("string").alias("lang"))
    score = toxicity_score(docs, labels, sample_limit)
    scores = materialize(texts.select("doc_id", "lang", score.alias("score")))
    thresholds = materialize(tune_language_thresholds(scores, labels, default))
    threshold = coalesce("threshold", lit(default))
    return join_skewed(scores, thresholds, ["lang"], "left").select(
        *scores.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )
