"""Tests for the quality and toxicity classifiers: optimisers, held-out accuracy and leakage."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    write_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm import text_cnn
from tollbook.llm.corpus import read_table
from tollbook.llm.labelled import SampleLimit, collect_training_sample
from tollbook.llm.nbsvm import fit_linear_svm, log_count_ratios
from tollbook.llm.quality import quality_score
from tollbook.llm.queries import document_quality, document_toxicity
from tollbook.llm.toxicity import flag_toxic, tune_language_thresholds, toxicity_score


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_log_count_ratio_sign_matches_feature_class():
    examples = [np.array(features) for features in ([0, 2], [0, 2], [1, 2], [1, 2])]
    pos_only, neg_only, shared, unseen = log_count_ratios(
        examples, np.array([1, 1, 0, 0]), 4
    )
    assert pos_only == -neg_only > 0 == shared == unseen


def test_coordinate_descent_finds_maximum_margin():
    vectors = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -3.0)]
    weights, bias = fit_linear_svm(
        vectors, np.array([1, 1, -1, -1]), 1, cost=100, gap=1e-6
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([generate_text(n, 30 + 60 * n) for n in range(4)])
    labels = np.array([0, 1, 1, 0])
    network = text_cnn.init_network(np.zeros((2, text_cnn.N_BUCKETS)), rng)
    network["embeddings"] = rng.normal(size=network["embeddings"].shape)
    network["filters"] = network["filters"].astype(float)
    network["output"] = rng.normal(0, 0.05, network["output"].shape)
    passages = text_cnn.Passages(texts)
    word_grads, layer_grads = text_cnn.compute_gradients(network, passages, labels)

    def estimate_gradient(name, index):
        losses = []
        for step in (1e-6, -1e-6):
            network[name][index] += step
            probs = text_cnn.predict(network, texts)
            network[name][index] -= step
            losses.append(-np.log(np.where(labels, probs, 1 - probs)).mean())
        return (losses[0] - losses[1]) / 2e-6

    for name, index in [
        ("filters", (2, 3, 20)),
        ("thresholds", 5),
        ("output", 30),
        ("bias", 0),
    ]:
        assert layer_grads[name][index] == pytest.approx(
            estimate_gradient(name, index), rel=1e-3
        )
    word_index = np.abs(word_grads[:, 1]).argmax()
    expected = estimate_gradient("embeddings", (passages.buckets[0, word_index], 1))
    assert word_grads[word_index, 1] == pytest.approx(expected, rel=1e-3)


def test_wide_filters_learn_word_order():
    def make_example(n):
        bigram = "shut up" if n % 2 else "up shut"
        return f"{generate_text(n, 10, 30)} {bigram} {generate_text(-n, 10, 30)}"

    texts = pa.array(map(make_example, range(500)))
    labels = np.arange(500) % 2
    network = text_cnn.train(texts[:400], labels[:400])
    assert (
        (text_cnn.predict(network, texts[400:]) > 0.5) == labels[400:]
    ).mean() >= 0.95


@pytest.mark.parametrize(
    ("query", "column", "threshold", "rare_class", "recall"),
    [
        (document_quality, "quality", 0.3, 0, 0.9),
        (document_toxicity, "toxic", 0.7, 1, 0.85),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, column, threshold, rare_class, recall
):
    large_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = (
        query(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(rows.predicted) == list(rows.score >= threshold)
    test_rows = rows[rows.held_out]
    is_correct = test_rows.predicted == test_rows[column]
    is_rare = test_rows[column] == rare_class
    assert is_correct[is_rare].mean() >= recall
    assert is_correct[~is_rare].mean() >= 0.99


@pytest.mark.parametrize(
    ("query", "n_folds", "held_out"),
    [(document_quality, 5, 0), (document_toxicity, 3, 1)],
)
def test_held_out_labels_and_languages_do_not_leak_into_scores(
    spark, tmp_path_factory, query, n_folds, held_out
):
    held_out_mask = [
        zlib.crc32(str(n).encode()) % n_folds == held_out for n in range(60)
    ]

    def compute_scores(lang, flip_labels):
        docs = [
            (n, generate_text(n, 20) + " marked" * (n % 2), lang) for n in range(60)
        ]
        labels = [
            (n, *[n % 2 ^ (flip_labels and held_out_mask[n])] * 2) for n in range(60)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted_rows(
            query(spark, corpus_dir), "doc_id", "held_out", "score"
        )

    baseline = compute_scores("en", flip_labels=False)
    assert [is_held_out for _, is_held_out, _ in baseline] == held_out_mask
    assert compute_scores(None, flip_labels=True) == baseline


@pytest.mark.parametrize("learn", [quality_score, toxicity_score])
@pytest.mark.parametrize("n_classes", [0, 1, 2])
def test_edge_case_rows_and_labels_produce_valid_scores(spark, learn, n_classes):
    rows = [(1, "same"), (1, "same"), *make_edge_case_rows()]
    labels = [(n, n % n_classes) for n, _ in normalize_rows(rows) if n_classes]
    labels += [(None, 1), (1, None), (77, 1)]
    docs = make_documents_df(spark, rows)
    scored = collect_sorted_rows(
        docs.select("text", learn(docs, make_labels_df(spark, labels)))
    )
    assert len(scored) == len(rows)
    assert all(0 <= score <= 1 if n_classes else score == 0.5 for _, score in scored)
    assert (
        len({round(score, 9) for text, score in scored if not (text or "").strip()})
        == 1
    )


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, f"{n:010}") for n in range(50)] + [(50, "too long " * 99)]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(n, n % 2) for n, _ in rows])
    for limit, expected_size in [(SampleLimit(7, 500), 7), (SampleLimit(40, 125), 12)]:
        texts, sampled_labels = collect_training_sample(docs, labels, limit)
        assert [int(text) % 2 for text in texts.to_pylist()] == list(sampled_labels)
        assert len(texts) == expected_size


def test_tuned_thresholds_separate_labels_per_language(spark):
    rng, rows = random.Random(0), []
    for lang, max_clean_score, n_toxic in [
        ("low", 0.195, 9),
        ("high", 0.845, 9),
        ("rare", 0.1, 2),
    ]:
        rows += [
            (lang, max_clean_score, 0),
            *((lang, rng.random() * 0.1, 0) for _ in range(20)),
        ]
        rows += [(lang, max_clean_score + 0.06, 1)] * n_toxic
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, label int"
    )
    thresholds = tune_language_thresholds(df.drop("label"), df)
    assert collect_sorted_rows(thresholds) == [("high", 0.85), ("low", 0.25)]


def test_null_language_uses_default_threshold(spark):
    rows = [(1, "a"), (1, "a"), *make_edge_case_rows()]
    flags = flag_toxic(
        make_documents_df(spark, rows), make_labels_df(spark, []), default=0.4
    )
    summary = flags.groupBy("lang", "threshold", "flagged").agg(count("*"))
    assert collect_sorted_rows(summary) == [
        (None, 0.4, True, len(normalize_rows(rows)))
    ]
