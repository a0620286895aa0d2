"""Tests for license scanning against a brute-force comparison of all block-template pairs."""

import random
import re

import pytest

from tests.llm.texts import (
    make_documents_df,
    normalize_rows,
    write_corpus,
    make_edge_case_rows,
    plain_words,
)
from tests.support.compare import collect_sorted_rows
from tollbook.llm import licenses
from tollbook.llm.licenses import scan_licenses
from tollbook.llm.queries import license_findings


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"t{n}" for n in range(25)]

    def generate_sentence(max_words):
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))
        )

    templates = [(f"l{n}", generate_sentence(14)) for n in range(12)] + [
        ("none", "...")
    ]
    rows = [
        (n, "\n\n".join(generate_sentence(40) for _ in range(3))) for n in range(60)
    ]
    rows += [rows[0], *make_edge_case_rows()]

    def reference_notices(text):
        for block_id, words in enumerate(
            map(plain_words, re.split(r"[.!?\n][ \t\r]*\n", text))
        ):
            for template_id, (label, template) in enumerate(templates[:-1]):
                template_words = set(plain_words(template))
                if (
                    containment := len(template_words.intersection(words))
                    / len(template_words)
                ) >= threshold:
                    yield block_id, template_id, label, containment

    expected = [
        (n, len(plain_words(text)), list(reference_notices(text)))
        for n, text in normalize_rows(rows)
    ]
    assert sum(len(notices) for *_, notices in expected) > 100
    actual = scan_licenses(
        make_documents_df(spark, rows), templates, threshold=threshold
    )
    assert collect_sorted_rows(actual, "doc_id", "n_words", "notices") == sorted(
        expected
    )


def test_detects_mentions_and_notices_of_real_licenses(spark, tmp_path):
    wrapped_notice = """# Redistribution and use in source and binary forms, with or without
    # modification, are allowed provided that the following conditions are met:"""
    texts = [
        "Intro.\nReleased under the MIT License.\nSee the mit-LICENSE, or the Apache\n\nlicense",
        wrapped_notice,
        "Released under the BSD License.\nsubmit license, MİT license, general public",
        "Licensed under CC BY-NC 4.0.\nAll rights reserved. GENERAL_PUBLIC_LICENSE",
        "All of it.\nRights.\nReserved.",
        None,
    ]
    findings = license_findings(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(findings.drop("n_notices")) == [
        (0, 14, 3, 4, 12, "apache,mit", "apache,mit", 1.0),
        (1, 21, 0, None, None, "", "bsd", 18 / 19),
        (2, 11, 0, None, None, "", "", 0.0),
        (3, 13, 1, 10, 10, "gpl", "all-rights-reserved,cc-by-nc,gpl", 1.0),
        (4, 5, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_license_definitions_produce_no_matches(spark):
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, "a b")]), [], {})
    ) == [(1, 2, [], [])]


def test_rejects_templates_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_INDEX_WORDS", 10)
    with pytest.raises(ValueError, match="too many"):
        scan_licenses(make_documents_df(spark, []))
