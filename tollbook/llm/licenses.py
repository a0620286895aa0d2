"""Scan documents for license notices, with built-in expressions only.

A *block* is a paragraph: it ends at a blank line, or at a line break after a full stop, so a
notice that is wrapped over several lines stays whole. A block matches a template if it holds at
least a given share of the template's distinct words. Words are runs of ASCII letters, digits and
non-ASCII characters, with A to Z lowered.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tollbook.llm.corpus import select_keyed_texts
from tollbook.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tollbook.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.9
MAX_INDEX_WORDS = 2_000_000
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEMPLATES_TYPE = (
    "array<struct<template: int, label: string, wanted: array<string>, needed: int, "
    "prefix: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """One row per input row, with ``doc_id``, ``n_words`` and two sorted lists of findings.

    - ``mentions`` (``word``, ``label``): each place where the words of a phrase follow each other.
    - ``notices`` (``block``, ``template``, ``label``, ``containment``): each block that reaches
      ``threshold`` for one of the ``templates`` (label, text). Equally good templates all count.

    Words, blocks and templates count from 0. An empty text has no findings, a phrase or template
    without words matches nothing, and a repeated row gives a repeated result. The templates'
    index is broadcast, and is refused if it would hold over ``MAX_INDEX_WORDS`` words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    token_sets = [(label, set(_words(text))) for label, text in templates]
    vocabulary = sorted({token for _, tokens in token_sets for token in tokens})

    outlines = _tokenize_blocks(docs, vocabulary, phrases)
    blocks = outlines.select("row", posexplode("blocks").alias("block", "tokens"))
    notice = struct("block", "template", "label", "containment")
    matches = _containment_join(blocks, token_sets, threshold)
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return outlines.join(notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(LOWER_ASCII))


def _word_array_literal(words: Sequence[str]) -> Column:
    """A constant array of words, sent to the JVM as one string."""
    return F.split(lit(" ".join(words)), " ")


def _tokenize_blocks(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Read the texts once, and store of each block only the words that some template has."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    blocks = transform(
        F.split(lowered, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    split = (
        select_keyed_texts(docs)
        .withColumn("blocks", blocks)
        .withColumn("words", flatten("blocks"))
    )

    def relevant(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    none = array().cast("array<struct<word: long, label: string>>")
    mentions = [
        _find_mentions(_words(text), label)
        for text, label in phrases.items()
        if _words(text)
    ]
    outlines = split.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        sort_array(concat(none, *mentions)).alias("mentions"),
        transform("blocks", relevant).alias("blocks"),
    )
    return materialize(outlines.withColumn("row", monotonically_increasing_id()))


def _find_mentions(phrase: list[str], label: str) -> Column:
    def mention(word: Column, at: Column) -> Column:
        here = (word == phrase[0]) & (
            F.slice("words", at + 1, len(phrase)) == _word_array_literal(phrase)
        )
        return when(
            here, struct(at.cast("long").alias("word"), lit(label).alias("label"))
        )

    found = array_compact(transform("words", mention))
    return when(array_contains("words", phrase[0]), found).otherwise(array())


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, set[str]]], threshold: float
) -> DataFrame:
    """Pair blocks of ``tokens`` with the templates that they contain; a pair may come repeatedly.

    With both sides ordered rarest token first, a pair that shares ``needed`` tokens has its first
    common token before the last ``needed - 1`` of either side. Only those prefixes are joined.
    """
    order = _sort_by_frequency(
        blocks, {token for _, tokens in templates for token in tokens}
    )
    entries = _build_template_prefixes(templates, order, threshold)
    index = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(inline(from_json(lit(json.dumps(entries)), TEMPLATES_TYPE)))
        .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (wanted_at, token)")
    )

    fewest = min((entry["needed"] for entry in entries), default=1)
    indexed = sorted({token for entry in entries for token in entry["prefix"]})
    prefix = expr(f"slice(tokens, 1, size(tokens) - {fewest - 1})")
    probes = (
        blocks.filter(
            (size("tokens") >= fewest) & exists("tokens", lambda t: t.isin(indexed))
        )
        .withColumn("tokens", array_intersect(_word_array_literal(order), "tokens"))
        .select("*", posexplode(prefix).alias("at", "token"))
    )
    long_enough = expr("size(tokens) >= needed")
    early_enough = expr("least(size(tokens) - at, size(wanted) - wanted_at) >= needed")
    return (
        probes.join(broadcast(index), "token")
        .filter(long_enough & early_enough)
        .withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter("overlap >= needed")
        .withColumn("containment", col("overlap") / size("wanted"))
    )


def _sort_by_frequency(blocks: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words by the number of blocks that hold them; one count per such word."""
    tokens = blocks.select(explode("tokens").alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _build_template_prefixes(
    templates: list[tuple[str, set[str]]], order: list[str], threshold: float
) -> list[dict]:
    rank = {token: place for place, token in enumerate(order)}
    entries = []
    for number, (label, tokens) in enumerate(templates):
        if tokens:
            wanted = sorted(tokens, key=rank.get)
            needed = math.ceil(Fraction(str(threshold)) * len(wanted))
            entry = {
                "template": number,
                "label": label,
                "wanted": wanted,
                "needed": needed,
            }
            entries.append(entry | {"prefix": wanted[: len(wanted) - needed + 1]})
    if (
        sum(len(entry["prefix"]) * len(entry["wanted"]) for entry in entries)
        > MAX_INDEX_WORDS
    ):
        raise ValueError(
            "the templates are too many to broadcast; scan for them in portions"
        )
    return entries
