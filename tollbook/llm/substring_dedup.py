"""Remove long word sequences that occur more than once in the corpus.

Texts are factorized, relative Lempel-Ziv style, against indexed reference blocks. The corpus is
partitioned into blocks by content, so that a text is compared with exactly those blocks that can
contain a long factor of it:

1. A window's *anchor* is its minimizer (the smallest hash among its n-grams), so equal windows have
   equal anchors. Consecutive windows with the same anchor form an *excerpt*. Only hashes are
   shuffled in this step.
2. Excerpts whose anchor occurs once cannot contain a duplicate. The rest are deduplicated into
   *variants* by a second 64-bit hash, so a passage in a billion documents is factorized once.
3. A block holds all variants of its anchors. The repeated spans found in a variant are then removed
   from every occurrence of that variant.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, expr, split, struct

from tollbook.llm.arrays import concat_ranges, run_start_mask, rebatch_by_key
from tollbook.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
)
from tollbook.llm.relative_lz import ReferenceBlock
from tollbook.llm.spans import remove_spans, merge_spans
from tollbook.llm.words import WHITESPACE, RollingHashes, Words
from tollbook.skew import join_skewed, with_group_totals
from tollbook.sources.scratch import materialize

WINDOW_WORDS = 35
WINDOWS_PER_EXCERPT = 64
VARIANTS_PER_ANCHOR = 4096
VARIANT_KEY = ["anchor", "variant"]
VARIANT_SCHEMA = "anchor long, variant long"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    variants_per_anchor: int = VARIANTS_PER_ANCHOR,
) -> DataFrame:
    """Return each row's ``n_words``, repeated ``spans``, and ``text`` with those spans removed.

    Spans come from ``find_repeated_spans``. A text shorter than ``window`` is returned unchanged.
    Duplicate input rows produce duplicate output rows, and all their windows count as repeated.
    """
    return remove_spans(
        select_keyed_texts(docs),
        find_repeated_spans(docs, window, variants_per_anchor),
        WHITESPACE,
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    variants_per_anchor: int = VARIANTS_PER_ANCHOR,
) -> DataFrame:
    """Return the merged ``spans`` of repeated text for each document that has any.

    The spans cover every sequence of ``window`` words that also occurs at another position, in the
    same document or another. The first occurrence is included. Words are split on ASCII whitespace.

    An anchor with more than ``variants_per_anchor`` variants is too large for one block. Its
    windows are matched individually across all tasks instead, with the same result.
    """
    texts = select_keyed_texts(docs)
    occurrences = _find_candidate_excerpts(texts, window)
    variants = occurrences.groupBy(*VARIANT_KEY).agg(
        count("*").alias("n_places"),
        F.min(struct(*DOC_KEY, "start", "length")).alias("first"),
    )
    hot_anchor_agg = {"crowded": count("*") > variants_per_anchor}
    variants = materialize(
        with_group_totals(materialize(variants), ["anchor"], hot_anchor_agg)
    )

    blocks = _fetch_variant_texts(texts, variants.filter("NOT crowded")).repartition(
        "anchor"
    )
    block_matches = blocks.sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _factorize_variants(batches, window),
        f"{VARIANT_SCHEMA}, low long, high long",
    )
    matches = block_matches.unionByName(
        _find_duplicate_windows(
            _fetch_variant_texts(texts, variants.filter("crowded")), window
        )
    )

    span = expr("named_struct('start', start + low, 'end', start + high)")
    matches_by_doc = join_skewed(occurrences, matches, VARIANT_KEY).groupBy(*DOC_KEY)
    return merge_spans(matches_by_doc.agg(collect_set(span).alias("spans")))


def _find_candidate_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return the position and hashes of each excerpt whose anchor recurs within it or elsewhere."""
    schema = (
        f"{DOC_KEY_SCHEMA}, start int, length int, {VARIANT_SCHEMA}, n_sightings int"
    )
    excerpts = materialize(
        map_text_batches(texts, lambda batch: _extract_excerpts(batch, window), schema)
    )
    anchor_counts = excerpts.groupBy("anchor").agg(
        F.sum("n_sightings").alias("n_sightings")
    )
    repeated_anchors = materialize(
        anchor_counts.filter("n_sightings > 1").select("anchor")
    )
    return materialize(
        excerpts.drop("n_sightings").join(repeated_anchors, "anchor", "left_semi")
    )


def _extract_excerpts(batch: pa.RecordBatch, window: int) -> dict:
    words = Words(batch["text"], WHITESPACE)
    rolling_hashes = RollingHashes(words.hashes())
    ngram_size = (window + 2) // 3
    ngram_hashes = rolling_hashes.of(np.arange(len(words) - ngram_size + 1), ngram_size)
    starts, text_indices = words.windows(window)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]

    run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(text_indices))
    offsets_in_run = concat_ranges(0, np.diff(run_starts, append=len(starts)))
    first_windows = np.flatnonzero(offsets_in_run % WINDOWS_PER_EXCERPT == 0)
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    starts, text_indices, anchors = (
        starts[first_windows],
        text_indices[first_windows],
        anchors[first_windows],
    )

    n_ngrams = lengths - ngram_size + 1
    is_anchor = ngram_hashes[concat_ranges(starts, n_ngrams)] == np.repeat(
        anchors, n_ngrams
    )
    return {
        **{name: batch[name].take(text_indices) for name in DOC_KEY},
        "start": (starts - words.bounds[text_indices]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "anchor": anchors.view(np.int64),
        "variant": rolling_hashes.of(starts, lengths).view(np.int64),
        "n_sightings": np.add.reduceat(
            is_anchor, np.cumsum(n_ngrams) - n_ngrams, dtype=np.int32
        ),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fetch_variant_texts(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Read each variant's ``text`` from its first occurrence, joining words with single spaces."""

    def extract_variants(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], WHITESPACE)
        requests = batch["wanted"].flatten()
        text_starts = words.bounds[pc.list_parent_indices(batch["wanted"]).to_numpy()]
        starts, lengths = (
            requests.field(name).to_numpy() for name in ("start", "length")
        )
        passthrough_columns = {
            name: requests.field(name) for name in (*VARIANT_KEY, "n_places")
        }
        phrases = words.phrases(text_starts + starts, lengths)
        return {**passthrough_columns, "text": phrases.view(pa.large_string())}

    request = struct(*VARIANT_KEY, "n_places", "start", "length")
    requests_by_doc = variants.select(*VARIANT_KEY, "n_places", "first.*").groupBy(
        *DOC_KEY
    )
    source_docs = texts.join(
        requests_by_doc.agg(collect_list(request).alias("wanted")), DOC_KEY
    )
    return map_text_batches(
        source_docs.dropDuplicates(DOC_KEY),
        extract_variants,
        f"{VARIANT_SCHEMA}, n_places long, text string",
    )


def _factorize_variants(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        # One extra copy in the block represents all other occurrences of a variant.
        copies = batch["text"].filter(pc.greater(batch["n_places"], 1))
        block = ReferenceBlock(
            Words(pa.concat_arrays([batch["text"], copies]), WHITESPACE)
        )
        rows, starts, ends = block.repeats(np.arange(len(batch)), window)
        keys = {name: batch[name].take(rows) for name in VARIANT_KEY}
        yield pa.record_batch({**keys, "low": starts, "high": ends})


def _find_duplicate_windows(variants: DataFrame, window: int) -> DataFrame:
    """Find the windows of ``variants`` that occur more than once by grouping on their text."""
    window_text_sql = f"array_join(slice(words, at, {window}), ' ')"
    windows_sql = (
        f"transform(sequence(1, size(words) - {window - 1}), at -> {window_text_sql})"
    )
    windows = variants.withColumn("words", split("text", " ")).selectExpr(
        *VARIANT_KEY, "n_places", f"posexplode({windows_sql}) AS (low, run)"
    )
    duplicates = (
        windows.groupBy("run").agg(F.sum("n_places").alias("total")).filter("total > 1")
    )
    return join_skewed(windows, duplicates, ["run"], "left_semi").selectExpr(
        *VARIANT_KEY, "bigint(low) AS low", f"bigint(low + {window}) AS high"
    )
