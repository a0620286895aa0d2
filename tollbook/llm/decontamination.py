"""Find and remove passages in training documents that overlap with a benchmark.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each task
builds an FM-index over one shard of its documents at a time and searches it for the benchmark's
phrases, so no text is shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    sort_array,
)

from tollbook.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    sorted_unique,
)
from tollbook.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
    text_or_empty,
)
from tollbook.llm.fm_index import NO_SYMBOL, FMIndex
from tollbook.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from tollbook.llm.words import NON_ALPHANUMERICS, Words
from tollbook.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_CHARS = 4 << 20
# In a shard's index, symbol 1 ends a document and 2 represents any out-of-vocabulary word.
END_OF_DOCUMENT, ABSENT_WORD, FIRST_WORD = 1, 2, 3
HITS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_words long, spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``n_words``, merged ``spans`` and sorted matching ``item_ids``.

    A phrase is any ``window`` consecutive words of an item (``item_id``, ``text``), or all words
    of a shorter item. The spans cover every occurrence of every phrase. The benchmark is broadcast
    in blocks of up to ``block_chars`` characters plus one item, and each block costs one pass over
    the documents.

    An item with no words matches nothing. An item with a null id is searched for but omitted from
    ``item_ids``. Duplicate documents and items count once.
    """
    texts = select_keyed_texts(docs)

    def search_block(items: list[Row]) -> DataFrame:
        block = docs.sparkSession.sparkContext.broadcast(
            _build_phrase_block(items, window)
        )
        hits = map_text_batches(
            texts,
            lambda shard: _search_shard(shard, **block.value),
            HITS_SCHEMA,
            shard_bytes,
        )
        materialized_hits = materialize(hits)
        block.destroy()
        return materialized_hits

    block_hits = reduce(
        DataFrame.union, map(search_block, _iter_item_blocks(benchmark, block_chars))
    )
    doc_hits = block_hits.groupBy(*DOC_KEY, "n_words").agg(
        flatten(collect_set("spans")).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return merge_spans(doc_hits).withColumn("item_ids", array_compact("item_ids"))


def remove_contamination(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each row's ``text``."""
    return remove_spans(
        select_keyed_texts(docs), hits.filter("size(spans) > 0"), NON_ALPHANUMERICS
    )


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield benchmark items in size-bounded blocks, or one empty block if there are no items."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    block, n_chars = [], 0
    for item in items.toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text) + 1
    yield block


def _build_phrase_block(items: list[Row], window: int) -> dict:
    """Encode the distinct ``phrases`` as rows of ``vocabulary`` indices, with their item ids."""
    words = Words(
        pa.array([item.text for item in items], pa.string()), NON_ALPHANUMERICS, True
    )
    phrase_counts = np.where(
        words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
    )
    item_indices = parent_row_indices(phrase_counts)
    positions = concat_ranges(words.bounds[:-1], phrase_counts)[:, None] + np.arange(
        window
    )
    in_bounds = positions < words.bounds[item_indices + 1, None]
    ngrams = np.where(in_bounds, words.ids[positions * in_bounds], NO_SYMBOL)

    phrases, phrase_indices = np.unique(ngrams, axis=0, return_inverse=True)
    phrase_indices, item_indices = _distinct_pairs(phrase_indices, item_indices)
    item_ids = pa.array([item.item_id for item in items], pa.string())
    sources = build_list_array(
        item_ids.take(item_indices), phrase_indices, len(phrases)
    )
    return {"vocabulary": words.vocabulary, "phrases": phrases, "sources": sources}


def _search_shard(
    shard: pa.RecordBatch,
    vocabulary: pa.Array,
    phrases: np.ndarray,
    sources: pa.ListArray,
) -> dict:
    words = Words(shard["text"], NON_ALPHANUMERICS, fold_case=True)
    text = np.insert(words.ids + FIRST_WORD, words.bounds[1:], END_OF_DOCUMENT)
    index = FMIndex(text, len(words.vocabulary) + FIRST_WORD)

    symbols = pc.add(pc.index_in(vocabulary, words.vocabulary), FIRST_WORD).fill_null(
        ABSENT_WORD
    )
    first_rows, counts = index.search(np.append(symbols.to_numpy(), NO_SYMBOL)[phrases])
    starts = index.locate(concat_ranges(first_rows, counts))
    phrase_indices = parent_row_indices(counts)
    ends = starts + (phrases != NO_SYMBOL).sum(axis=1)[phrase_indices]

    doc_starts = lengths_to_offsets(words.counts + 1)
    doc_indices, matched_phrases = _distinct_pairs(
        np.searchsorted(doc_starts, starts, "right") - 1, phrase_indices
    )
    matched_items = sources.take(matched_phrases)
    encoded_ids = matched_items.flatten().dictionary_encode(null_encoding="encode")
    doc_indices, id_codes = _distinct_pairs(
        doc_indices[pc.list_parent_indices(matched_items).to_numpy()],
        encoded_ids.indices.to_numpy(),
    )
    return {
        **{name: shard[name] for name in DOC_KEY},
        "n_words": words.counts,
        "spans": _merge_match_spans(starts, ends, doc_starts),
        "item_ids": build_list_array(
            encoded_ids.dictionary.take(id_codes), doc_indices, len(shard)
        ),
    }


def _merge_match_spans(
    starts: np.ndarray, ends: np.ndarray, doc_starts: np.ndarray
) -> pa.Array:
    """Merge a shard's overlapping or adjacent matches into a list of spans per document."""
    size = doc_starts[-1]
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    starts, ends = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    bounds = [starts - doc_starts[doc_indices], ends - doc_starts[doc_indices]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return build_list_array(spans, doc_indices, len(doc_starts) - 1)


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_unique(major.astype(np.int64) << 32 | minor), 1 << 32)
