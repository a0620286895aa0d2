"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, xxhash64

from tollbook.llm.arrays import (
    parent_row_indices,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from tollbook.llm.bit_planes import find_pairs_within_radius
from tollbook.llm.components import LINK_SCHEMA, UnionFind, find_component_roots
from tollbook.llm.corpus import DOC_KEY, select_keyed_texts, apply_text_udf
from tollbook.llm.words import WHITESPACE, Words
from tollbook.skew import join_skewed
from tollbook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
SLICE_SIZE = 4096


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column as a signed long.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates, so ties give 0. A text shorter
    than a shingle is treated as one shingle, and a text without words has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``.

    See ``simhash`` and ``group_fingerprints``. Texts without words are linked like any others.
    Duplicate rows produce duplicate results, and sharing a ``doc_id`` does not by itself link rows.
    """
    fingerprinted = select_keyed_texts(docs).select(
        *DOC_KEY, simhash(shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprinted), max_distance, slice_size)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The search is
    exact. Fingerprints are deduplicated first, so duplicates add no search cost.
    """
    deduplicated = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tiles = _assign_tiles(deduplicated.select("fingerprint"), max_distance, slice_size)
    links = tiles.mapInArrow(
        lambda batches: _link_similar_fingerprints(batches, max_distance), LINK_SCHEMA
    )
    roots = find_component_roots(links).withColumnRenamed("node", "fingerprint")

    with_roots = deduplicated.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_skewed(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_skewed(df, assignments, ["fingerprint"]).select(
        *df.columns, "component_id"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts, WHITESPACE, fold_case=True)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_idx = parent_row_indices(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(starts), SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + SHINGLES_PER_BATCH)
        shingles = words.phrases(
            starts[batch_slice], widths[text_idx[batch_slice]]
        ).to_numpy(False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        _accumulate_bit_counts(bit_counts, text_idx[batch_slice], hashes)
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return majority_bits.view("<i8").ravel()


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_idx: np.ndarray, hashes: np.ndarray
) -> None:
    """Add the set bits of ``hashes`` to ``bit_counts`` in place, per text and bit position.

    Each 64-bit sum packs eight one-byte counters, so at most 255 hashes are summed at a time.
    """
    chunk_starts = np.union1d(
        np.flatnonzero(run_start_mask(text_idx)), np.arange(0, len(hashes), 255)
    )
    byte_lsb_mask = np.uint64(0x0101010101010101)
    packed_sums = [
        np.add.reduceat(hashes >> bit & byte_lsb_mask, chunk_starts) for bit in range(8)
    ]
    chunk_counts = np.stack(
        [total.view(np.uint8) for total in packed_sums], axis=1
    ).reshape(-1, 64)
    first_chunks = np.flatnonzero(run_start_mask(text_idx[chunk_starts]))
    bit_counts[text_idx[chunk_starts[first_chunks]]] += np.add.reduceat(
        chunk_counts, first_chunks, dtype=np.int64
    )


def _key_masks(max_distance: int) -> list[int]:
    """Return a bucket key mask for each pair of the ``max_distance + 2`` disjoint bit bands.

    Fingerprints within ``max_distance`` of each other must agree on at least two bands.
    """
    n_bands = max_distance + 2
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return (
        np.array([a | b for a, b in combinations(band_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Assign fingerprints to bounded-size tiles so that every near-duplicate pair shares a tile.

    A bucket holds the fingerprints that are equal under one mask. Oversized buckets are
    hash-partitioned into slices of about ``slice_size``, and each pair of slices forms a tile.
    """
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
        for mask in _key_masks(max_distance)
    ]
    bucketed = fingerprints.withColumn("bucket", explode(array(*bucket_keys)))
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = candidate_buckets.selectExpr(
        "bucket", f"ceil(count / {slice_size}) AS n_slices"
    )
    tiles = (
        join_skewed(bucketed, candidate_buckets, ["bucket"])
        .withColumn("own", expr("pmod(xxhash64(fingerprint), n_slices)"))
        .withColumn("other", expr("explode(sequence(0, n_slices - 1))"))
        .withColumn(
            "tile", expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
    )
    return (
        tiles.select("tile", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _link_similar_fingerprints(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare within tiles, emitting one link per fingerprint instead of all matching pairs."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = np.searchsorted(tiles, tiles, "right")
        union_find = UnionFind(fingerprints)
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), tile_ends, max_distance
        ):
            union_find.unite(left, right)
        yield union_find.links()
