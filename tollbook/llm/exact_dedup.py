"""Exact deduplication: group documents whose texts are identical, ignoring ASCII whitespace.

A text's fingerprint is its length and the polynomial hashes of its bytes, modulo two primes.
Since ``hash(a + b) = hash(a) + base ** len(a) * hash(b)``, chunks can be hashed in any task and
order, shifted by their offsets and summed. Fingerprints only identify candidate duplicates, which
are then verified byte for byte.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    struct,
)

from tollbook.llm.arrays import to_flat_bytes
from tollbook.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from tollbook.llm.words import WHITESPACE
from tollbook.skew import join_skewed, with_group_totals
from tollbook.sources.scratch import materialize

CHUNK_BYTES = 1 << 16
# Sums over a chunk of this size still fit in 64 bits.
MAX_CHUNK_BYTES = 1 << 24
# The base and the prime modulus of each polynomial; both are below 2 ** 31.
POLYNOMIALS = ((1_000_003, 2_147_483_647), (998_244_353, 2_147_483_629))
CANONICAL_KEY = ["keep_id", "keep_edition"]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace to normalise the text for comparison."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE.decode(), text)


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Compute each document's ``n_chars`` and ``fingerprint``; neither depends on ``chunk_bytes``.

    Chunks of long texts are shuffled across tasks; short texts are hashed without a shuffle.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    texts = select_keyed_texts(docs)
    is_long = octet_length("text") > chunk_bytes
    shuffled_chunks = _split_into_chunks(texts.filter(is_long), chunk_bytes).distinct()
    chunks = _split_into_chunks(texts.filter(~is_long), chunk_bytes).union(
        shuffled_chunks
    )

    term_cols = [f"term_{i}" for i in range(len(polynomials))]
    schema = f"{DOC_KEY_SCHEMA}, n_chars int, n_bytes int, offset int, {' long, '.join(term_cols)} long"

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [
            _ChunkHasher(base, modulus, chunk_bytes) for base, modulus in polynomials
        ]
        for batch in batches:
            data, bounds = to_flat_bytes(batch["chunk"])
            chunk_arrays = np.split(np.frombuffer(data, np.uint8), bounds[1:-1])
            terms = batch.drop_columns("chunk")
            for name, hasher in zip(term_cols, hashers, strict=True):
                shifted_hashes = map(
                    hasher.shifted, chunk_arrays, batch["offset"].to_pylist()
                )
                terms = terms.append_column(name, pa.array(shifted_hashes, pa.int64()))
            yield terms

    sums = [
        F.sum(name) % modulus
        for name, (_, modulus) in zip(term_cols, polynomials, strict=True)
    ]
    terms = chunks.mapInArrow(hash_chunks, schema).distinct()
    return terms.groupBy(*DOC_KEY, "n_chars").agg(
        array(F.max("n_bytes"), *sums).alias("fingerprint")
    )


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each document's canonical id (``keep_id``), ``group_size`` and ``kept`` flag.

    A group's canonical document is the one with the most characters, with ties broken by smallest
    ``doc_id``. Every other document is compared with it chunk by chunk. Hash collisions are
    regrouped under a new canonical document until none remain.

    Null, empty and whitespace-only texts form one group. Duplicate rows count as one document.
    """
    assignments = _assign_canonical_docs(
        materialize(compute_fingerprints(docs, chunk_bytes, polynomials))
    )
    candidates = materialize(assignments.filter("n_alike > 1").select(*DOC_KEY))
    chunks = _split_into_chunks(
        select_keyed_texts(docs).join(candidates, DOC_KEY, "left_semi"), chunk_bytes
    )
    chunks = materialize(chunks.select(*DOC_KEY, "offset", "chunk"))

    verified = []
    while True:
        collisions = materialize(_find_hash_collisions(assignments, chunks))
        if collisions.isEmpty():
            break
        verified.append(assignments.join(collisions, DOC_KEY, "left_anti"))
        assignments = _assign_canonical_docs(
            assignments.join(collisions, DOC_KEY, "left_semi")
        )

    members = reduce(DataFrame.unionByName, verified, assignments)
    with_sizes = with_group_totals(members, CANONICAL_KEY, {"group_size": count("*")})
    return with_sizes.select(*DOC_KEY, "keep_id", "group_size", "kept")


class _ChunkHasher:
    def __init__(self, base: int, modulus: int, chunk_bytes: int) -> None:
        self._base = base
        self._modulus = modulus
        self._powers = np.ones(1, np.int64)
        while len(self._powers) < chunk_bytes:
            next_powers = self._powers * pow(base, len(self._powers), modulus) % modulus
            self._powers = np.append(self._powers, next_powers)

    def shifted(self, chunk: np.ndarray, offset: int) -> int:
        """Return the contribution of the chunk at byte ``offset`` to the hash of the full text."""
        chunk_hash = int(self._powers[: len(chunk)] @ chunk)
        return chunk_hash * pow(self._base, offset, self._modulus) % self._modulus


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Remove whitespace and explode each text into one or more (``offset``, ``chunk``) rows."""
    body = remove_whitespace(col("text")).cast("binary")
    offsets_expr = f"sequence(0, greatest(length(body) - 1, 0), {chunk_bytes})"
    chunk_expr = (
        f"named_struct('offset', at, 'chunk', substring(body, at + 1, {chunk_bytes}))"
    )
    return texts.select(
        *DOC_KEY, length("text").alias("n_chars"), body.alias("body")
    ).selectExpr(
        *DOC_KEY,
        "n_chars",
        "length(body) AS n_bytes",
        f"inline(transform({offsets_expr}, at -> {chunk_expr}))",
    )


def _assign_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    fingerprints = fingerprints.select(*DOC_KEY, "n_chars", "fingerprint")
    aggregations = {
        "best": F.min(struct(-col("n_chars"), *DOC_KEY)),
        "n_alike": count("*"),
    }
    assignments = with_group_totals(
        fingerprints, ["fingerprint"], aggregations
    ).selectExpr(
        *fingerprints.columns,
        "n_alike",
        "best.doc_id AS keep_id",
        "best.edition AS keep_edition",
        "best.doc_id = doc_id AND best.edition = edition AS kept",
    )
    return materialize(assignments)


def _find_hash_collisions(assignments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the keys of documents that differ from their canonical document.

    Texts are compared chunk by chunk, so no task needs to hold a whole text.
    """
    candidate_chunks = (
        assignments.filter("NOT kept")
        .select(*DOC_KEY, *CANONICAL_KEY)
        .join(chunks, DOC_KEY)
    )
    canonical_chunks = chunks.toDF(*CANONICAL_KEY, "offset", "kept_chunk")
    chunk_pairs = join_skewed(
        candidate_chunks, canonical_chunks, [*CANONICAL_KEY, "offset"]
    )
    return chunk_pairs.filter("chunk != kept_chunk").select(*DOC_KEY).distinct()
