"""Pack tokenized documents into training sequences with little padding and few document splits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tollbook.llm.arrays import (
    from_flat_bytes,
    lengths_to_offsets,
    parent_row_indices,
    iter_groups,
)
from tollbook.llm.bin_slack import pack_windows
from tollbook.llm.corpus import select_keyed_texts, rebatch_by_text_size
from tollbook.llm.tokens import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from tollbook.skew import num_shuffle_partitions

POOL_BYTES = 8 << 20
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int,
    max_slack_fraction: float = 0.01,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its token ``ids``.

    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in
    its sequence. Documents are hash-partitioned by id into pools of about ``pool_bytes`` of text,
    which avoids skew from any one source or duplicate group and makes the result independent of
    input partitioning. Each task tokenizes one pool at a time and packs it by minimum bin slack.
    Every sequence except a pool's last leaves at most ``max_slack_fraction`` of ``capacity``
    unused. Sequence ids are unique but not consecutive.

    An empty text yields one piece containing only the end token. Duplicate rows are each packed.
    Ties between pieces of equal length are broken by ``doc_id``.
    """
    texts = select_keyed_texts(docs).select("doc_id", "text")
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_pools = n_bytes // pool_bytes + 1
    max_slack = int(capacity * max_slack_fraction)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_groups(batches, "pool"):
            next_id = pool_id
            for chunk in _split_pool(pool_batches, 2 * pool_bytes):
                pieces = _pack_pool(chunk, encoder, capacity, max_slack)
                pieces["sequence_id"] = next_id + pieces["sequence_id"] * n_pools
                next_id = pieces["sequence_id"][-1] + n_pools
                yield pa.record_batch(pieces)

    return (
        texts.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools)).cast("int"))
        .repartitionById(min(n_pools, num_shuffle_partitions(texts)), "pool")
        .sortWithinPartitions("pool")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return the padded sequence length: ``n_tokens`` if a power of two, else ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(lit(capacity))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one row per sequence, with ordered ``ids`` and ``doc_ids``, for ``write_shards``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
        )
    )


def _split_pool(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one batch, or as several if large texts or a skewed id make it oversized."""
    buffer = []
    for batch in rebatch_by_text_size(batches, flush_bytes):
        buffer.append(batch)
        if sum(rows["text"].nbytes for rows in buffer) > flush_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch, encoder: DocumentEncoder, capacity: int, max_slack: int
) -> dict:
    """Tokenize and pack one pool, returning the piece columns with zero-based sequence ids."""
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoded = (
        encoder.encode(batch["text"])
        for batch in rebatch_by_text_size([pool], ENCODE_BYTES)
    )
    token_lists = [
        ids
        for flat_ids, offsets in encoded
        for ids in np.split(flat_ids, offsets[1:-1])
    ]
    doc_tokens = [len(ids) for ids in token_lists]

    windows = list(pack_windows(doc_tokens, capacity, max_slack))
    pieces = [piece for window in windows for piece in window]
    doc_idx, starts, lengths = np.array(pieces).T.copy()
    pieces_per_window = [len(window) for window in windows]
    window_idx = parent_row_indices(pieces_per_window)
    piece_offsets = lengths_to_offsets(lengths)
    window_offsets = piece_offsets[lengths_to_offsets(pieces_per_window)]
    ids = np.concatenate(
        [token_lists[doc][start : start + n] for doc, start, n in pieces]
    )
    return {
        "doc_id": pool["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": np.array(doc_tokens)[doc_idx],
        "sequence_id": window_idx,
        "offset": piece_offsets[:-1] - window_offsets[window_idx],
        "sequence_tokens": np.diff(window_offsets)[window_idx],
        "ids": from_flat_bytes(ids, piece_offsets * ID_TYPE.itemsize),
    }
