"""Write token sequences to binary shards in the order in which a trainer will read them.

A keyed permutation assigns every sequence a global *slot*. Shard ``n`` stores the slots starting at
``n * sequences_per_shard`` as fixed-size records. A trainer reads the shards sequentially and can
resume at any slot with one seek. A complete output directory contains:

- ``shard-<n>.bin``: little-endian token ids, padded to the sequence length;
- ``index``: a Parquet table of each ``slot``'s ``sequence_no``, ``n_tokens`` and ``doc_ids``;
- ``manifest.json``: the ``ShardLayout``. It is written last; without it the output is incomplete.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

from tollbook.llm.arrays import (
    from_flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    iter_groups,
)
from tollbook.llm.corpus import select_keyed_texts, rebatch_by_text_size
from tollbook.llm.feistel import FeistelPermutation
from tollbook.llm.tokens import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from tollbook.skew import no_broadcast, num_shuffle_partitions
from tollbook.sources.files import FileSystemClient
from tollbook.sources.scratch import materialize

SEQUENCES_PER_SHARD = 8192
SEQUENCES_PER_BATCH = 256
INDEX_COLUMNS = ["slot", "sequence_no", "n_tokens", "doc_ids"]
INDEX_SCHEMA = "slot long, sequence_no long, n_tokens long, doc_ids array<long>"

# A sequence's token ids and the ids of its source documents.
TokenSequence = tuple[np.ndarray, list[int]]
Reader = Callable[[Iterable[pa.RecordBatch]], Iterator[TokenSequence]]


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for locating a slot. ``key`` seeds the order; token ids are below ``n_ids``."""

    key: str
    sequence_length: int
    n_ids: int
    pad_id: int = 0
    sequences_per_shard: int = SEQUENCES_PER_SHARD
    n_sequences: int = 0

    @property
    def id_bytes(self) -> int:
        """Two bytes per id if the vocabulary allows, else four."""
        return 2 if max(self.n_ids - 1, self.pad_id) < 1 << 16 else 4

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        """The number of shards. All but the last are full."""
        return -(-self.n_sequences // self.sequences_per_shard)

    def record(self, ids: np.ndarray) -> np.ndarray:
        """Validate a sequence and pad it to a fixed-size record."""
        if len(ids) > self.sequence_length or ids.max(initial=0) >= self.n_ids:
            raise ValueError(
                f"expected at most {self.sequence_length} ids, all below {self.n_ids}"
            )
        padded = np.full(self.sequence_length, self.pad_id, f"<u{self.id_bytes}")
        padded[: len(ids)] = ids
        return padded


def write_shards(
    sequences: DataFrame, directory: str, layout: ShardLayout
) -> ShardLayout:
    """Shuffle ``sequences`` (``ids``, ``doc_ids``) into shards in a new ``directory``.

    Sequences are numbered in partition and row order, so the same input and key produce identical
    bytes. Null ``ids`` are treated as an empty sequence, and every row gets a slot, including
    duplicates. A sequence that is too long, or an id of ``n_ids`` or more, fails the job. Empty
    input produces a manifest and no shards. Returns ``layout`` with ``n_sequences`` set.
    """

    def unpack_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenSequence]:
        for batch in batches:
            for ids, doc_ids in zip(
                batch["ids"], batch["doc_ids"].to_pylist(), strict=True
            ):
                yield np.frombuffer(ids.as_buffer(), ID_TYPE), doc_ids

    normalized = sequences.selectExpr(
        "coalesce(ids, X'') AS ids", "CAST(doc_ids AS array<long>)"
    )
    return _write(normalized, unpack_sequences, directory, layout)


def write_document_shards(
    docs: DataFrame, encoder: DocumentEncoder, directory: str, layout: ShardLayout
) -> ShardLayout:
    """Tokenize and pack each partition's documents into sequences, written as in ``write_shards``.

    Only a partition's last sequence can be short. An empty text yields just the end id, and rows
    are not deduplicated.
    """

    def split_sequences(
        ids: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[TokenSequence]:
        for start in range(0, len(ids), layout.sequence_length):
            chunk = slice(start, start + layout.sequence_length)
            yield ids[chunk], doc_ids[chunk][run_start_mask(doc_ids[chunk])].tolist()

    def pack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenSequence]:
        ids = np.empty(0, ID_TYPE)
        doc_ids = np.empty(0, np.int64)
        for batch in rebatch_by_text_size(batches, ENCODE_BYTES):
            new_ids, offsets = encoder.encode(batch["text"])
            ids = np.append(ids, new_ids)
            doc_ids = np.append(
                doc_ids, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            )
            aligned_length = len(ids) - len(ids) % layout.sequence_length
            yield from split_sequences(ids[:aligned_length], doc_ids[:aligned_length])
            ids = ids[aligned_length:]
            doc_ids = doc_ids[aligned_length:]
        yield from split_sequences(ids, doc_ids)

    return _write(
        select_keyed_texts(docs).select("doc_id", "text"),
        pack_documents,
        directory,
        layout,
    )


def read_layout(spark: SparkSession, directory: str) -> ShardLayout:
    """Read the manifest of a complete output directory."""
    return ShardLayout(
        **json.loads(
            FileSystemClient(spark, directory).read_text(f"{directory}/manifest.json")
        )
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the index of a complete output directory, adding ``shard`` and ``byte_offset``."""
    layout = read_layout(spark, directory)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{directory}/index")
    return index.selectExpr(
        "*",
        f"slot DIV {layout.sequences_per_shard} AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
    )


def read_shards(spark: SparkSession, directory: str, first_slot: int = 0) -> DataFrame:
    """Read each ``slot`` and its binary ``record`` from the shards, starting at ``first_slot``."""
    layout = read_layout(spark, directory)
    uri = FileSystemClient(spark, directory).uri(directory)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from _read_shard(uri, layout, shard, first_slot)

    shards = spark.range(first_slot // layout.sequences_per_shard, layout.n_shards)
    # Prevent a broadcast: the planner would estimate the output size from the small list of shards.
    return no_broadcast(shards.mapInArrow(read_partition, "slot long, record binary"))


def _write(
    df: DataFrame, to_sequences: Reader, directory: str, layout: ShardLayout
) -> ShardLayout:
    fs = FileSystemClient(df.sparkSession, directory)
    if fs.exists(directory):
        raise FileExistsError(directory)
    records = _materialize_records(df, to_sequences, layout)
    offsets = _partition_offsets(records)
    layout = replace(layout, n_sequences=int(offsets[-1]))

    # Slots are contiguous, so the range partition bounds are known without sampling.
    n_tasks = max(1, min(layout.n_shards, num_shuffle_partitions(df)))
    sorted_records = (
        _assign_slots(
            records, offsets, FeistelPermutation(layout.n_sequences, layout.key)
        )
        .withColumn("shard", expr(f"slot DIV {layout.sequences_per_shard}"))
        .repartitionById(
            n_tasks, expr(f"int(shard * {n_tasks} DIV {max(1, layout.n_shards)})")
        )
        .sortWithinPartitions("slot")
    )
    uri = fs.uri(directory)
    index = sorted_records.mapInArrow(
        lambda batches: _write_slot_range(batches, uri, layout), INDEX_SCHEMA
    )
    index.write.parquet(f"{directory}/index")
    temp_path = f"{directory}/_draft-{uuid4().hex}"
    fs.write_text(temp_path, json.dumps(asdict(layout), indent=2))
    fs.publish(temp_path, f"{directory}/manifest.json")
    return layout


def _materialize_records(
    df: DataFrame, to_sequences: Reader, layout: ShardLayout
) -> DataFrame:
    """Materialize the padded, compressed sequences so that task retries cannot renumber them."""

    def compress_sequences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor, n_rows = zstandard.ZstdCompressor(), 0
        for sequences in batched(to_sequences(batches), SEQUENCES_PER_BATCH):
            columns = {
                "row": np.arange(n_rows, n_rows + len(sequences)),
                "n_tokens": [len(ids) for ids, _ in sequences],
                "doc_ids": pa.array(
                    [doc_ids for _, doc_ids in sequences], pa.list_(pa.int64())
                ),
                "record": [
                    compressor.compress(layout.record(ids)) for ids, _ in sequences
                ],
            }
            n_rows += len(sequences)
            yield pa.record_batch(columns)

    schema = "row long, n_tokens long, doc_ids array<long>, record binary"
    return materialize(
        df.mapInArrow(compress_sequences, schema).withColumn(
            "part", spark_partition_id()
        )
    )


def _partition_offsets(records: DataFrame) -> np.ndarray:
    """Return each partition's first sequence number, followed by the total count.

    Only one count per partition is collected to the driver.
    """
    counts = dict(records.groupBy("part").count().collect())
    return lengths_to_offsets(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )


def _assign_slots(
    records: DataFrame, offsets: np.ndarray, permutation: FeistelPermutation
) -> DataFrame:
    def compute_slots(partition_ids: pa.Array, row_indices: pa.Array) -> pa.Array:
        sequence_numbers = offsets[partition_ids.to_numpy()] + row_indices.to_numpy()
        return pa.StructArray.from_arrays(
            [permutation.forward(sequence_numbers), sequence_numbers], INDEX_COLUMNS[:2]
        )

    slot_struct = arrow_udf(compute_slots, "slot long, sequence_no long")("part", "row")
    return records.withColumn("place", slot_struct).select(
        "place.*", "n_tokens", "doc_ids", "record"
    )


def _write_slot_range(
    batches: Iterable[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted range of slots into its shards. Task retries write identical bytes."""
    fs, directory = FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor()
    for shard, shard_batches in iter_groups(batches, "shard"):
        temp_path = f"{directory}/_draft-{uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as out:
            for batch in shard_batches:
                for record in batch["record"]:
                    out.write(decompressor.decompress(record.as_buffer()))
                yield batch.select(INDEX_COLUMNS)
        fs.move(temp_path, _shard_path(directory, shard))


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    shard_start = shard * layout.sequences_per_shard
    shard_end = min(shard_start + layout.sequences_per_shard, layout.n_sequences)
    with fs.open_input_file(_shard_path(directory, shard)) as source:
        for slot in range(max(shard_start, first_slot), shard_end, SEQUENCES_PER_BATCH):
            count = min(SEQUENCES_PER_BATCH, shard_end - slot)
            data = source.read_at(
                count * layout.stride, (slot - shard_start) * layout.stride
            )
            if len(data) < count * layout.stride:
                raise EOFError(f"shard {shard} of {uri} is cut short")
            records = from_flat_bytes(data, np.arange(count + 1) * layout.stride)
            yield pa.record_batch(
                {"slot": np.arange(slot, slot + count), "record": records}
            )


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:08d}.bin"
