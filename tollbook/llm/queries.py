"""Standalone queries that run each corpus operator on ``data_dir`` with production settings.

The results are audit tables containing counts and digests instead of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tollbook.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
    text_parts,
)
from tollbook.llm.corpus import DOC_KEY, select_keyed_texts, read_table
from tollbook.llm.decontamination import find_contamination
from tollbook.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tollbook.llm.licenses import scan_licenses
from tollbook.llm.packing import pack_documents, padded_length
from tollbook.llm.quality import quality_score
from tollbook.llm.settings import (
    QUALITY,
    SEQUENCE_LENGTH,
    SHUFFLE_KEY,
    TOXICITY,
    LabelTask,
    load_document_encoder,
)
from tollbook.llm.simhash import find_near_duplicates
from tollbook.llm.spans import covered_word_count
from tollbook.llm.substring_dedup import remove_repeated_spans
from tollbook.llm.toxicity import flag_toxic
from tollbook.llm.training_order import (
    ShardLayout,
    read_index,
    read_shards,
    write_document_shards,
)
from tollbook.sources.scratch import new_scratch_folder


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards; return the index with each stored record's CRC-32."""
    encoder = load_document_encoder(spark)
    folder = new_scratch_folder(spark)
    layout = ShardLayout(SHUFFLE_KEY, SEQUENCE_LENGTH, encoder.n_ids)
    write_document_shards(_read_documents(spark, data_dir), encoder, folder, layout)
    checksums = read_shards(spark, folder).select(
        "slot", crc32("record").alias("record_crc32")
    )
    return read_index(spark, folder).join(checksums, "slot")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license matches in each document.

    ``base_labels`` lists licenses mentioned by name; ``labels`` also includes template matches.
    ``score`` is the highest containment of any matched template, or 0 if none matched.
    """
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_sorted_distinct(col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        size("notices").cast("long").alias("n_notices"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's contaminated word count and matching benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        covered_word_count().alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out fold."""
    docs = _read_documents(spark, data_dir)
    score = quality_score(docs, QUALITY.training_labels(spark, data_dir))
    return (
        select_keyed_texts(docs)
        .withColumn("score", score)
        .select(*_prediction_columns(QUALITY))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return find_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, with a digest of the normalized text."""
    docs = _read_documents(spark, data_dir)
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    digests = select_keyed_texts(docs).select(*DOC_KEY, digest).distinct()
    return find_exact_duplicates(docs).join(digests, DOC_KEY).drop("edition")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns``, parse them back, and compute digests per conversation.

    Single-segment conversations are hashed in the task that formats them. Partial SHA-256 digests
    cannot be merged, so longer conversations are collected into one row, in this final step only.
    """
    lines = expr(
        "transform(parsed, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    )
    round_tripped = (
        format_conversations(turns.withColumn("parts", text_parts(col("text"))))
        .withColumns({"parsed": parse_turns(), "is_long": col("n_segments") > 1})
        .withColumns(
            {
                "turns": array_join(lines, ""),
                "loss": array_join(extract_loss_texts(), ""),
            }
        )
    )

    def aggregate_digest(col_name: str) -> Column:
        payload = (
            when(col("is_long"), col(col_name))
            .otherwise(sha2(col_name, 256))
            .alias("sent")
        )
        joined = array_join(
            sort_array(collect_list(struct("segment", payload)))["sent"], ""
        )
        return when(count("*") > 1, sha2(joined, 256)).otherwise(joined)

    return round_tripped.groupBy("conv_id").agg(
        F.sum(size("parsed")).alias("n_turns"),
        aggregate_digest("turns").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum(size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), load_document_encoder(spark), SEQUENCE_LENGTH
    )
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each piece's token ids and the padded length of its sequence."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        padded_length(col("sequence_tokens"), SEQUENCE_LENGTH).alias("padded_length"),
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        covered_word_count().alias("n_removed"),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    labels = TOXICITY.training_labels(spark, data_dir)
    return flag_toxic(
        _read_documents(spark, data_dir), labels, TOXICITY.threshold
    ).select(
        *_prediction_columns(TOXICITY),
        col("threshold").alias("language_threshold"),
        "flagged"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _prediction_columns(task: LabelTask) -> list[Column | str]:
    predicted = (col("score") >= task.threshold).cast("int")
    return [
        "doc_id",
        task.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
