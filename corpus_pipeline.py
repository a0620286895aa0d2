"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last are filters: they return a subset of ``docs`` with values and
schema unchanged, regardless of column names. Every stage treats null text as empty, drops rows with
a null ``doc_id``, processes texts without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollbook.llm.corpus import read_table, exclude_documents
from tollbook.llm.decontamination import find_contamination
from tollbook.llm.exact_dedup import find_exact_duplicates
from tollbook.llm.packing import pack_documents
from tollbook.llm.quality import quality_score
from tollbook.llm.queries import with_piece_checksums
from tollbook.llm.settings import QUALITY, SEQUENCE_LENGTH, load_document_encoder
from tollbook.llm.simhash import find_near_duplicates
from tollbook.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold. Duplicates are all kept or all dropped."""
    score = quality_score(docs, QUALITY.training_labels(spark, sf_dir))
    return docs.filter(col("doc_id").isNotNull() & (score >= QUALITY.threshold))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash near-duplicate group. Identical rows are deduplicated."""
    return exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, since surrounding text may leak the answer.

    Identical uncontaminated rows are deduplicated.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter("size(spans) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return one row per piece, with ``ids``."""
    return with_piece_checksums(
        pack_documents(docs, load_document_encoder(spark), SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
