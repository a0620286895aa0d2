"""Production settings shared by the corpus queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tollbook.llm.corpus import read_table
from tollbook.llm.labelled import assign_fold
from tollbook.llm.tokens import DocumentEncoder, resolve_tokenizer_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
SHUFFLE_KEY = "epoch-0"


def load_document_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return DocumentEncoder(
        spark, resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir), END_ID
    )


@dataclass(frozen=True)
class LabelTask:
    """Classifier settings: the ``labels`` table column, held-out fold and decision threshold."""

    column: str
    n_folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether ``doc_id`` is in the held-out evaluation fold."""
        return assign_fold(self.n_folds) == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``doc_id`` and ``label`` for all rows outside the held-out fold."""
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.column).alias("label"))


QUALITY = LabelTask("quality", n_folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = LabelTask("toxic", n_folds=3, held_out_fold=1, threshold=0.7)
