"""Corpus table readers and the production settings shared by the queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tripwright.llm.tokens import Vocabulary

# Minimum scores for classifying a document as high quality or as toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def training_vocabulary() -> Vocabulary:
    """Load the tokenizer for the training sequences from ``TOKENIZER_DIR``."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_words=True)


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which no model trains on. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus directory whose tables are stored as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents table with all columns."""
        return self._read("documents")

    def texts(self) -> DataFrame:
        """Read the ``doc_id`` and ``text`` columns of the documents table."""
        return self.documents().select("doc_id", "text")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    def training_labels(self, label_column: str) -> DataFrame:
        """Read the ``quality`` or ``toxic`` label column as ``label``, excluding held-out documents."""
        return (
            self._read("labels")
            .where(~is_held_out())
            .select("doc_id", col(label_column).alias("label"))
        )
