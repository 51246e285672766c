"""Pipeline from raw documents to packed training sequences, built on `hirelake.llm` operators.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve their input
columns, regardless of name. Every stage processes text without truncation, gives duplicate rows
no special treatment unless documented otherwise, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.grouping import checkpoint_rows
from hirelake.llm.near_duplicates import drop_near_duplicates
from hirelake.llm.quality import drop_rejected
from hirelake.llm.queries import packing_manifest, read_corpus_table
from hirelake.llm.secret_scan import redact_secrets
from hirelake.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents and rows without an id. Null text is treated as empty."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_rejected(docs, labels, host=col("source"), path=col("lang"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages. Keep rows with no words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text becomes one EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
