"""Training corpus from raw documents: filter, deduplicate, decontaminate, redact, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, near_duplicates, personal_data, pieces, quality_rules
from strata.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the learned rules don't reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.sanitised(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document that is left."""
    vocabulary = pieces.Vocabulary.read(pieces.default_model())
    return pieces.encode_documents(docs, vocabulary, ["doc_id"]).select("row.doc_id", "pieces", "n_pieces", "restored")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each starts from the written result of the one before.

    Documents with a NULL, empty or very short text are rejected by the first stage. Rows that repeat a kept
    document with its id stay repeated, and rows without an id are never taken for duplicates. Long texts are
    worked on whole. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
