"""From raw documents to training sequences: the corpus operators as one pipeline.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  ``run`` writes each stage's result as Parquet in the session's
shared checkpoint folder and reads it back, so a lost executor costs at most
the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm import decontamination, jaccard, packing, quality, secrets
from quaywatch.session import materialize
from quaywatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8."""
    return jaccard.drop_near_duplicates(docs, size=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_redaction", secret_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
