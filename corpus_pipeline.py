"""Turn raw documents into a deduplicated, clean and balanced training corpus.

    python corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new folder for the corpus>

Each stage takes what the one before kept, and returns documents with all their
columns.  The last repeats or leaves out documents as the training mix needs.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.decontaminate import remove_passages
from ordermill.llm.personal_data import redact
from ordermill.llm.quality_rules import drop_rejected
from ordermill.llm.similar_texts import keep_one_of_each
from ordermill.llm.source_mix import take_mix
from ordermill.sources.store import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_rejected(docs, "source")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_passages(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as brings the sources to their target sizes."""
    return take_mix(docs, weights=[3, 1, 2])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
