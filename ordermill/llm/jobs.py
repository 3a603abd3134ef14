"""Corpus jobs over a folder of landed tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import class_model, passage_classifier
from ordermill.llm.decontaminate import find_passages
from ordermill.llm.personal_data import span_digest
from ordermill.llm.quality_rules import judge_by_host, measure
from ordermill.llm.repeated_passages import remove_repeated_passages
from ordermill.llm.similar_texts import join_similar_texts
from ordermill.llm.source_mix import mix_sources
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.token_prefixes import count_prefix_tokens
from ordermill.sources.store import materialize, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the byte strings of 400 or more that occur more than once."""
    return remove_repeated_passages(table(spark, folder, "documents"), length=400)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of all documents, and how much of each fits a context of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_prefix_tokens(table(spark, folder, "documents"), file, budget=2048)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fit_bytes")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document, with each source's record taken into account."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = materialize(measure(docs).drop("text"), "quality-measures")
    return judge_by_host(measured, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 10-word passages of benchmark items, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["last"] - h["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _fold(parts: int, part: int) -> Column:
    """True for the documents whose id falls into one of several equal parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of the ids."""
    docs = table(spark, folder, "documents")
    model = passage_classifier.train(docs, table(spark, folder, "labels").where(~_fold(4, 2)), "quality")
    return passage_classifier.score(model, docs).select(
        "doc_id", _fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based bigram model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", _fold(7, 2).alias("held_out"))
    return class_model.score(class_model.train(docs.where("NOT held_out")), docs)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    return span_digest(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document, with sources weighted 3, 1, 2 in turn."""
    return mix_sources(table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5, most=2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word sequences have a similarity of 0.8 or more."""
    return join_similar_texts(table(spark, folder, "documents"), n=5, similarity=0.8)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to packed files; place, size and checksum of each document as read back."""
    files = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
