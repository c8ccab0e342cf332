"""Prepare documents for training: filter, deduplicate, decontaminate and tokenise.

Each stage takes what the one before it kept. Stages but the last return the
columns of ``documents``; their results are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, decontamination, simhash, substring_dedup, toxicity
from vigil.llm.queries import fold, tokenizer_file
from vigil.llm.storage import stored
from vigil.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all but its id and text under names that no operator uses."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"own {i}" for i, c in enumerate(docs.columns)))


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names, from ``rows`` made of ``_apart(docs)``."""
    return rows.select(*(F.col(f"`{apart}`").alias(c) for apart, c in zip(_apart(docs).columns, docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7; a third of the labels is left for testing."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    return _back(toxicity.score_texts(_apart(docs), toxicity.fit(docs, labels)).where("score < 0.7"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and rows without an id."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else are dropped."""
    cleaned = substring_dedup.remove_repeats(_apart(docs)).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        size = _apart(docs).columns[docs.columns.index("n_chars")]
        cleaned = cleaned.withColumn(size, F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(f"`{size}`"))
                                     .cast(docs.schema["n_chars"].dataType))
    return _back(cleaned, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    return bpe.encode_texts(docs, tokenizer_file(), decoded_col="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
