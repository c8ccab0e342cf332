"""The corpus operators applied to whole tables, one function per query.

Each takes ``(spark, tables_dir)`` with one Parquet dataset per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, decontamination, host_reputation, ppm, quality_ledger, simhash, substring_dedup, token_files, toxicity, warc, whitening
from vigil.session import run_folder
from vigil.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at two differing fingerprint bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file(), decoded_col="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


#: Curated decisions about parts of the web; the longest fitting one counts.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rule or, from how much junk its host's pages hold, by reputation."""
    return host_reputation.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES, host_reputation.junk_page(F.col("html")))


def document_quality(spark: SparkSession, tables_dir: str, policy: str = "v1") -> DataFrame:
    """Quality ledger of every document with the verdict of a policy."""
    rows = quality_ledger.ledger(read_table(spark, tables_dir, "documents"))
    return rows.withColumn("base_failed", ~quality_ledger.passes("base")).withColumn(
        "kept", quality_ledger.passes("base") & quality_ledger.passes(policy))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    folder = run_folder(spark, "archives")
    pages = warc.with_record_types(read_table(spark, tables_dir, "pages"))
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of each row: CRC-32 of the id's decimal text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    scores = ppm.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scores.withColumn("held_out", fold("doc_id", 7) == 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(fold("doc_id", 3) != 1).select("doc_id", "toxic"))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentences")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_matches(docs, items)


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are taken out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every whole embedding on the leading whitened axes, one row per axis.

    Entries are first rounded down to 64ths and shifted to positive whole numbers,
    which makes sums and distances exact.
    """
    whole = whitening.whole_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = whole.select("vec_id", steps.alias("steps"))
    model = whitening.fit(rows, "steps", components)
    explained = F.lit(0.0) if model is None else F.element_at(
        F.lit(model.explained.tolist()).cast("array<double>"), F.col("component"))
    return whitening.whiten(rows, model, "vec_id", "steps").select(
        "vec_id", "component", F.lit(model.count if model else 0).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, each closed by id 0, and look all of them up again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    files = token_files.write_token_files(docs, run_folder(spark, "token-files"), tokenizer_file(), end_id=0)
    return token_files.read_tokens(files, docs).select(
        "doc_id", "start", (F.octet_length("payload") / 4).cast("long").alias("n_tokens"), F.crc32("payload").alias("ids_crc32"))
