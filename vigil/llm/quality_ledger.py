"""Quality rules kept as a ledger: measure once, decide as often as needed.

``ledger`` measures every document and stores one bit per failed rule. A policy
is a named set of rules; applying one, or asking what each of its rules costs,
reads bits only and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What fails a document, over the measured columns. A rule's bit is its place
#: here: append new rules, never reorder, so stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "4 * n_capitals > word_chars",
}
#: Versioned policies; ``base`` holds the rules no other policy leaves out.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "word_length"),
    "v2": tuple(RULES),
}
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text; null counts as empty.

    Words are runs of anything but blanks and the control characters 9 to 13.
    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text; windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = (docs.select(F.col(id_col), text.alias("text"))
             .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")))
    hashed = words.select(
        id_col, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"), _count_of(F.col("text"), CAPITALS).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.sort_array(F.expr(
        "transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)),"
        " (h, i) -> struct(xxhash64(h, hashes[i + 1], hashes[i + 2]) as h, i as at))")))
    repeated = windows.withColumn("repeated", F.expr(
        "filter(windows, (w, i) -> w.h <=> get(windows, i - 1).h or w.h <=> get(windows, i + 1).h)"))
    return repeated.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform(
            "repeated", lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements with ``failed``: a long whose bits are the failed rules."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measured(docs, id_col, text_col).withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails and documents only it fails, i.e.
    those that dropping the rule would bring back. An empty ledger gives zeros."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    kept = [(rule, 1 << i) for i, rule in enumerate(RULES) if rule in POLICIES[policy]]
    counts = rows.agg(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias("fails"),
                 F.count_if(failed == bit).alias("fails_alone")) for rule, bit in kept)).alias("rules"))
    return counts.select(F.explode("rules").alias("r")).select("r.*")
