"""Page filtering by URL rules and, where no rule fits, by host reputation.

Reputation is an empirical-Bayes estimate of how often a host's pages are bad.
Labelled outcomes are counted per host, registered domain and suffix; each level
is shrunk towards the one above with a beta-binomial prior whose strength is
estimated from how much the groups of that level differ. A host is blocked only
when the lower bound of its posterior clears the threshold, so a host with few
outcomes follows its domain, and one without any its domain or suffix. A prior
never weighs more than the evidence behind it, so where even the suffix has no
outcomes the bound is wide and nothing is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

#: Labels that, before a country's two letters, are part of the suffix, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def junk_page(html: Column, most: float = 0.25) -> Column:
    """Whether a page's visible text has more than ``most`` stray symbols per word; null where it has no words.

    Scripts, styles, comments, tags and character references are not visible text.
    What is left open ends with the page, so that no page is scanned over and over."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;", " ")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%|", ""))
    return symbols / F.nullif(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) > most


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule is a host and a path prefix written together, like ``example.com/en/``;
    it fits its host and all subdomains. ``rules`` is a curated list, compiled
    into the expression.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _strength(groups: DataFrame) -> DataFrame:
    """One row: prior strength from the groups' (n, bad) around their prior means m, by moments."""
    expected = F.col("m") * (1 - F.col("m"))
    excess = F.sum((F.col("bad") - F.col("n") * F.col("m")) ** 2 - F.col("n") * expected)
    room = F.sum(F.col("n") * (F.col("n") - 1) * expected)
    overlap = F.coalesce(F.when(room > 0, excess / room), F.lit(0.5))
    return groups.agg((1 / F.least(F.greatest(overlap, F.lit(0.001)), F.lit(0.9)) - 1).alias("strength"))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """(host, n, bad, bad_rate, lower_bound) for every distinct host of ``outcomes``.

    ``outcomes`` has a host and a boolean ``bad``; null marks a page without a
    label, whose host is rated from the levels above. The suffix is the last label
    of a host, or the last two as in co.uk, and the domain has one label more.
    ``lower_bound`` lies ``z`` posterior standard deviations below the mean.
    Without any label the rate is 0.5.
    """
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), n), ".")
    in_suffix = F.when(F.col("host").rlike(rf"(^|\.)({'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}$"), 2).otherwise(1)
    hosts = stored(
        outcomes.select(F.coalesce("host", F.lit("")).alias("host"), "bad").groupBy("host")
        .agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
        .withColumn("domain", last(in_suffix + 1)).withColumn("suffix", last(in_suffix)), "host-outcomes")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.5)).alias("m"))

    def shrunk(groups: DataFrame) -> DataFrame:
        strength = F.least("strength", "support")
        total = F.col("n") + strength
        return (groups.crossJoin(F.broadcast(_strength(groups)))
                .withColumn("bad_rate", (F.col("bad") + strength * F.col("m")) / total).withColumn("total", total))

    rated = shrunk(stored(suffixes.crossJoin(F.broadcast(overall)).withColumn("support", F.lit(1.0)), "suffix-outcomes"))
    for groups, above in ((domains, "suffix"), (hosts, "domain")):
        prior = rated.select(above, F.col("bad_rate").alias("m"), F.col("total").alias("support"))
        rated = shrunk(stored(groups.join(prior, above), f"{above}-prior"))
    return (rated.select("host", "n", "bad", "bad_rate", "total")
            .withColumn("lower_bound", F.greatest(F.lit(0.0), F.col("bad_rate") - z * F.sqrt(
                F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("total") + 1))))
            .drop("total"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column, id_col: str = "page_id",
                url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, lower_bound.

    Pages that a rule fits take its verdict. The others are blocked when the
    lower bound of their host's bad rate exceeds ``threshold`` and allowed
    otherwise. ``bad`` is a condition on ``pages`` that gives each page's outcome,
    null where it is unknown; rules say nothing about outcomes, since one for a
    path would spoil its whole host. A null url, or one without ``://``, has an
    empty host and path, and is rated like any host.
    """
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(pages.select(url_host(F.col(url_col)).alias("host"), bad.alias("bad")))
    bounds = stored(reputation.select("host", "lower_bound"), "host-reputation")
    return judged.join(bounds, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("lower_bound") > threshold, "block").otherwise("allow")).alias("verdict"),
        "lower_bound")
