"""Malicious-URL feed files: delimiter detection and row parsing.

Input is one row per physical line (``file_name, run_date, line_no, line``).
The files are headerless with nine fields, carry ``#`` comment lines, and use
one delimiter each: tab, comma (every field double-quoted) or semicolon.

Detection and parsing are per line and run inside the JVM with ``from_csv``
(double quotes enclose a field, a doubled quote is one quote). The only
shuffle is the per-file aggregate of detection; its result, one row per file,
is joined back to the lines, which AQE turns into a broadcast when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import (
    URL_FEED_SOURCE_URL, na_to_null, parse_feed_timestamp, strip_whitespace)

FIELDS = ["id", "date_added", "url", "url_status", "last_online", "threat",
          "tags", "urlhaus_link", "reporter"]
MAX_FIELDS = len(FIELDS)

# Candidate delimiters in the order they are tried, and their labels.
CANDIDATES = [("tab", "\t"), ("comma", ","), ("semicolon", ";")]
MIN_URL_SHARE = 0.8

_SCHEMA = ", ".join(f"f{i} string" for i in range(MAX_FIELDS))


def _field_pattern(sep: str) -> str:
    """A regex matching one field together with the separator before it. A
    quote opens a quoted field only at the start of a field; after the
    closing quote the field runs on to the next separator; an unclosed quote
    runs to the end. Loops are unrolled and possessive so long fields do not
    recurse. Applied to the line with one separator prepended, every match is
    non-empty, so an empty first field is counted too."""
    d = "\\t" if sep == "\t" else "\\" + sep
    quoted = '"[^"]*+(?:""[^"]*+)*+'
    return f'{d}(?:{quoted}"[^{d}]*+|{quoted}$|[^{d}]*+)'


RAW_URL_COLUMNS = ["url", "url_status", "host", "date_added", "threat", "tags",
                   "urlhaus_link", "reporter", "larted", "source_url", "run_date"]


def _data_flag() -> tuple[Column, Column]:
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    is_data = (~text.startswith("#")) & (strip_whitespace(text) != "")
    return text, is_data


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: a trailing carriage return is dropped (it belongs
    to the line ending), '#' lines are dropped (tested before trimming) and so
    are lines that are empty after stripping all whitespace."""
    text, is_data = _data_flag()
    return lines.withColumn("line", text).filter(is_data)


def split_fields(line: Column, sep: str) -> Column:
    """Field values of the line split on ``sep`` with CSV quoting (double
    quotes enclose a field, a doubled quote is one quote), as a struct of the
    first nine fields. Empty and absent fields read as NULL, which is what
    the NA rule makes of an empty field anyway."""
    return F.from_csv(line, _SCHEMA, {
        "sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    })


def field_count(line: Column, sep: str) -> Column:
    """Number of fields of the line under ``sep``."""
    prefixed = F.concat(F.lit(sep), line)
    return F.size(F.regexp_extract_all(prefixed, F.lit(_field_pattern(sep)), 0))


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """One row per file: the first delimiter under which strictly more than
    80% of kept data rows carry a url starting with 'http', or NULL with
    status 'failed' (a file with no data lines fails too).

    One pass over the lines and one partially aggregated shuffle keyed by
    file. Columns: file_name, run_date, delimiter, status, data_lines."""
    text, is_data = _data_flag()
    aggs = [F.min("run_date").alias("run_date"),
            F.count_if(is_data).cast("bigint").alias("data_lines")]
    for label, sep in CANDIDATES:
        parsed = split_fields(text, sep)
        kept = is_data & (field_count(text, sep) <= MAX_FIELDS)
        http = kept & F.coalesce(parsed["f2"].startswith("http"), F.lit(False))
        aggs += [F.count_if(kept).alias(f"n_{label}"),
                 F.count_if(http).alias(f"h_{label}")]
    per_file = lines.groupBy("file_name").agg(*aggs)
    chosen = F.lit(None).cast("string")
    for label, sep in reversed(CANDIDATES):
        n, h = F.col(f"n_{label}"), F.col(f"h_{label}")
        ok = (n > 0) & (h.cast("double") / n.cast("double") > MIN_URL_SHARE)
        chosen = F.when(ok, F.lit(sep)).otherwise(chosen)
    status = F.when(chosen.isNotNull(), "ok").otherwise("failed")
    return per_file.select("file_name", "run_date", chosen.alias("delimiter"),
                           status.alias("status"), "data_lines")


def _by_choice(delim: Column, make):
    out = F.lit(None)
    for _, sep in CANDIDATES:
        out = F.when(delim == sep, make(sep)).otherwise(out)
    return out


def parsed_lines(lines: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """Every data line of a file whose detection succeeded, split with the
    file's delimiter, with ``n_fields`` and the parsed struct ``p``."""
    if delimiters is None:
        delimiters = detect_delimiters(lines)
    ok = delimiters.filter(F.col("status") == "ok").select("file_name", "delimiter")
    body = data_lines(lines).join(ok, "file_name")
    line, delim = F.col("line"), F.col("delimiter")
    return (body.withColumn("p", _by_choice(delim, lambda sep: split_fields(line, sep)))
            .withColumn("n_fields", _by_choice(delim, lambda sep: field_count(line, sep))))


def feed_rows(lines: DataFrame, delimiters: DataFrame | None = None,
              source_url: str = URL_FEED_SOURCE_URL, keep_raw_date: bool = False
              ) -> DataFrame:
    """Raw URL snapshot rows: one per kept data line (at most nine fields,
    shorter rows padded with NULL), NA tokens as NULL, ``date_added`` parsed
    as UTC. ``host`` and ``larted`` are always NULL; ``id`` and
    ``last_online`` are not kept. Refetched files contribute rows again."""
    p = parsed_lines(lines, delimiters).filter(F.col("n_fields") <= MAX_FIELDS)
    f = {name: na_to_null(F.col("p")[f"f{i}"]) for i, name in enumerate(FIELDS)}
    cols = [
        F.col("file_name"), F.col("line_no").cast("int").alias("line_no"),
        f["url"].alias("url"), f["url_status"].alias("url_status"),
        F.lit(None).cast("string").alias("host"),
        parse_feed_timestamp(f["date_added"]).alias("date_added"),
        f["threat"].alias("threat"), f["tags"].alias("tags"),
        f["urlhaus_link"].alias("urlhaus_link"), f["reporter"].alias("reporter"),
        F.lit(None).cast("boolean").alias("larted"),
        F.lit(source_url).alias("source_url"),
        F.col("run_date").cast("date").alias("run_date"),
    ]
    if keep_raw_date:
        cols += [F.col("p")["f1"].alias("raw_date_added"),
                 F.col("n_fields").alias("n_fields")]
    return p.select(*cols)


def skipped_lines(lines: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """Quarantine: data lines of detected files skipped for having more than
    nine fields, with their file, line number and text."""
    return (parsed_lines(lines, delimiters)
            .filter(F.col("n_fields") > MAX_FIELDS)
            .select("file_name", "run_date", "line_no", "line"))


def parse_report(lines: DataFrame) -> DataFrame:
    """Per file: detection outcome and how its data lines fared.

    rows_kept + long_rows_skipped = data_lines for detected files; the four
    counts are 0 for failed files."""
    delimiters = detect_delimiters(lines)
    p = parsed_lines(lines, delimiters)
    date_text = na_to_null(F.col("p")["f1"])
    kept = F.col("n_fields") <= MAX_FIELDS
    per_file = p.groupBy("file_name").agg(
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("long_rows_skipped"),
        F.count_if(kept & (F.col("n_fields") < MAX_FIELDS)).alias("short_rows_padded"),
        F.count_if(kept & date_text.isNotNull()
                   & parse_feed_timestamp(date_text).isNull()).alias("bad_dates"),
    )
    zero = F.lit(0).cast("bigint")
    counts = ["rows_kept", "long_rows_skipped", "short_rows_padded", "bad_dates"]
    return (delimiters.join(per_file, "file_name", "left")
            .select("file_name", "run_date", "delimiter", "status", "data_lines",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in counts]))
