"""Catalog snapshot parsing: landed CSV records to the raw catalog table.

Each input row is one CSV record of one fetch, every field still text as read
from the header-bearing file. The parser renames the feed's camel-case headers,
drops columns the raw table does not hold, turns pandas-style NA tokens into
NULL and parses the two date columns. Everything else is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import (
    KEV_SOURCE_URL, NA_TOKENS, blank_to_null, na_to_null, parse_feed_date)

# Feed header -> raw column, in the raw table's order.
HEADER_MAP = [
    ("cveID", "cve_id"),
    ("vendorProject", "vendor_project"),
    ("product", "product"),
    ("vulnerabilityName", "vulnerability_name"),
    ("dateAdded", "date_added"),
    ("shortDescription", "short_description"),
    ("requiredAction", "required_action"),
    ("dueDate", "due_date"),
    ("notes", "notes"),
]
DATE_COLUMNS = ("date_added", "due_date")

RAW_KEV_COLUMNS = ["run_date", "row_no"] + [dst for _, dst in HEADER_MAP] + ["source_url"]


def parse_kev_rows(rows: DataFrame, source_url: str = KEV_SOURCE_URL,
                   keep_raw_dates: bool = False) -> DataFrame:
    """Typed raw catalog rows, one per input record; repeats stay repeated.

    A header missing from the input is an error, as the raw table needs all
    nine; extra headers are dropped. With ``keep_raw_dates`` the landed date
    texts ride along as ``raw_date_added`` / ``raw_due_date`` so reports can
    tell a missing date from unparsable text. Pure projection: no shuffle."""
    missing = [src for src, _ in HEADER_MAP if src not in rows.columns]
    if missing:
        raise ValueError(f"catalog snapshot lacks columns: {missing}")
    cols = [F.col("run_date").cast("date").alias("run_date"),
            F.col("row_no").cast("int").alias("row_no")]
    extra = []
    for src, dst in HEADER_MAP:
        value = na_to_null(F.col(src).cast("string"))
        if dst in DATE_COLUMNS:
            if keep_raw_dates:
                extra.append(F.col(src).cast("string").alias(f"raw_{dst}"))
            value = parse_feed_date(value)
        cols.append(value.alias(dst))
    cols.append(F.lit(source_url).alias("source_url"))
    return rows.select(*cols, *extra)


def parse_report(rows: DataFrame) -> DataFrame:
    """Per run date: records fetched (both copies of a twice-fetched date),
    records whose CVE id, vendor or product is missing after the staging
    trim, records whose date text was present yet unparsable, and distinct
    CVE ids. One partially aggregated pass."""
    parsed = parse_kev_rows(rows, keep_raw_dates=True)
    staged = parsed.select(
        "run_date",
        *[blank_to_null(F.col(c)).alias(c) for c in ("cve_id", "vendor_project", "product")],
        "date_added", "due_date", "raw_date_added", "raw_due_date")

    def bad(raw: str, value: str):
        return F.count_if(na_to_null(F.col(raw)).isNotNull() & F.col(value).isNull())

    return staged.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("cve_id").isNull()).cast("bigint").alias("null_cve_id"),
        F.count_if(F.col("vendor_project").isNull()).cast("bigint").alias("null_vendor"),
        F.count_if(F.col("product").isNull()).cast("bigint").alias("null_product"),
        bad("raw_date_added", "date_added").cast("bigint").alias("bad_date_added"),
        bad("raw_due_date", "due_date").cast("bigint").alias("bad_due_date"),
        F.count_distinct("cve_id").cast("bigint").alias("distinct_cves"))


# Expected results stated in DuckDB SQL over the landed ``kev_rows`` table,
# used to test ``parse_kev_rows`` and ``parse_report``. The NA rule and the
# two date formats are spelled out with the same token list as above.
def _sql_na(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_date(col: str) -> str:
    v = _sql_na(col)
    return (f"COALESCE(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END)")


KEV_RAW_ROWS_SQL = f"""
SELECT run_date, row_no,
       {_sql_na('cveID')} AS cve_id,
       {_sql_na('vendorProject')} AS vendor_project,
       {_sql_na('product')} AS product,
       {_sql_na('vulnerabilityName')} AS vulnerability_name,
       {_sql_date('dateAdded')} AS date_added,
       {_sql_na('shortDescription')} AS short_description,
       {_sql_na('requiredAction')} AS required_action,
       {_sql_date('dueDate')} AS due_date,
       {_sql_na('notes')} AS notes,
       '{KEV_SOURCE_URL}' AS source_url
FROM kev_rows
"""

KEV_PARSE_REPORT_SQL = f"""
WITH r AS (
  SELECT run_date,
         NULLIF(trim({_sql_na('cveID')}, ' '), '') AS cve_id,
         NULLIF(trim({_sql_na('vendorProject')}, ' '), '') AS vendor,
         NULLIF(trim({_sql_na('product')}, ' '), '') AS product,
         {_sql_na('dateAdded')} AS added_text, {_sql_date('dateAdded')} AS added,
         {_sql_na('dueDate')} AS due_text, {_sql_date('dueDate')} AS due
  FROM kev_rows)
SELECT run_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cve_id IS NULL) AS BIGINT) AS null_cve_id,
       CAST(count(*) FILTER (WHERE vendor IS NULL) AS BIGINT) AS null_vendor,
       CAST(count(*) FILTER (WHERE product IS NULL) AS BIGINT) AS null_product,
       CAST(count(*) FILTER (WHERE added_text IS NOT NULL AND added IS NULL) AS BIGINT)
         AS bad_date_added,
       CAST(count(*) FILTER (WHERE due_text IS NOT NULL AND due IS NULL) AS BIGINT)
         AS bad_due_date,
       CAST(count(DISTINCT cve_id) AS BIGINT) AS distinct_cves
FROM r GROUP BY run_date
"""
