"""Staging views over the raw tables: light cleaning, no row dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import blank_to_null

STG_KEV_COLUMNS = ["cve_id", "vendor_project", "product", "vulnerability_name",
                   "date_added", "short_description", "required_action",
                   "due_date", "notes", "source_url", "run_date", "ingested_at"]
STG_URL_COLUMNS = ["url", "url_status", "host", "date_added", "threat", "tags",
                   "urlhaus_link", "reporter", "larted", "source_url", "run_date",
                   "ingested_at"]
STG_EVENT_COLUMNS = ["event_id", "event_time", "ingested_at", "source", "url",
                     "feed", "payload", "inserted_at"]

_KEV_TRIMMED = ("cve_id", "vendor_project", "product", "vulnerability_name")
_URL_TRIMMED = ("url", "url_status", "host", "threat", "tags", "urlhaus_link",
                "reporter")


def _stage(raw: DataFrame, columns: list[str], trimmed) -> DataFrame:
    cols = [blank_to_null(F.col(c)).alias(c) if c in trimmed else F.col(c)
            for c in columns]
    return raw.select(*cols)


def stg_kev(raw_kev: DataFrame) -> DataFrame:
    """Raw catalog rows with the four identifying text fields space-trimmed
    (U+0020 only) and emptied values NULL; every row passes."""
    return _stage(raw_kev, STG_KEV_COLUMNS, _KEV_TRIMMED)


def stg_urlhaus(raw_urls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw URL snapshot rows with seven text fields space-trimmed and emptied
    values NULL; case is kept, every row passes. ``keep`` names further columns
    to pass on unchanged."""
    return _stage(raw_urls, [*STG_URL_COLUMNS, *keep], _URL_TRIMMED)


def stg_urlhaus_events(raw_events: DataFrame) -> DataFrame:
    """The keyed raw event table without its four transport columns."""
    return raw_events.select(*STG_EVENT_COLUMNS)
