"""Scalar column expressions.

Every function here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "NA_TOKENS", "KEV_SOURCE_URL", "URL_FEED_SOURCE_URL", "EPOCH",
    "na_to_null", "blank_to_null", "strip_whitespace", "md5_key",
    "surrogate_key", "event_id_for_url", "url_host", "micros_between",
    "minutes_since", "round_half_up", "ts_literal", "parse_iso_timestamp",
    "parse_feed_date", "parse_feed_timestamp", "json_object_text", "json_starts_object",
    "json_string_field", "missing_to_null", "utc_date", "hour_bucket",
    "as_utc",
]

# Field values the feed readers treat as missing, exactly as the pandas CSV
# reader does by default (its default NA token list, the empty string included).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Provenance stamped on every parsed snapshot row: the public download
# addresses of the exploited-vulnerability catalog and the recent-URL feed.
KEV_SOURCE_URL = (
    "https://www.cisa.gov/sites/default/files/csv/known_exploited_vulnerabilities.csv")
URL_FEED_SOURCE_URL = "https://urlhaus.abuse.ch/downloads/csv_recent/"

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

# Unicode whitespace as Python's str.strip() sees it: Java's Unicode
# White_Space class plus the four ASCII separator controls.
_WS = r"[\s\x1c-\x1f]"

# ISO-8601 times with and without separators.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
_COMPACT_TIME = (r"^(\d{4})(\d{2})(\d{2})(?:([T ])(\d{2})(\d{2})(?:(\d{2})(\.\d+)?)?"
                 r"(Z|[+-]\d{2}:?(?:\d{2})?)?)?$")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """NULL when the field is exactly one of the NA tokens, else unchanged."""
    c = _c(c)
    return F.when(~c.isin(NA_TOKENS), c)


def blank_to_null(c) -> Column:
    """Trim U+0020 spaces only (tabs stay) and turn an empty result into NULL."""
    t = F.btrim(_c(c), F.lit(" "))
    return F.when(t != "", t)


def strip_whitespace(c) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(_c(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def md5_key(c) -> Column:
    """Lowercase hex MD5 of the value's UTF-8 bytes."""
    return F.md5(_c(c))


def surrogate_key(*cols) -> Column:
    """MD5 of the parts joined by '|', a NULL part counting as empty.

    The separator is not escaped, so ('a|b', 'c') and ('a', 'b|c') collide;
    callers rely on that to stay compatible with existing keys."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def event_id_for_url(c) -> Column:
    """Event identity of a URL: lowercase hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(_c(c), 256)


def url_host(c) -> Column:
    """Host by a plain string cut: drop one leading 'http://' or 'https://'
    (lowercase only), keep the text before the first '/'. Port, user info,
    case and a slashless query survive; an empty or NULL result is 'unknown'."""
    cut = F.substring_index(F.regexp_replace(_c(c), r"^https?://", ""), "/", 1)
    return F.when(cut.isNull() | (cut == ""), F.lit("unknown")).otherwise(cut)


def as_utc(ts: _dt.datetime | str | None) -> _dt.datetime | None:
    """Normalise a clock value to an aware UTC datetime."""
    if ts is None:
        return None
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if isinstance(ts, _dt.date) and not isinstance(ts, _dt.datetime):
        ts = _dt.datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc)


def ts_literal(ts) -> Column:
    """A timestamp literal for an instant (naive values are taken as UTC)."""
    ts = as_utc(ts)
    micros = (ts - EPOCH) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (both timestamps)."""
    return F.unix_micros(_c(end)) - F.unix_micros(_c(start))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, scale).cast("double")


def minutes_since(ts, as_of) -> Column:
    """(as_of - ts) in fractional minutes, exact decimal arithmetic, rounded
    half away from zero to two places, as a double. NULL when ts is NULL."""
    us = micros_between(_c(ts), ts_literal(as_of)).cast("decimal(20,0)")
    return round_half_up(us / F.lit(60_000_000).cast("decimal(10,0)"), 2)


def parse_iso_timestamp(c) -> Column:
    """ISO-8601 text ('T' or space, optional time, fraction and offset, with or
    without separators; no offset means UTC in a UTC session) to a timestamp;
    anything else, such as a time alone or a zone name, is NULL."""
    c = _c(c)
    parts = F.regexp_replace(c, _COMPACT_TIME, "$1-$2-$3$4$5:$6:$7$8$9")
    separated = F.regexp_replace(F.regexp_replace(parts, r":(?=$|Z|[+-])", ":00"), r"::.*$", "")
    return F.try_to_timestamp(F.when(c.rlike(_ISO_TIME), c).when(c.rlike(_COMPACT_TIME), separated))


def parse_feed_date(c) -> Column:
    """Catalog dates: 'YYYY-MM-DD' or 'MM/DD/YYYY'; any other text is NULL."""
    c = _c(c)
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def parse_feed_timestamp(c) -> Column:
    """URL feed times: 'YYYY-MM-DD HH:MM:SS' taken as UTC, else NULL."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


_JSON_SPACE = " \t\r\n"


def json_starts_object(c) -> Column:
    """True when the text's first non-whitespace character is '{'."""
    return F.ltrim(_c(c), F.lit(_JSON_SPACE)).startswith("{")


def json_object_text(c) -> Column:
    """True when the text has the outer shape of one JSON object: '{' first
    and '}' last, ignoring JSON whitespace. With a successful strict parse
    this rejects arrays, scalars and trailing garbage after the object. Only
    the ends of the text are inspected, however long it is."""
    c = _c(c)
    return json_starts_object(c) & F.rtrim(c, F.lit(_JSON_SPACE)).endswith("}")


def json_string_field(v: Column, path: str) -> Column:
    """The JSON string at ``path`` of a variant, NULL for any other type."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING",
                  F.try_variant_get(v, path, "string"))


def missing_to_null(c: Column) -> Column:
    """Absent, JSON null and '' all count as missing."""
    return F.when(c != "", c)


def utc_date(c) -> Column:
    """UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(_c(c))


def hour_bucket(c) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.date_trunc("hour", _c(c))
