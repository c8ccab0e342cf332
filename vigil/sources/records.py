"""Decoding event records: topic messages and archived JSON lines.

A record body is UTF-8 JSON text. It is valid when it is strict JSON (no NaN,
no duplicate keys, nothing after the value), an object, has a non-empty string
``event_id`` and every time field that is used parses as ISO-8601. Valid
records are flattened to the raw event columns with the consumer's fallbacks:

* ``event_time``: event_time, else ingested_at, else NULL;
* ``ingested_at``: ingested_at, else the run's clock (``as_of``);
* ``source``: source, else 'urlhaus' (other values verbatim);
* ``url`` / ``feed``: string fields of an object payload, else NULL;
* ``payload``: the payload as JSON text, '{}' when absent, 'null' when null.

Absent, JSON null and '' all count as missing. Invalid records get the first
matching reason: null_value, bad_json, not_object, missing_event_id, bad_time.
Parsing uses ``try_parse_json`` (variant), so it all stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import (
    json_object_text, json_starts_object, json_string_field, missing_to_null,
    parse_iso_timestamp, ts_literal)

EVENT_FIELDS = ["event_id", "event_time", "ingested_at", "source", "url", "feed",
                "payload"]
CONTENT_FIELDS = ["source", "url", "feed", "payload"]
DEFAULT_SOURCE = "urlhaus"


def _time_text(v: Column, path: str) -> Column:
    return missing_to_null(F.try_variant_get(v, path, "string"))


def decode_body(df: DataFrame, body: str, as_of, content: bool = True) -> DataFrame:
    """Add the decoded event fields, ``valid`` and ``reason`` to ``df``.

    Without ``content`` the fields that do not decide whether a record is valid
    (source, url, feed and payload) are neither read nor added.

    ``body`` names the JSON text column. The text is parsed once, as the only
    element of an array, because the parser stops after the first value: text
    that follows it shows only inside brackets. Texts with a closing bracket
    are parsed again inside braces. The variant column ``__v`` is kept for
    callers that read more fields; drop it before writing. The decoded fields
    come from a one-element ``inline``: filters on them are not pushed below
    it, so a later ``filter("valid")`` does not make the optimizer re-parse
    the JSON for every reference inside the predicate. They are worked out in
    steps over a one-element array (texts, times, row), so that each text and
    time is read once: as one expression they grew into generated code too
    long for the JVM to compile, which made decoding several times slower."""
    text = F.col(body)
    df = (df.withColumn("__array", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
          .withColumn("__v", F.try_variant_get("__array", "$[0]", "variant")))
    v = F.col("__v")
    looks_object = json_starts_object(text)
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = (F.try_variant_get("__array", "$[1]", "variant").isNull()
             & (~text.contains("]") | braced.isNotNull()))
    strict = v.isNotNull() & whole & (~looks_object | json_object_text(text))
    extracted = [
        missing_to_null(F.try_variant_get(v, "$.source", "string")).alias("source"),
        json_string_field(v, "$.payload.url").alias("url"),
        json_string_field(v, "$.payload.feed").alias("feed"),
        F.to_json(F.try_variant_get(v, "$.payload", "variant")).alias("payload")] if content else []
    read = F.struct(
        F.when(text.isNull(), "null_value").when(~strict, "bad_json").when(~looks_object, "not_object").alias("fault"),
        json_string_field(v, "$.event_id").alias("event_id"),
        _time_text(v, "$.event_time").alias("event_time"), _time_text(v, "$.ingested_at").alias("ingested_at"), *extracted)

    def with_times(r: Column) -> Column:
        return F.struct(r.alias("r"), parse_iso_timestamp(r["event_time"]).alias("et"), parse_iso_timestamp(r["ingested_at"]).alias("it"))

    def decoded(t: Column) -> Column:
        r, et, it = t["r"], t["et"], t["it"]
        bad_time = (r["event_time"].isNotNull() & et.isNull()) | (r["ingested_at"].isNotNull() & it.isNull())
        reason = F.coalesce(r["fault"], F.when(r["event_id"].isNull() | (r["event_id"] == ""), "missing_event_id")
                            .when(bad_time, "bad_time"))
        filled = [
            F.coalesce(r["source"], F.lit(DEFAULT_SOURCE)).alias("source"), r["url"].alias("url"), r["feed"].alias("feed"),
            F.coalesce(r["payload"], F.lit("{}")).alias("payload")] if content else []
        return F.struct(
            r["event_id"].alias("event_id"), F.coalesce(et, it).alias("event_time"),
            F.coalesce(it, ts_literal(as_of)).alias("ingested_at"), *filled, reason.isNull().alias("valid"), reason.alias("reason"))

    row = F.transform(F.transform(F.array(read), with_times), decoded)[0]
    return df.withColumn("__row", row).select("*", F.inline(F.array("__row"))).drop("__array", "__row")


MESSAGE_KEY = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]


def decode_messages(messages: DataFrame, as_of, content: bool = True) -> DataFrame:
    """Every topic record decoded, with lineage taken from the record itself
    (overriding any same-named body fields) and ``msg_time`` kept."""
    base = messages.select(
        F.col("msg_topic").alias("_kafka_topic"),
        F.col("msg_partition").cast("int").alias("_kafka_partition"),
        F.col("msg_offset").cast("bigint").alias("_kafka_offset"),
        F.col("msg_time"), F.col("msg_value"))
    return decode_body(base, "msg_value", as_of, content)


def normalized_messages(messages: DataFrame, as_of, distinct: bool = True) -> DataFrame:
    """Valid topic records as raw event rows, one per (topic, partition, offset).

    With ``distinct=False`` redelivered copies are kept; folds that are
    idempotent under repeats use that to skip a shuffle."""
    out = (decode_messages(messages, as_of).filter("valid")
           .select(*MESSAGE_KEY, *EVENT_FIELDS, "msg_time"))
    return out.dropDuplicates(MESSAGE_KEY) if distinct else out


def valid_message_keys(messages: DataFrame, as_of) -> DataFrame:
    """(topic, partition, offset) of the valid topic records, redelivered copies included."""
    return decode_messages(messages, as_of, content=False).filter("valid").select(*MESSAGE_KEY)


def rejected_messages(messages: DataFrame, as_of) -> DataFrame:
    """Records that cannot become raw events, with the reason and raw text;
    together with ``normalized_messages`` they split the distinct records."""
    return (decode_messages(messages, as_of).filter(~F.col("valid"))
            .select(*MESSAGE_KEY, "reason", F.col("msg_value").alias("raw_value"))
            .dropDuplicates(MESSAGE_KEY))


def decode_archive_lines(lines: DataFrame, as_of, content: bool = True) -> DataFrame:
    """Archived JSON lines decoded. Lineage and the flush stamp
    ``_consumer_ingested_at`` come from the line's own fields; ``object_key``,
    ``line_no``, ``dt`` and ``hour`` are kept for ordering and pruning."""
    dec = decode_body(lines, "line", as_of, content)
    v = F.col("__v")
    flush_text = _time_text(v, "$._consumer_ingested_at")
    return dec.select(
        "object_key", "line_no", "dt", "hour", "line",
        F.try_variant_get(v, "$._kafka_topic", "string").alias("_kafka_topic"),
        F.try_variant_get(v, "$._kafka_partition", "int").alias("_kafka_partition"),
        F.try_variant_get(v, "$._kafka_offset", "bigint").alias("_kafka_offset"),
        parse_iso_timestamp(flush_text).alias("_consumer_ingested_at"),
        *(name for name in EVENT_FIELDS if content or name not in CONTENT_FIELDS), "valid", "reason")
