import datetime as dt

from pyspark.sql import functions as F

from vigil.functions import columns as C


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_url_host_is_a_plain_string_cut(spark):
    urls = ["https://a.example/x", "http://u:p@A.example:8080/x", "http://a.example?q=1",
            "ftp://a.example/x", "HTTP://a.example/", "http://", None, "unknown/x"]
    assert one(spark, C.url_host, urls) == [
        "a.example", "u:p@A.example:8080", "a.example?q=1", "ftp:", "HTTP:", "unknown",
        "unknown", "unknown"]


def test_blank_to_null_trims_spaces_only(spark):
    assert one(spark, C.blank_to_null, ["  a  ", "   ", "\t", None, "b"]) == [
        "a", None, "\t", None, "b"]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([(None, "x"), (None, None), ("a|b", "c"), ("a", "b|c")],
                               "a string, b string")
    keys = [r[0] for r in df.select(C.surrogate_key("a", "b")).collect()]
    assert keys[1] == "b99834bc19bbad24580b3adfa04fb947"  # md5 of '|'
    assert keys[2] == keys[3]  # the unescaped separator collides on purpose
    single = spark.createDataFrame([(None,)], "a string").select(C.surrogate_key("a"))
    assert single.first()[0] == "d41d8cd98f00b204e9800998ecf8427e"  # md5 of ''


def test_strip_whitespace_handles_unicode_spaces(spark):
    assert one(spark, C.strip_whitespace,
               [" \t url \r", "　#c", "x​y", "\x1f a \x1c"]) == [
        "url", "#c", "x​y", "a"]


def test_na_tokens_become_null_exactly(spark):
    assert one(spark, C.na_to_null, ["", "N/A", "n/a ", "nan", "NaN", "none", "None", "x"]) == [
        None, None, "n/a ", None, None, "none", None, "x"]


def test_catalog_dates_accept_two_formats_only(spark):
    got = one(spark, C.parse_feed_date,
              ["2024-01-05", "01/05/2024", "TBD", "", "2024-1-5", "2024-02-30", None])
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_feed_timestamp_is_utc_and_strict(spark):
    got = one(spark, C.parse_feed_timestamp,
              ["2026-03-01 06:21:25", "2026-03-01T06:21:25", "bad", "2026-03-01"])
    assert got[0] == dt.datetime(2026, 3, 1, 6, 21, 25)
    assert got[1:] == [None, None, None]


def test_minutes_since_rounds_half_away_from_zero(spark):
    as_of = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(dt.datetime(2026, 4, 29, 23, 59, 59, 700000),),   # 0.005 min before
         (dt.datetime(2026, 4, 30, 0, 0, 0, 300000),)],      # 0.005 min after
        "t timestamp")
    got = [r[0] for r in df.select(C.minutes_since("t", as_of)).collect()]
    assert got == [0.01, -0.01]


def test_iso_times_and_single_rounding(spark):
    import datetime as dt
    from vigil.functions.columns import minutes_since, parse_iso_timestamp
    rows = [("2026-04-01T10:00:00Z", 10), ("20260401T100000Z", 10), ("20260401T1000+0200", 8), ("2026-04-01 10:00", 10),
            ("2026-04-01T10:00:00.5+02:00", 8), ("2026-04-01", 0), ("20260401", 0), ("12:30", None), ("2026", None),
            ("2026-04-01T10:00:00 Europe/Paris", None), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "text string, hour int")
    got = df.select("hour", F.hour(parse_iso_timestamp("text")).alias("got"), F.to_date(parse_iso_timestamp("text")).alias("d")).collect()
    assert [r.got for r in got] == [r.hour for r in got]
    assert {r.d for r in got} == {dt.date(2026, 4, 1), None}
    as_of = dt.datetime(2026, 4, 1)
    near = spark.range(1).select(F.expr("timestamp'2026-03-31 23:59:59.700001'").alias("t"))
    assert near.select(minutes_since("t", as_of)).first()[0] == 0.0
