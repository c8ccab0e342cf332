"""Named queries: one function per query, each taking ``(spark, root)``.

``root`` is a folder holding the landed input tables as Parquet datasets
(``kev_rows``, ``url_feed_lines``, ``url_list_lines``, ``topic_messages``,
``event_archive_lines``). Every query rebuilds what it needs from those inputs
(parse -> raw -> staging -> marts / keyed event table -> fact) as one lazy
plan, so its work grows with the inputs; jobs that must write tables write
them under the session's shared working folder.

Windows are evaluated against ``as_of``; it defaults to ``DEFAULT_AS_OF`` so
that reruns give the same answer. Pass another instant to move the clock.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import analytics, marts, quality, staging
from vigil.operators.events import FACT_COLUMNS, fold_topic_records
from vigil.operators.incremental import DEFAULT_LOOKBACK, lookback_increment, refresh_fact
from vigil.plans import snapshot_load
from vigil.session import configure
from vigil.sources import kev as kev_source
from vigil.sources import records, url_feed
from vigil.sources.tables import read_table, spread

# The instant windowed queries are evaluated at unless told otherwise: the end
# of the covered feed span, so repeated runs over the same landing agree.
DEFAULT_AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)


class Inputs:
    """Lazily built shared frames for one query run over one landing root."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 loaded_at=None, materialize: bool = False):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of
        self.loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
        self.materialize = materialize
        self._folder = None

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """With ``materialize``, write a relation that several outputs share
        once to this run's folder and read it back, so each consumer scans
        the stored table instead of re-deriving it from the landing."""
        if not self.materialize:
            return df
        if self._folder is None:
            self._folder = _warehouse(self.spark, "relations")
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # Inputs whose per-row decoding (JSON, CSV splitting) dominates the cost.
    DECODED = ("topic_messages", "event_archive_lines", "url_feed_lines")

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return spread(df) if name in self.DECODED else df

    # -- snapshot side --------------------------------------------------------
    @cached_property
    def raw_kev(self) -> DataFrame:
        return snapshot_load.raw_kev_table(self.table("kev_rows"),
                                           self.table("url_feed_lines"), self.loaded_at)

    @cached_property
    def raw_urls(self) -> DataFrame:
        return snapshot_load.raw_url_table(self.table("url_feed_lines"), self.loaded_at)

    @cached_property
    def stg_kev(self) -> DataFrame:
        return self._stored("stg_kev", staging.stg_kev(self.raw_kev))

    @cached_property
    def stg_urlhaus(self) -> DataFrame:
        return self._stored("stg_urlhaus", staging.stg_urlhaus(self.raw_urls))

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return marts.dim_vendor(self.stg_kev)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_kev)

    @cached_property
    def dim_url(self) -> DataFrame:
        return marts.dim_url(self.stg_urlhaus)

    @cached_property
    def fact_kev(self) -> DataFrame:
        return marts.fact_kev(self.stg_kev)

    @cached_property
    def fact_url_events(self) -> DataFrame:
        return marts.fact_url_events(self.stg_urlhaus)

    # -- event side -----------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return self.table("topic_messages")

    @cached_property
    def normalized(self) -> DataFrame:
        return records.normalized_messages(self.messages, self.as_of)

    @cached_property
    def raw_events(self) -> DataFrame:
        valid = records.normalized_messages(self.messages, self.as_of, distinct=False)
        return self._stored("raw_events", fold_topic_records(valid))

    @cached_property
    def event_fact(self) -> DataFrame:
        return refresh_fact(self.raw_events, None)

    def prefetch(self, *names: str) -> "Inputs":
        """Build (and with ``materialize``, store) several shared relations
        as concurrent Spark jobs."""
        from vigil.sinks import run_concurrently
        run_concurrently(*[(lambda n=n: getattr(self, n)) for n in names])
        return self

    def relations(self) -> dict[str, DataFrame]:
        return {
            "raw_events": self.raw_events, "stg_kev": self.stg_kev,
            "stg_urlhaus": self.stg_urlhaus, "dim_vendor": self.dim_vendor,
            "dim_product": self.dim_product, "dim_url": self.dim_url,
            "fact_kev": self.fact_kev, "fact_url_events": self.fact_url_events,
            "event_fact": self.event_fact,
        }

    def snapshot_datasets(self) -> dict[str, DataFrame]:
        return {"kev": self.stg_kev, "urlhaus": self.stg_urlhaus}


# -- parsing ------------------------------------------------------------------

def kev_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog snapshot rows parsed into the raw catalog table's columns."""
    return kev_source.parse_kev_rows(Inputs(spark, root).table("kev_rows"))


def url_feed_delimiters(spark: SparkSession, root: str) -> DataFrame:
    """Each URL feed file's detected delimiter, or 'failed'."""
    return url_feed.detect_delimiters(Inputs(spark, root).table("url_feed_lines"))


def url_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """URL feed files parsed with their detected delimiters."""
    return url_feed.feed_rows(Inputs(spark, root).table("url_feed_lines"))


def url_feed_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per URL feed file: data lines, rows kept, long rows skipped, short rows
    padded and unparsable dates. Skipped lines are quarantined (file, line
    number, text) under this run's folder."""
    lines = Inputs(spark, root).table("url_feed_lines")
    url_feed.skipped_lines(lines).write.parquet(
        f"{_warehouse(spark, 'feed-parse')}/quarantine")
    return url_feed.parse_report(lines)


def event_messages_normalized(spark: SparkSession, root: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid topic records flattened to raw event columns with lineage."""
    return Inputs(spark, root, as_of).normalized


def event_messages_rejected(spark: SparkSession, root: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Topic records that cannot become raw events, with the reason."""
    return records.rejected_messages(Inputs(spark, root).messages, as_of)


def kev_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog run date: rows fetched and rows lacking a usable CVE id,
    vendor, product or date after parsing and staging."""
    return kev_source.parse_report(Inputs(spark, root).table("kev_rows"))


# -- staging and marts --------------------------------------------------------

def stg_kev(spark: SparkSession, root: str) -> DataFrame:
    """Staged catalog rows."""
    return Inputs(spark, root).stg_kev


def stg_urlhaus(spark: SparkSession, root: str) -> DataFrame:
    """Staged URL snapshot rows."""
    return Inputs(spark, root).stg_urlhaus


def raw_events_upserted(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The keyed raw event table: one row per event_id."""
    return Inputs(spark, root, as_of).raw_events


def stg_urlhaus_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The keyed raw event table without transport columns."""
    return staging.stg_urlhaus_events(Inputs(spark, root, as_of).raw_events)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Observed snapshot run dates with their parts."""
    i = Inputs(spark, root)
    return marts.dim_date(i.stg_kev, i.stg_urlhaus)


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension."""
    return Inputs(spark, root).dim_vendor


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return Inputs(spark, root).dim_product


def dim_url(spark: SparkSession, root: str) -> DataFrame:
    """URL dimension."""
    return Inputs(spark, root).dim_url


def fact_kev(spark: SparkSession, root: str) -> DataFrame:
    """Catalog fact, one row per staged row with a CVE id per load."""
    return Inputs(spark, root).fact_kev


def fact_url_events(spark: SparkSession, root: str) -> DataFrame:
    """URL snapshot fact."""
    return Inputs(spark, root).fact_url_events


def kev_with_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Catalog fact rows with vendor and product names."""
    i = Inputs(spark, root)
    return marts.kev_with_vendor(i.fact_kev, i.dim_product)


# -- analytics ----------------------------------------------------------------

def platform_health_summary(spark: SparkSession, root: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row health summary of the stream table and both facts."""
    i = Inputs(spark, root, as_of)
    # The event fact here is the raw table's first build: summarised in the
    # same pass as the raw table.
    return analytics.platform_health_summary(i.raw_events, i.fact_kev, None, as_of)


def threat_event_trends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        days: int = 14) -> DataFrame:
    """Daily events and distinct URLs over the trailing window."""
    return analytics.threat_event_trends(Inputs(spark, root, as_of).event_fact, as_of, days)


def kev_risk_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row catalog risk summary with the top five vendors."""
    i = Inputs(spark, root, as_of)
    return analytics.kev_risk_summary(i.fact_kev, i.dim_product, as_of)


def top_malicious_hosts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        days: int = 7, limit: int = 10) -> DataFrame:
    """Hosts with the most threat events over the trailing window."""
    return analytics.top_malicious_hosts(Inputs(spark, root, as_of).event_fact,
                                         as_of, days, limit)


def stream_lag_trends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      hours: int = 24) -> DataFrame:
    """Hourly mean ingestion delay of the raw event table."""
    return analytics.stream_lag_trends(Inputs(spark, root, as_of).raw_events, as_of, hours)


def latest_ingest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest ingestion time of the raw event table."""
    return analytics.latest_ingest(Inputs(spark, root, as_of).raw_events)


def top_vendors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Vendors ranked by catalog fact rows."""
    i = Inputs(spark, root)
    return analytics.top_vendors(i.fact_kev, i.dim_product, n)


def vendor_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows per vendor in the vendor dimension, top ten."""
    return analytics.vendor_frequency(Inputs(spark, root).dim_vendor)


def table_row_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row counts of raw and mart relations side by side."""
    i = Inputs(spark, root, as_of, materialize=True).prefetch(
        "raw_events", "stg_kev", "stg_urlhaus")
    return analytics.table_row_counts([
        ("raw_kev", i.stg_kev), ("raw_urlhaus_recent", i.stg_urlhaus),
        ("raw_events", i.raw_events), ("fact_kev", i.fact_kev),
        ("fact_url_events", i.fact_url_events), ("event_fact", i.event_fact)])


def host_daily_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily events and distinct URLs per host over the whole event fact."""
    return analytics.host_daily_activity(Inputs(spark, root, as_of).event_fact)


def kev_overdue_by_vendor(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vendor of the latest catalog snapshot: CVEs and overdue CVEs."""
    return analytics.kev_overdue_by_vendor(Inputs(spark, root, as_of).stg_kev, as_of)


def kev_overdue_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue entries of the latest catalog snapshot."""
    return analytics.kev_overdue_list(Inputs(spark, root, as_of).stg_kev, as_of)


def approx_daily_unique_urls(spark: SparkSession, root: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct URLs per day of event time."""
    return analytics.approx_daily_unique_urls(Inputs(spark, root, as_of).event_fact)


def approx_lag_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 95th-percentile delay per ingestion hour."""
    return analytics.approx_lag_quantiles(Inputs(spark, root, as_of).raw_events)


def approx_top_hosts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hosts holding at least one percent of threat events."""
    return analytics.approx_top_hosts(Inputs(spark, root, as_of).event_fact)


# -- profiles -----------------------------------------------------------------


# -- quality ------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null check on the staged URL status."""
    return quality.check_not_null(Inputs(spark, root).stg_urlhaus, "url_status")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness check on the URL snapshot fact's url_key."""
    return quality.check_unique(Inputs(spark, root).fact_url_events, "url_key")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-values check on the staged URL status."""
    return quality.check_accepted_values(Inputs(spark, root).stg_urlhaus, "url_status",
                                         ["online", "offline", "unknown"])


def check_clock_skew(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw events whose event time is over ten minutes after ingestion."""
    return quality.check_clock_skew(Inputs(spark, root, as_of).raw_events)


def check_recent_lineage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw events of the last day lacking lineage."""
    return quality.check_recent_lineage(Inputs(spark, root, as_of).raw_events, as_of)


def source_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness of the raw event table."""
    return quality.source_freshness(Inputs(spark, root, as_of).raw_events, as_of)


def check_min_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot run dates below the minimum row count."""
    return quality.check_min_rows(Inputs(spark, root).snapshot_datasets())


def check_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates whose row count jumped more than twenty-fold."""
    return quality.check_daily_change(Inputs(spark, root).snapshot_datasets())


def check_ingest_lag(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the raw event table's latest ingestion is too old."""
    return quality.check_ingest_lag(Inputs(spark, root, as_of).raw_events, as_of)


def check_consumer_lag(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Consumer lag summed over topic partitions."""
    i = Inputs(spark, root, as_of)
    return quality.check_consumer_lag(i.messages, i.raw_events)


def quality_suite_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 42 configured checks, one result row per check."""
    i = Inputs(spark, root, as_of, materialize=True).prefetch(
        "raw_events", "stg_kev", "stg_urlhaus")
    return quality.run_checks(i.relations(), quality.default_suite(), as_of)


def summarize_checks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pass and fail totals of the quality suite."""
    return quality.summarize_checks(quality_suite_run(spark, root, as_of))


# -- incremental fact ---------------------------------------------------------

def event_fact_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the stored event fact from the raw event table; its first build."""
    from vigil.plans.event_fact import refresh_fact_table
    from vigil.sinks import VersionedTable
    fact = VersionedTable(spark, f"{_warehouse(spark, 'event-fact')}/event_fact")
    refresh_fact_table(Inputs(spark, root, as_of).raw_events, fact)
    return fact.read()


def event_fact_lookback_increment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                  target_cutoff: dt.datetime = dt.datetime(
                                      2026, 4, 20, tzinfo=dt.timezone.utc),
                                  lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The late-data increment for a fact holding the rows ingested before
    ``target_cutoff``: staged events ingested at or after its latest
    ingestion minus the lookback."""
    from pyspark.sql import functions as F
    from vigil.functions.columns import ts_literal
    from vigil.operators.incremental import lookback_bound
    i = Inputs(spark, root, as_of, materialize=True)  # read for the bound and for the increment
    target = i.event_fact.filter(F.col("ingested_at") < ts_literal(target_cutoff))
    staged = staging.stg_urlhaus_events(i.raw_events)
    return lookback_increment(staged, lookback_bound(target, lookback)).select(*FACT_COLUMNS)


# -- jobs that write tables ---------------------------------------------------

def _warehouse(spark: SparkSession, label: str) -> str:
    from vigil.session import run_folder
    return run_folder(spark, label)


def daily_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every run date into bronze and the raw tables; per-date report."""
    i = Inputs(spark, root)
    report = snapshot_load.daily_snapshot_load(
        i.table("kev_rows"), i.table("url_feed_lines"), _warehouse(spark, "snapshot-load"),
        i.loaded_at)
    return spark.createDataFrame(report.collect(), report.schema)


def snapshot_backfill(spark: SparkSession, root: str,
                      start: dt.date = dt.date(2026, 3, 1),
                      end: dt.date = dt.date(2026, 4, 29)) -> DataFrame:
    """Replace an inclusive range of run dates in bronze and raw; per-date
    report including dates with no landing."""
    i = Inputs(spark, root)
    report = snapshot_load.snapshot_backfill(
        i.table("kev_rows"), i.table("url_feed_lines"), _warehouse(spark, "backfill"),
        start, end, i.loaded_at)
    return spark.createDataFrame(report.collect(), report.schema)


def guardrail_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Post-load guardrails with a written run artifact."""
    from vigil.plans.guardrails import run_guardrails
    i = Inputs(spark, root, as_of, materialize=True).prefetch(
        "raw_events", "stg_kev", "stg_urlhaus")
    return run_guardrails(i.snapshot_datasets(), i.messages, i.raw_events, as_of,
                          f"{_warehouse(spark, 'guardrails')}/results")


def archive_replay(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   start: tuple[str, str] | None = None,
                   end: tuple[str, str] | None = None) -> DataFrame:
    """Rebuild the keyed raw event table from the archive's (dt, hour) range
    and write it; invalid lines are skipped and counted."""
    from pyspark.sql import Observation
    from vigil.plans.replay import replay_archive
    from vigil.sinks import VersionedTable
    i = Inputs(spark, root, as_of)
    invalid = Observation("archive_lines")
    wh = _warehouse(spark, "archive-replay")
    table = VersionedTable(spark, f"{wh}/raw_events")
    table.publish(replay_archive(i.table("event_archive_lines"), as_of, start, end, invalid))
    counts = invalid.get
    spark.createDataFrame([(int(counts["lines"]), int(counts["invalid"]))],
                          "lines bigint, invalid_lines bigint").write.json(f"{wh}/replay_report")
    return table.read()


def event_history_rebuild(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the keyed raw event table from archive plus topic, each record
    applied once; writes the records with their origin, and from them the table."""
    from vigil.plans.replay import history_records, rebuild_history
    from vigil.sinks import VersionedTable
    i = Inputs(spark, root, as_of)
    wh = _warehouse(spark, "history-rebuild")
    recs = history_records(i.table("event_archive_lines"),
                           records.normalized_messages(i.messages, as_of, distinct=False),
                           as_of)
    recs.write.parquet(f"{wh}/record_origin")
    table = VersionedTable(spark, f"{wh}/raw_events")
    table.publish(rebuild_history(spark.read.schema(recs.schema).parquet(f"{wh}/record_origin")))
    return table.read()


def _fact_chain(i: Inputs, folder: str, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Run the daily refreshes in ``folder``, which keeps the valid records under ``records``."""
    from vigil.plans.event_fact import arrival_days, daily_fact_chain
    from vigil.sinks import VersionedTable
    valid = records.normalized_messages(i.messages, i.as_of, distinct=False)
    return daily_fact_chain(valid, VersionedTable(i.spark, f"{folder}/event_fact"), f"{folder}/records", lookback,
                            days=arrival_days(i.messages))


def incremental_fact_chain(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The event fact after refreshing it once per arrival day."""
    return _fact_chain(Inputs(spark, root, as_of), _warehouse(spark, "fact-chain"), lookback)


def lookback_misses(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Event ids the day-by-day fact holds stale or not at all."""
    from pyspark.sql import functions as F
    from vigil.plans.event_fact import lookback_misses as misses
    folder = _warehouse(spark, "fact-chain")
    chain = _fact_chain(Inputs(spark, root, as_of), folder)
    # The records that the chain decoded; payload and topic are not compared, so they are not stored.
    valid = spark.read.parquet(f"{folder}/records").withColumns(
        {name: F.lit(None).cast("string") for name in ("payload", "_kafka_topic")})
    return misses(fold_topic_records(valid), chain)


# -- streaming jobs -----------------------------------------------------------

def _parallelism(spark: SparkSession) -> int:
    from vigil.sources.tables import parallelism
    return parallelism(spark)


def _tasks(spark: SparkSession, path: str, bytes_each: int = 8 << 20) -> int:
    """Tasks for decoding the files at ``path``, so that none gets more when the landing grows."""
    from pyspark.sql import functions as F
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    return max(_parallelism(spark), -(-size // bytes_each))


def _run(spark: SparkSession, start, partitions: int | None = None) -> None:
    """Start a streaming query with ``partitions`` state and shuffle partitions
    (by default the session's parallelism) and wait until it has processed
    everything available."""
    from vigil.streaming import state_partitions
    with state_partitions(spark, partitions or _parallelism(spark)):
        query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_event_ingest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Consume the landed topic as a stream from its start: archive each
    micro-batch by flush hour, quarantine invalid records and upsert the
    keyed raw event table; returns the table."""
    from vigil.streaming import ingest
    configure(spark)
    wh = _warehouse(spark, "ingest")
    path = _stream_path(root, "topic_messages")
    tasks = _tasks(spark, path)
    stream = ingest.topic_file_stream(spark, path, min_partitions=tasks)
    _run(spark, lambda: ingest.start_ingest(stream, wh, f"{wh}/checkpoint", as_of), tasks)
    table = ingest.ingested_table(spark, wh)
    if table is None:
        return spark.createDataFrame([], Inputs(spark, root).raw_events.schema)
    return table


def _stream_path(root: str, name: str) -> str:
    """A table's path as a pattern, which a stream reads whether it is one file
    or a folder of part files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def live_host_event_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per host, distinct records, distinct event ids and latest broker
    time, maintained by two checkpointed streaming aggregations over records
    that a third stream decodes."""
    from pyspark.sql import functions as F
    from vigil.streaming import ingest, live
    configure(spark)
    wh = _warehouse(spark, "live-hosts")
    stream = ingest.topic_file_stream(spark, _stream_path(root, "topic_messages"), min_partitions=_parallelism(spark))
    _run(spark, lambda: live.start_append(live.delivered_hosts(stream, as_of), f"{wh}/delivered", f"{wh}/checkpoint-delivered"))
    for name, build in (("records", live.host_record_counts),
                        ("events", live.host_event_counts)):
        _run(spark, lambda: live.start_complete(build(live.delivered_hosts_stream(spark, f"{wh}/delivered")), f"{wh}/{name}",
                                                f"{wh}/checkpoint-{name}"))
    rec = live.read_latest(spark, f"{wh}/records")
    ev = live.read_latest(spark, f"{wh}/events")
    if rec is None or ev is None:
        return spark.createDataFrame(
            [], "host string, records bigint, events bigint, last_msg_time timestamp")
    return rec.join(ev, "host", "full_outer").select(
        "host", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "last_msg_time")


def live_undelivered_urls(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          grace: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """One alert per URL that the relay listed but did not deliver within ``grace``."""
    from vigil.streaming import ingest, undelivered
    configure(spark)
    wh = _warehouse(spark, "undelivered")
    lists = undelivered.list_file_stream(spark, _stream_path(root, "relay_list_lines"))
    topic = ingest.topic_file_stream(spark, _stream_path(root, "relay_messages"), min_partitions=_parallelism(spark))
    _run(spark, lambda: undelivered.start_watch(lists, topic, wh, f"{wh}/checkpoint", as_of))
    return undelivered.undelivered_alerts(spark, wh, grace)


def live_hourly_delivery_counts(spark: SparkSession, root: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hour of broker time: distinct, valid and rejected records."""
    from vigil.streaming import ingest, live
    configure(spark)
    wh = _warehouse(spark, "live-hourly")
    stream = ingest.topic_file_stream(spark, _stream_path(root, "topic_messages"),
                                         min_partitions=_parallelism(spark))
    _run(spark, lambda: live.start_complete(live.hourly_delivery_counts(stream, as_of),
                                            f"{wh}/hourly", f"{wh}/checkpoint"))
    out = live.read_latest(spark, f"{wh}/hourly")
    if out is None:
        return spark.createDataFrame(
            [], "window_start timestamp, records bigint, valid bigint, rejected bigint")
    return out


def live_event_time_windows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            lateness: str = "2 hours") -> DataFrame:
    """Hourly event counts by event time with bounded lateness; windows are
    emitted once the watermark has passed them."""
    from vigil.streaming import ingest, live
    configure(spark)
    wh = _warehouse(spark, "live-event-time")
    stream = ingest.topic_file_stream(spark, _stream_path(root, "topic_messages"),
                                         min_partitions=_parallelism(spark))
    _run(spark, lambda: live.start_append(live.event_time_windows(stream, as_of, lateness),
                                          f"{wh}/windows", f"{wh}/checkpoint"))
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, events bigint"
    ).parquet(f"{wh}/windows")


# -- added reports ------------------------------------------------------------

def reporter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per URL-feed reporter: rows, distinct URLs, span and rows online."""
    return analytics.reporter_activity(Inputs(spark, root).stg_urlhaus)


def event_source_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day of ingestion and source value: raw events and share of the day."""
    return analytics.event_source_mix(Inputs(spark, root, as_of).raw_events)


def vendor_exposure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog run date and vendor: listed CVEs and those past due."""
    return analytics.vendor_exposure_trend(Inputs(spark, root).stg_kev)


# -- lifecycles across sources ------------------------------------------------


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the archive to one copy per record; per day, files and lines
    before and records kept."""
    from vigil.plans.compaction import compact_archive
    return compact_archive(Inputs(spark, root).table("event_archive_lines"),
                           f"{_warehouse(spark, 'archive-compaction')}/archive")


def archive_republish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish archived events that the topic no longer delivers, so that a new
    consumer can rebuild everything from topics alone."""
    from vigil.plans.republish import republish
    i = Inputs(spark, root, as_of)
    return republish(i.table("event_archive_lines"), records.valid_message_keys(i.messages, as_of), as_of,
                     _warehouse(spark, "republish"))
