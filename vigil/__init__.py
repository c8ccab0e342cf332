"""vigil: threat-intelligence feed pipelines on Apache Spark.

The package ingests exploited-vulnerability catalog snapshots, malicious-URL
feed files, polled URL lists and an event topic, models them as a star schema
with keyed upserts and a late-data aware incremental fact, checks data quality
and answers the analytical questions a security team asks of that data.

Layout:
  functions/  column expressions shared by every job
  sources/    parsers that turn raw lines and records into typed rows
  operators/  DataFrame -> DataFrame transforms (staging, marts, analytics,
              quality checks, profiles)
  plans/      jobs that write tables: loads, backfills, builds, replays
  streaming/  Structured Streaming jobs over the event topic and URL lists
  queries     one function per named query, taking (spark, tables_dir)
"""
