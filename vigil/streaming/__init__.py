"""Structured Streaming jobs over the event topic and the polled URL lists."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

#: Cheaper checkpoints for streams of many small batches: the state writes its changes instead of a snapshot, and files
#: are put in place through Hadoop's FileSystem, which on local and mounted folders starts fewer processes for each.
SMALL_BATCHES = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None, small_batches: bool = False):
    """Start streaming queries with ``partitions`` state/shuffle partitions
    and RocksDB state.

    A stateful query fixes its partition count and state store in the
    checkpoint when it first starts. Sizing partitions to the cluster's
    parallelism (rather than the session default) keeps each micro-batch from
    running hundreds of near-empty state-store tasks; RocksDB keeps
    deduplication state, which grows with the stream, off the JVM heap. With
    ``small_batches`` their checkpoints cost less per batch. What the session
    already chose is kept. Settings are restored after."""
    changes = {k: v for k, v in SMALL_BATCHES.items() if small_batches and k not in spark.conf.getAll}
    if partitions:
        changes["spark.sql.shuffle.partitions"] = str(partitions)
    current = spark.conf.get(PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        changes[PROVIDER] = ROCKSDB
    old = {k: spark.conf.get(k, None) for k in changes}
    for k, v in changes.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
