"""The keyed raw event table as changes that readers combine.

Every batch appends its own folded rows, so it costs what it brings, however
large the table has grown. Readers fold the rows of each event id together. A
scheduled job folds the changes of past days into a new compacted version;
after that, readers leave out those days' changes. Rows that are appended
twice, by a batch that was tried again, change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.events import merge_folded
from vigil.sinks import VersionedTable, read_or_none


class EventTable:
    """``root``/changes, by day of writing, and ``root``/compacted, whose column ``_before`` is the first day not in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.changes = f"{root.rstrip('/')}/changes"
        self.spark, self.compacted = spark, VersionedTable(spark, f"{root.rstrip('/')}/compacted")

    def append(self, folded: DataFrame, written: dt.datetime) -> None:
        """Add a batch, folded with its arrival order (``fold_ordered``)."""
        folded.withColumn("day", F.lit(written.date())).write.mode("append").partitionBy("day").parquet(self.changes)

    def _parts(self, before: dt.date | None = None) -> DataFrame | None:
        """Compacted rows and the changes since, up to a day."""
        changes, base = read_or_none(self.spark, self.changes), self.compacted.read()
        if changes is not None and before is not None:
            changes = changes.where(F.col("day") < F.lit(before))
        if base is None:
            return None if changes is None else changes.drop("day")
        first = base.select("_before").first()
        if changes is not None and first is not None:
            changes = changes.where(F.col("day") >= F.lit(first["_before"]))
        base = base.drop("_before")
        return base if changes is None else base.unionByName(changes.drop("day"))

    def read(self) -> DataFrame | None:
        """One row per event id, or None before the first batch."""
        parts = self._parts()
        return None if parts is None else merge_folded(parts)

    def compact(self, before: dt.date) -> None:
        """Fold the changes written before a day that has begun; the changes themselves stay where they are."""
        parts = self._parts(before)
        if parts is not None:
            self.compacted.publish(merge_folded(parts).withColumn("_before", F.lit(before)))
