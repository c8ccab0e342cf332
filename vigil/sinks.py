"""Writers at the edge of the jobs.

* Snapshot tables are Parquet partitioned by ``run_date``; a rerun replaces
  only the dates it writes (dynamic partition overwrite).
* Keyed tables (the raw event table, the event fact) are rewritten whole on
  each change into a new version folder; readers take the newest version that
  carries a ``_SUCCESS`` marker, so a replacement is atomic for them and a
  failed write is never seen. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_partitions(df: DataFrame, path: str, partition_by: str = "run_date") -> None:
    """Replace exactly the partitions present in ``df``; keep the others.
    Rows are clustered by the partition column first so each date is written
    by few tasks instead of every task writing a small file per date; a date
    larger than the advisory partition size is split over several."""
    (df.hint("rebalance", partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def append_partitions(df: DataFrame, path: str, partition_by: str = "run_date") -> None:
    """Append rows to a date-partitioned table."""
    df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None):
    """The Parquet table at ``path``, or None when nothing was written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


class VersionedTable:
    """A table replaced as a whole: ``<root>/v=<n>-<attempt>/`` folders.

    Every write goes to a new folder, so nothing is ever overwritten or
    deleted; a failed attempt leaves a folder without ``_SUCCESS`` that
    readers ignore."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hpath = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hpath(self.root)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _complete(self) -> dict[int, str]:
        """Committed versions and their folders (first attempt name wins)."""
        if not self._fs.exists(self._path):
            return {}
        out: dict[int, str] = {}
        for st in self._fs.listStatus(self._path):
            name = st.getPath().getName()
            number = name[2:].split("-", 1)[0]
            if not (name.startswith("v=") and number.isdigit()):
                continue
            if self._fs.exists(self._hpath(st.getPath(), "_SUCCESS")):
                v = int(number)
                if v not in out or name < out[v]:
                    out[v] = name
        return out

    def latest_version(self) -> int | None:
        versions = self._complete()
        return max(versions) if versions else None

    def has_version(self, version: int) -> bool:
        return version in self._complete()

    def read(self, version: int | None = None) -> DataFrame | None:
        versions = self._complete()
        if not versions:
            return None
        version = max(versions) if version is None else version
        return self.spark.read.parquet(f"{self.root}/{versions[version]}")

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``, which must be
        newer than the latest); it becomes visible once the write has
        committed its ``_SUCCESS`` marker."""
        latest = self.latest_version()
        if version is None:
            version = 1 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            raise ValueError(f"version {version} is not newer than {latest}")
        attempt = uuid.uuid4().hex[:8]
        self.last_path = f"{self.root}/v={version:06d}-{attempt}"
        df.write.mode("errorifexists").parquet(self.last_path)
        return version


def run_concurrently(*writes):
    """Run independent writes as concurrent Spark jobs (one driver thread
    each) and return their results in order; the first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]
