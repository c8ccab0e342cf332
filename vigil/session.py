"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every time in the feeds is UTC, and bucketing
    by day or hour must not depend on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    the session runs in local mode (tests, a laptop) is a fresh folder created
    and registered, because a machine-local folder is useless to a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="vigil-work-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the working root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Schemes that Hadoop and Arrow name differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path of a folder that Spark names, for files that Spark itself does not read or write."""
    scheme, found, rest = folder.partition(":")
    if not found:
        return fs.LocalFileSystem(), folder
    if scheme == "dbfs":
        return fs.LocalFileSystem(), f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
