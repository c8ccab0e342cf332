"""Access to landed input tables, one Parquet dataset per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; column pruning and filters reach the scan."""
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parallelism(spark: SparkSession) -> int:
    """Tasks the session runs at once (default parallelism), or the shuffle
    partition count where the SparkContext is not reachable."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, parallelism_: int | None = None) -> DataFrame:
    """Round-robin a scan over the session's parallelism when it yields fewer
    partitions than that, so CPU-heavy decoding uses every core when the
    landing is a few large files. A landing that already splits into enough
    partitions is returned unchanged, with no extra shuffle."""
    target = parallelism_ or parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if partitions < target else df
