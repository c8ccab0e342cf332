"""Guardrail run: evaluate the post-load guardrails and keep an artifact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.operators import quality


def run_guardrails(datasets: dict[str, DataFrame], messages: DataFrame,
                   raw_events: DataFrame, as_of, artifact_path: str, **limits) -> DataFrame:
    """Evaluate every guardrail once, write the results (stamped with the
    clock they were evaluated at) as a JSON artifact, and return them."""
    results = quality.guardrails(datasets, messages, raw_events, as_of, **limits)
    (results.withColumn("evaluated_at", F.lit(str(as_of)))
     .coalesce(1).write.mode("overwrite").json(artifact_path))
    spark = raw_events.sparkSession
    return spark.read.schema(
        "guardrail string, dataset string, failures bigint, status string"
    ).json(artifact_path)
