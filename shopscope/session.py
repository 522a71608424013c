"""Session settings for running the jobs from the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, merges small shuffle
# partitions and splits skewed ones; the jobs rely on it rather than on hints.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "shopscope", conf: dict | None = None) -> SparkSession:
    """The active session, or a new one with the job defaults; cluster settings win."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**JOB_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
