"""A SparkSession configured for the pipeline's batch jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for the pipeline's sessions: UTC timestamps and adaptive execution with skew
# handling. Partitioned loads set dynamic partition overwrite around each insert
# themselves, so no session-wide mode is needed.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wayfarer", conf: dict | None = None) -> SparkSession:
    """Creates or returns the session; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

