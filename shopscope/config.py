"""Run-wide settings: the as-of date and the shared checkpoint location."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# The as-of date used when a caller gives none: the close of the regular
# reporting span of the retail tables.  Production runs pass their own.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)

# Session setting that overrides DEFAULT_AS_OF for every job in the session.
AS_OF_CONF = "shopscope.asOf"


def resolve_as_of(as_of=None, spark: SparkSession | None = None) -> _dt.date:
    """Turn an as-of argument (date, datetime or ISO text) into a date.

    With no argument the session setting ``shopscope.asOf`` is used, then
    DEFAULT_AS_OF.
    """
    if as_of is None and spark is not None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of).strip()[:10])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local test session), a folder under the
    warehouse directory is chosen and registered as the checkpoint dir.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def default_output_root(spark: SparkSession) -> str:
    """Where published tables go when the caller names no output root."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shopscope_published"


def bind_as_of(sql: str, as_of=None) -> str:
    """Fill the ``{as_of}`` placeholder of a SQL text with an ISO date."""
    return sql.replace("{as_of}", resolve_as_of(as_of).isoformat())
