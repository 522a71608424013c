"""Tables kept current by merging batches instead of recomputing.

A merge table stores, per applied batch, the additive partial sums of the
keys that batch touched (so only affected keys are written), plus an
append-only record of applied batch ids.  The current table adds a
compacted base and every recorded batch that the base does not contain, in
one grouped aggregate, so batches may arrive in any order.
A batch whose id is already recorded is skipped; a batch stopped before it
was recorded is simply written again (its folder is overwritten).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.sinks.records import append_record, read_records

LOG_SCHEMA = "kind STRING, batch_id BIGINT, location STRING, contains ARRAY<BIGINT>, recorded_at STRING"


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}/_log"


def _read_log(spark: SparkSession, target: str) -> list:
    return read_records(spark, _log_path(target), LOG_SCHEMA).collect()


def _record(spark: SparkSession, target: str, kind: str, batch_id, location: str, contains) -> None:
    append_record(spark, _log_path(target),
                  (kind, batch_id, location, contains, _dt.datetime.now(_dt.timezone.utc).isoformat()), LOG_SCHEMA)


def _current(log: list) -> tuple:
    """The base that contains the most batches (None without one), and the batches it lacks."""
    base = max((r for r in log if r.kind == "base"), key=lambda r: len(r.contains), default=None)
    contained = set(base.contains) if base else set()
    return base, [r for r in log if r.kind == "batch" and r.batch_id not in contained]


def applied_batches(spark: SparkSession, target: str) -> set[int]:
    return {r.batch_id for r in _read_log(spark, target) if r.kind == "batch"}


def pending_batches(spark: SparkSession, target: str) -> int:
    """Recorded batches not yet folded into a compacted base."""
    return len({r.batch_id for r in _current(_read_log(spark, target))[1]})


def apply_batch(spark: SparkSession, target: str, batch_id: int, partials: DataFrame) -> bool:
    """Store one batch's partial sums unless the batch was applied before; True if stored."""
    if batch_id in applied_batches(spark, target):
        return False
    location = f"{target.rstrip('/')}/batches/batch_id={batch_id}"
    partials.write.mode("overwrite").parquet(location)
    _record(spark, target, "batch", batch_id, location, None)
    return True


def merged(spark: SparkSession, target: str, schema: str, keys: list[str], combine: dict) -> DataFrame:
    """The current table: compacted base plus every recorded batch that it lacks, combined per key.

    ``combine`` maps each value column to the aggregate that merges it
    ("sum", "min" or "max").
    """
    return _merged(spark, _read_log(spark, target), schema, keys, combine)


def _merged(spark: SparkSession, log: list, schema: str, keys: list[str], combine: dict) -> DataFrame:
    base, later = _current(log)
    parts = [r.location for r in [*later, *([base] if base else [])]]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*sorted(set(parts)))
    # Sums widen decimal types; cast back so bases and batches share one schema.
    types = {f.name: f.dataType for f in rows.schema.fields}
    aggs = [getattr(F, how)(c).cast(types[c]).alias(c) for c, how in combine.items()]
    return rows.groupBy(*keys).agg(*aggs)


def compact(spark: SparkSession, target: str, schema: str, keys: list[str], combine: dict) -> None:
    """Fold every applied batch into a new base snapshot (a fresh folder, never overwritten)."""
    log = _read_log(spark, target)
    applied = sorted({r.batch_id for r in log if r.kind == "batch"})
    if not applied:
        return
    location = f"{target.rstrip('/')}/base/v-{uuid.uuid4().hex[:12]}"
    _merged(spark, log, schema, keys, combine).write.parquet(location)
    _record(spark, target, "base", None, location, applied)
