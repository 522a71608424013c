"""Intermediate tables in shared storage, arrays summed over a corpus, and groups of sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.llm.words import mixed


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages restart from the files, so a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def array_blocks(values: np.ndarray, size: int = 1 << 16) -> pa.RecordBatch:
    """Cut one array into numbered blocks, leaving out those that are all zero."""
    rows = [(k, part.tobytes()) for k in range(0, len(values), size)
            if (part := values[k:k + size]).any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in rows], pa.int64()), pa.array([b for _, b in rows], pa.binary())],
        names=["first", "data"])


def summed_array(blocks: DataFrame, length: int, dtype=np.int64, combine=np.add) -> np.ndarray:
    """Add up arrays that tasks returned as ``array_blocks``; ``length`` bounds what is collected."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(data, dtype)
                totals[first] = combine(totals[first], part) if first in totals else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
            names=["first", "data"])

    out = np.zeros(length, dtype)
    for first, data in blocks.repartition(F.col("first")).mapInArrow(add, "first long, data binary").collect():
        part = np.frombuffer(data, dtype)
        out[first:first + len(part)] = part
    return out


def key_filter(keys: DataFrame, bits: int = 23) -> Callable[[Column], Column]:
    """A test that holds for every key of a one-column table of longs and for few others.

    The table behind it has a fixed size, so it can go to every task.  It thins out large rows
    before a join on the key; the join decides.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            table[mixed(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - bits)] = 1
        yield array_blocks(table)

    table = summed_array(keys.mapInArrow(mark, "first long, data binary"), 1 << bits, np.uint8, np.maximum)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_hold(key: pd.Series) -> pd.Series:
        return pd.Series(shared.value[mixed(key.to_numpy().view(np.uint64)) >> np.uint64(64 - bits)] > 0)
    return may_hold


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``column`` in tables that cut no group, with the bounds of their groups."""
    held: list[pa.RecordBatch] = []
    for batch in _ended(batches):
        if batch is not None and batch.num_rows:
            held.append(batch)
            if batch.column(column)[0] == batch.column(column)[-1]:
                continue
        if not held:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(column).to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        if batch is not None:
            held, bounds = table.slice(int(bounds[-2])).to_batches(), bounds[:-1]
        yield table.slice(0, int(bounds[-1])), bounds


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
