"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many directions.  On each direction the vectors for which it is among
their most extreme ones are sorted by projection, and two vectors collide there when one lies in a
window around the other.  Near vectors have their extreme directions in common, others hardly ever
do.  Pairs that collide often enough are verified by their cosine in double precision.  How often
is enough is calibrated on vectors turned by exactly the angle that still counts.

A direction is the sum of two directions from separate lists, so a few hundred projections stand
for many thousand directions, and their number can keep the sorted lists short at any table size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.storage import stored
from shopscope.operators.graph import component_labels

KEPT = 16
LIST_LENGTH = 64
BLOCK_ROWS = 4096


def _directions(count: int, size: int) -> np.ndarray:
    """Two lists of ``count`` unit directions, orthogonal to each other as far as possible."""
    rng = np.random.default_rng(7)
    parts = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(2 * -(-count // size))]
    half = len(parts) // 2
    return np.stack([np.concatenate(parts[:half])[:count], np.concatenate(parts[half:])[:count]])


def extreme_directions(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The KEPT directions with the largest projections of each unit vector, and these projections."""
    count = directions.shape[1]
    best, code = [], []
    for part in directions:
        p = vectors @ part.T
        top = np.argsort(-np.abs(p), axis=1, kind="stable")[:, :KEPT]
        value = np.take_along_axis(p, top, 1)
        best.append(np.abs(value))
        code.append(2 * top + (value < 0))
    total = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(vectors), -1)
    both = (code[0][:, :, None] * (2 * count) + code[1][:, None, :]).reshape(len(vectors), -1)
    top = np.argsort(-total, axis=1, kind="stable")[:, :KEPT]
    return np.take_along_axis(both, top, 1), np.take_along_axis(total, top, 1)


def calibrate(directions: np.ndarray, least_cosine: float, recall: float) -> tuple[int, float]:
    """(collisions, window) that keep the share ``recall`` of pairs at exactly ``least_cosine``."""
    rng = np.random.default_rng(11)
    x, turn = rng.normal(size=(2, 4000, directions.shape[2]))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turn -= (turn * x).sum(1, keepdims=True) * x
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-30)
    (a, p), (b, q) = (extreme_directions(v, directions) for v in (x, least_cosine * x + math.sqrt(1 - least_cosine**2) * turn))
    same = a[:, :, None] == b[:, None, :]
    gap = np.abs(p[:, :, None] - q[:, None, :])
    window = float(np.quantile(gap[same], 0.999)) if same.any() else math.inf
    hits = np.sort((same & (gap <= window)).sum((1, 2)))
    return max(1, int(hits[int((1 - recall) * len(hits))])), window


def _compare(least_cosine: float, needed: int, window: float):
    """Verify the collisions of one direction's list, or of two blocks of a long list."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        direction = key[0].as_py()
        ids = rows.column("node").to_numpy()
        order = np.lexsort((ids, rows.column("value").to_numpy()))
        rows, ids = rows.take(pa.array(order)), ids[order]
        unit = np.frombuffer(b"".join(rows.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        lists = np.frombuffer(b"".join(rows.column("directions").to_pylist()), np.int64).reshape(len(ids), KEPT)
        block, value = rows.column("block").to_numpy(), rows.column("value").to_numpy()
        two = key[1].as_py() != key[2].as_py()
        # One column per direction of the list's vectors: products of rows count common directions.
        used, column = np.unique(lists, return_inverse=True)
        marks = np.zeros((len(ids), len(used)), np.float32)
        np.put_along_axis(marks, column.reshape(lists.shape), 1, 1)
        earlier = marks[:, :int(np.searchsorted(used, direction))]
        links, chain = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a in range(0, len(ids), 512):
            part = slice(a, a + 512)
            last = int(np.searchsorted(value, value[part][-1] + window, "right"))
            rest = slice(a, last)
            good = (marks[part] @ marks[rest].T >= needed) & (value[rest] - value[part, None] <= window)
            good &= np.arange(a, last) > np.arange(len(ids))[part, None]
            if two:
                good &= block[part, None] != block[rest]
            if good.any():
                good &= unit[part] @ unit[rest].T >= least_cosine
                if earlier.shape[1]:  # a pair counts on the first direction that it shares
                    good &= earlier[part] @ earlier[rest].T == 0
                links[part] += good.sum(1)
                links[rest] += good.sum(0)
                for x, y in enumerate(good):
                    if y.any():  # links to one vector of each connected group stand for all others
                        groups = np.unique(chain[np.append(a + np.flatnonzero(y), a + x)])
                        if len(groups) > 1:
                            chain[np.isin(chain, groups)] = groups[0]
        return pa.Table.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[chain])], names=["node", "links", "other"])
    return run


def vector_groups(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    n_links counts the other vectors found with at least ``least_cosine``; component_id is the
    smallest vec_id reachable.  Vectors that are null, zero or hold null or non-finite components,
    or whose length differs from the most frequent one, link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce((length > 0) & (length < float("inf")) & ~F.isnan(length), F.lit(False))
    rows = stored(rows.select("vec_id", F.when(usable, F.transform("v", lambda x: x / length)).alias("unit"))
                  .withColumn("node", F.monotonically_increasing_id()), "unit-vectors")
    sizes = rows.filter("unit IS NOT NULL").groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    if sizes is None:
        return rows.select("vec_id", *alone)
    size, total = sizes
    count = max(8, math.isqrt(total * KEPT // (4 * LIST_LENGTH)) + 1)
    directions = _directions(count, size)
    needed, window = calibrate(directions, least_cosine, recall)

    def place(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                unit = part.column("unit").flatten().to_numpy().reshape(len(part), size)
                lists, values = extreme_directions(unit, directions)
                packed = [pa.array([r.tobytes() for r in x], pa.binary()).take(pa.array(np.repeat(np.arange(len(part)), KEPT)))
                          for x in (unit, np.sort(lists, 1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(np.repeat(np.arange(len(part)), KEPT))), pa.array(lists.ravel()),
                     pa.array(values.ravel()), *packed], names=["node", "direction", "value", "unit", "directions"])

    placed = (rows.filter(F.size("unit") == size).select("node", "unit")
              .mapInArrow(place, "node long, direction long, value double, unit binary, directions binary"))
    # Long lists are dealt to blocks, and every two blocks meet in a task of their own.
    lengths = stored(placed.groupBy("direction").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "list-lengths")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j"))))
    compared = stored(placed.join(lengths, "direction").withColumn("block", block)
                      .select("node", "direction", "value", "unit", "directions", "block", met.alias("meet"))
                      .groupBy("direction", F.col("meet.i").alias("i"), F.col("meet.j").alias("j"))
                      .applyInArrow(_compare(least_cosine, needed, window), "node long, links long, other long")
                      .filter("links > 0"), "vector-links")
    labels = component_labels(compared, "node", "other").withColumnRenamed("id", "node")
    joined = (rows.select("vec_id", "node").join(compared.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
              .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    lowest = joined.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return joined.join(lowest, "label").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with a cosine of 0.9 or more, grouped."""
    return vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
