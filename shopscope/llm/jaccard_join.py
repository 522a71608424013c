"""Groups of near-duplicate texts: an exact Jaccard join as a join in a metric space.

The Jaccard distance between two sets of word shingles obeys the triangle inequality, so a pivot
tells which sets can lie near each other:

1. Single shingles are the first pivots.  A set is near the pivots it contains.  If two sets share
   enough, they share one of their rarest shingles, so each set goes to the regions of a fixed
   share of its shingles, rarest first.  Passages that many texts share come last and draw nothing.
2. Within a region, bit sketches give a lower bound of the distance.  Sets that may be near are
   linked, and the connected ones form a cluster.
3. In a cluster, some of its sets become pivots.  Each set belongs to the nearest pivot (a Voronoi
   region) and is copied to every region whose pivot is at most twice the join distance farther.
   Regions are split again in the same way and finally compared in full.

Equal sets are joined as one, whatever their number.  No text or shingle is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.storage import array_blocks, key_filter, stored, summed_array, whole_groups
from shopscope.llm.words import mixed, shingles, text_words
from shopscope.operators.graph import component_labels

_COUNTERS = 1 << 20
_LEAF = 256
_PIVOTS = 8
_SLICE = 1 << 19


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds, shingles): the distinct shingles of each row in ascending order."""
    for words in text_words(texts):
        values, bounds = shingles(words, width)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((values, row))
        row, values = row[order], values[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
        yield words.first_row, np.searchsorted(row[new], np.arange(len(bounds))), values[new]


def shingle_frequency(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, as a small number for each of a fixed number of hash values."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for words in text_words(batch.column(0)):
                totals += np.bincount((shingles(words, width)[0] >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
        yield array_blocks(totals)
    totals = summed_array(docs.select("text").mapInArrow(count, "first long, data binary"), _COUNTERS)
    usual = max(np.median(totals), 1)
    return np.log2(np.maximum(totals / usual - 1, 1) + 1).astype(np.uint8)


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text: n_shingles, a hash of the set, the shingles that choose its regions, a bit sketch.

    Bit ``h`` of a sketch is set if an odd number of shingles hash to ``h``: the bits in which two
    sketches differ are at most the shingles that only one of the sets has.
    """
    rank = docs.sparkSession.sparkContext.broadcast(shingle_frequency(docs, width))
    share = (100 - percent) / (100 + percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, values in _sets(batch.column("text"), width):
                n = np.diff(bounds)
                row = np.repeat(np.arange(len(n)), n)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values))))
                whole = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64))
                level = rank.value[values >> np.uint64(44)].astype(np.uint64)
                order = np.lexsort(((level << np.uint64(56)) | (values >> np.uint64(8)), row))
                drawn = np.where(n > 0, n + (-n * percent) // 100 + 1, 0)
                place = np.concatenate(([0], np.cumsum(drawn)))
                chosen = values[order[np.repeat(bounds[:-1] - place[:-1], drawn) + np.arange(place[-1])]]
                # Sketches of unlike sets differ in about half their bits, twice what the join allows.
                bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(n * share * 9.5, 1))).astype(np.int64))
                begin = np.concatenate(([0], np.cumsum(bits)))
                at = begin[row] + (values % bits[row].astype(np.uint64)).astype(np.int64)
                sketch = np.packbits(np.bincount(at, minlength=begin[-1]).astype(np.uint8) & 1)
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("row"), pa.array(n), pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(place.astype(np.int32)), pa.array(chosen.view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(sketch)]),
                ], names=["doc_id", "row", "n_shingles", "set", "regions", "sketch"])

    return docs.mapInArrow(describe, "doc_id long, row long, n_shingles long, set long, regions array<long>, sketch binary")


def _may_link(percent: int):
    """Chain up the sets of each region that the sketches do not tell apart: (a, b) pairs."""
    share = (100 - percent) / (100 + percent)

    def region(sets: np.ndarray, n: np.ndarray, sketches: list[bytes]) -> list[tuple[int, int]]:
        """Sets that may link have sketches of the same length or of lengths next to each other."""
        length = np.array(list(map(len, sketches)))
        out = []
        for size in np.unique(length).tolist():
            at = np.flatnonzero((length == size) | (length == 2 * size))
            if len(at) > 1:
                out += chained(sets[at], n[at], [sketches[k] for k in at.tolist()], length[at] == size, size)
        return out

    def chained(sets: np.ndarray, n: np.ndarray, sketches: list[bytes], short: np.ndarray, size: int) -> list[tuple[int, int]]:
        folded = np.zeros((len(sets), size), np.uint8)
        for k, s in enumerate(sketches):  # halves laid over each other keep the bound
            folded[k] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, size), 0)
        words, out = folded.view(np.uint64), []
        left, queue = np.arange(len(sets)), []
        while len(left):
            if not queue:
                queue.append(left[0])
                left = left[1:]
                continue
            x = queue.pop()
            apart = np.bitwise_count(words[left] ^ words[x]).sum(1)
            near = apart <= share * (n[left] + n[x]) + 1e-9
            near &= np.minimum(n[left], n[x]) * 100 >= percent * np.maximum(n[left], n[x])
            near &= short[left] | short[x]  # two long sketches are compared in full length
            out += [(sets[x], y) for y in sets[left[near]]]
            queue += left[near].tolist()
            left = left[~near]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "region"):
            sets, n = table.column("set").to_numpy(), table.column("n_shingles").to_numpy()
            sketches = table.column("sketch").to_pylist()
            pairs = {p for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b - a > 1
                     for p in region(sets[a:b], n[a:b], sketches[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.int64()), pa.array([b for _, b in pairs], pa.int64())],
                                             names=["a", "b"])
    return run


class SetJoin:
    """Exact groups among the sets of one cluster."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.radius = sets, percent, 1 - percent / 100
        self.size = np.array(list(map(len, sets)))
        self.group = np.arange(len(sets))

    def find(self, x: int) -> int:
        while self.group[x] != x:
            self.group[x] = x = self.group[self.group[x]]
        return x

    def distances(self, members: np.ndarray, pivot: int) -> np.ndarray:
        """Jaccard distances to the pivot, taken a few megabytes of shingles at a time."""
        own, out = self.sets[pivot], []
        cuts = np.flatnonzero(np.diff(np.cumsum(self.size[members]) // _SLICE, prepend=0)) if len(members) else []
        for part in np.split(members, cuts):
            if len(part):
                flat = np.concatenate([self.sets[m] for m in part])
                there = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
                shared = np.add.reduceat(there, np.concatenate(([0], np.cumsum(self.size[part])[:-1])), dtype=np.int64)
                union = self.size[part] + self.size[pivot] - shared
                # What just links counts as the join distance itself.
                linked = 100 * shared >= self.percent * union
                away = 1 - shared / union
                out.append(np.where(linked, np.minimum(away, self.radius), np.maximum(away, np.nextafter(self.radius, 1))))
        return np.concatenate(out) if out else np.zeros(0)

    def link(self, x: int, y: int) -> None:
        a, b = self.find(x), self.find(y)
        self.group[max(a, b)] = min(a, b)

    def compare(self, members: np.ndarray) -> None:
        """Link all pairs of ``members`` that share enough, by the members that hold each shingle."""
        held = np.unique(np.concatenate([self.sets[m] for m in members]), return_inverse=True)[1].astype(np.int32)
        holders = np.repeat(np.arange(len(members), dtype=np.int32), self.size[members])[np.argsort(held, kind="stable")]
        begin = np.concatenate(([0], np.cumsum(np.bincount(held))))
        start = np.concatenate(([0], np.cumsum(self.size[members])))
        for x in range(len(members)):
            own = held[start[x]:start[x + 1]]
            times = begin[own + 1] - begin[own]
            at = np.repeat(begin[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
            shared = np.bincount(holders[at], minlength=len(members))[x + 1:]
            union = self.size[members[x]] + self.size[members[x + 1:]] - shared
            for y in members[x + 1:][100 * shared >= self.percent * union].tolist():
                self.link(members[x], y)

    def take_ball(self, members: np.ndarray, pivot: int, far: np.ndarray) -> None:
        """Link all sets near the pivot to it, and join the others without them.

        Sets of the ball need no comparison with each other.  Another set can only link with those at
        least as far from the pivot as its own distance less the join distance.
        """
        inside = far <= self.radius
        ball, ball_far = members[inside], far[inside]
        for x in ball:
            self.link(x, pivot)
        for y in np.flatnonzero(~inside & (far <= 2 * self.radius + 1e-9)):
            reach = ball[ball_far >= far[y] - self.radius - 1e-9]
            if (self.distances(reach, members[y]) <= self.radius).any():
                self.link(members[y], pivot)
        self.join(members[~inside])

    def join(self, members: np.ndarray) -> None:
        """Split ``members`` into the regions of a few pivots, with the border sets copied."""
        if len(members) < 2:
            return None
        if len(members) <= _LEAF and self.size[members].sum() <= _SLICE:
            return self.compare(members)
        pivots = members[np.linspace(0, len(members) - 1, _PIVOTS).astype(int)]
        far = np.stack([self.distances(members, p) for p in pivots])
        near = far <= self.radius
        best = int(near.sum(1).argmax())
        if near[best].sum() * _PIVOTS >= len(members):
            return self.take_ball(members, pivots[best], far[best])
        inside = far <= far.min(0) + 2 * self.radius + 1e-9
        if inside.sum(1).max() > 0.7 * len(members):  # too dense a region to be split
            if self.size[members].sum() <= 8 * _SLICE:
                return self.compare(members)
            for k, x in enumerate(members):
                for y in members[k + 1:][self.distances(members[k + 1:], x) <= self.radius]:
                    self.link(x, y)
            return None
        for region in inside:
            if region.any():
                self.join(members[region])


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, row, n_shingles, component_id and component.

    ``row`` is a hash of id and text.  ``component`` names the group by its texts, so groups that
    share a doc_id stay apart; it is null for texts without words.

    Two texts are linked when their sets of ``width``-word shingles share at least ``percent`` in
    a hundred of their union; component_id is the smallest doc_id reachable over links.  A text
    with fewer words has its whole word sequence as one shingle; one without words links with
    nothing.  Repeated ids are told apart by their texts.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    described = stored(describe_sets(docs, width, percent), "text-sets")
    sets = stored(described.filter("n_shingles > 0").groupBy("set")
                  .agg(F.min("doc_id").alias("low"), F.min("row").alias("row")), "set-copies")
    one_each = described.join(sets.select("row"), "row", "left_semi").dropDuplicates(["set"])
    members = (one_each.select("set", F.explode("regions").alias("region"))
               .withColumn("members", F.count("*").over(Window.partitionBy("region"))).filter("members > 1"))
    linked = (members.drop("members").join(one_each.select("set", "n_shingles", "sketch"), "set")
              .repartition("region").sortWithinPartitions("region")
              .mapInArrow(_may_link(percent), "a long, b long"))
    clusters = component_labels(linked, "a", "b").withColumnRenamed("id", "set")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, values in _sets(batch.column("text"), width):
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([
                    part.column("label"), part.column("set"), part.column("low"),
                    pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(values)]),
                ], names=["label", "set", "low", "shingles"])

    def group(table: pa.Table) -> pa.Table:
        join = SetJoin([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], percent)
        join.join(np.arange(table.num_rows))
        root = np.array([join.find(k) for k in range(table.num_rows)])
        component, low = (table.column(c).to_pandas().groupby(root).transform("min") for c in ("set", "low"))
        return pa.Table.from_arrays([table.column("set"), pa.array(component, pa.int64()), pa.array(low, pa.int64(), from_pandas=True)],
                                    names=["set", "component", "component_id"])

    chosen = stored(clusters.join(sets, "set").select("row", "set", "low", "label"), "clusters")
    grouped = (docs.filter(key_filter(chosen.select("row"))("row")).join(chosen, "row").dropDuplicates(["set"]).select("text", "label", "set", "low")
               .mapInArrow(read_sets, "label long, set long, low long, shingles binary")
               .groupBy("label").applyInArrow(group, "set long, component long, component_id long"))
    final = sets.join(grouped, "set", "left").select(
        "set", F.coalesce("component", "set").alias("component"), F.coalesce("component_id", "low").alias("component_id"))
    return (described.join(final, "set", "left")
            .select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "component"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all columns, but of each group of near duplicates only the smallest doc_id.

    Of rows equal in id and text one stays.  Texts without words are no duplicates and stay.
    """
    groups = stored(near_duplicate_groups(docs, width, percent).filter("n_shingles > 0"), "duplicate-groups")
    several = (groups.groupBy("component").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row")).alias("first"))
               .filter("n > 1"))
    rows = stored(groups.join(several, "component")
                  .select("row", (F.col("row") == F.col("first.row")).alias("_stays")).distinct(), "duplicate-rows")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    in_group = key_filter(rows.select("row"))("_row")
    found = keyed.filter(in_group).join(rows.withColumnRenamed("row", "_row"), "_row", "left")
    single = found.filter("_stays IS NULL").drop("_stays")
    first = found.filter("_stays").drop("_stays").dropDuplicates(["_row"])
    return keyed.filter(~in_group).unionByName(single).unionByName(first).drop("_row")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose three-word shingles agree in nine of ten, grouped."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90).drop("row", "component")
