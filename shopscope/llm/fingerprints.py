"""I-Match fingerprints over randomised lexicons, and how they react to an edited text.

The lexicon holds the terms of a chosen band of document frequency: neither those that most texts
share nor those of single texts.  Random subsets of the lexicon are drawn at several sizes.  For
each subset, a text's distinct terms are sorted and hashed together; two texts agree on a subset
when they use exactly the same of its terms.  The fingerprint is the list of these hashes.  A text
without lexicon terms is fingerprinted by all its distinct terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.storage import array_blocks, key_filter, stored, summed_array
from shopscope.llm.words import mixed, text_words

# A subset holds one in so many lexicon terms; SUBSETS of them are drawn at each size.
SIZES = (8, 32, 128, 512)
SUBSETS = 32
_ALL = len(SIZES) * SUBSETS
_COUNTER_BITS = 20


@dataclass
class Lexicon:
    """Sorted terms; subset ``subset[k]`` for ``bounds[t] <= k < bounds[t + 1]`` holds term ``t``."""

    terms: np.ndarray
    bounds: np.ndarray
    subset: np.ndarray


def _drawn(terms: np.ndarray, subset: int) -> np.ndarray:
    """Places of the terms that a subset holds."""
    return np.flatnonzero(mixed(terms ^ np.uint64(0x1234567 * (subset + 1))) % np.uint64(SIZES[subset // SUBSETS]) == 0)


def build_lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.2) -> Lexicon:
    """Terms that between ``least_share`` and ``most_share`` of all distinct texts hold.

    As texts hold a few hundred distinct terms on average, at most a few hundred divided by
    ``least_share`` terms can reach the lower bound, however many texts there are.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for words in text_words(batch.column(0)):
                totals += np.bincount(_counter(_distinct(words.number, words.bounds)[1]), minlength=len(totals))
        yield array_blocks(totals)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch.column(0)):
                term, n = np.unique(_distinct(words.number, words.bounds)[1], return_counts=True)
                term, n = (x[shared.value[_counter(term)]] for x in (term, n))
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])

    # Copies count once: the words of a text that is often repeated are no common words.
    copy = F.xxhash64("text")
    copies = stored(docs.groupBy(copy.alias("copy")).agg(F.count("*").alias("n")), "text-copies")
    total = copies.count()
    repeated = key_filter(copies.filter("n > 1").select("copy"))(copy)
    once = docs.filter(~repeated).select("text").union(docs.filter(repeated).select("text", copy.alias("copy")).dropDuplicates(["copy"]).select("text"))
    # Terms share a fixed number of counters.  One whose counter stays low is rare and need not be counted by itself.
    totals = summed_array(docs.select("text").mapInArrow(add_up, "first long, data binary"), 1 << _COUNTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(totals >= least_share * total)
    found = (once.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .filter((F.col("n") >= least_share * total) & (F.col("n") <= max(1, most_share * total)))
             .select("term").toArrow().column(0).to_numpy())
    terms = np.sort(found.view(np.uint64))
    drawn = [_drawn(terms, k) for k in range(_ALL)]
    subset = np.repeat(np.arange(_ALL), list(map(len, drawn)))
    term = np.concatenate(drawn)
    order = np.argsort(term, kind="stable")
    return Lexicon(terms, np.searchsorted(term[order], np.arange(len(terms) + 1)), subset[order])


def _counter(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _in_order(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each run of values that begins at a place of ``first``; their order counts."""
    place = np.arange(len(values)) - np.repeat(first, np.diff(first, append=len(values)))
    factors = np.full(int(place.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64)
    factors[0] = 1
    return mixed(np.add.reduceat(values * np.multiply.accumulate(factors)[place], first))


def _distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of the sorted distinct values of each row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return row[new], values[new]


def subset_hashes(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row of 16-bit hashes for each text; 0 where a text has no term of the subset."""
    out = np.zeros((len(texts), _ALL), np.uint16)
    if not len(lexicon.terms):
        return out
    for words in text_words(texts):
        at = np.minimum(np.searchsorted(lexicon.terms, words.number), len(lexicon.terms) - 1)
        listed = lexicon.terms[at] == words.number
        bounds = np.concatenate(([0], np.cumsum(listed)))[words.bounds]
        row, term = _distinct(at[listed], bounds)
        times = lexicon.bounds[term + 1] - lexicon.bounds[term]
        place = np.repeat(lexicon.bounds[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        key = np.repeat(row, times) * _ALL + lexicon.subset[place]
        order = np.argsort(key, kind="stable")  # keeps the terms of a subset sorted
        key, value = key[order], mixed(np.repeat(lexicon.terms[term], times)[order])
        first = np.flatnonzero(np.diff(key, prepend=-1))
        if len(first):
            total = _in_order(value, first) >> np.uint64(48)
            out[words.first_row + key[first] // _ALL, key[first] % _ALL] = np.maximum(total, 1)
    return out


def all_term_hashes(texts: pa.Array) -> np.ndarray:
    """As ``subset_hashes``, with all terms of the texts as the lexicon; 0 throughout only without words."""
    out = np.zeros((len(texts), _ALL), np.uint16)
    for words in text_words(texts):
        row, term = _distinct(words.number, words.bounds)
        value = mixed(term)

        def total(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first = np.flatnonzero(np.diff(row[at], prepend=-1))
            hashed = _in_order(value[at], first) if len(first) else np.zeros(0, np.uint64)
            return words.first_row + row[at][first], np.maximum(hashed >> np.uint64(48), 1)

        for k in range(_ALL):
            of, hashed = total(_drawn(term, k))
            out[of, k] = hashed
        of, hashed = total(np.arange(len(row)))
        none = ~out[of].any(1)  # a few words may be in no subset
        out[of[none], 0] = hashed[none]
    return out


def text_fingerprints(texts: list[str], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints, and which of them come from all terms for want of lexicon terms."""
    marks = subset_hashes(pa.array(texts, pa.string()), lexicon)
    bare = ~marks.any(1)
    if bare.any():
        marks[bare] = all_term_hashes(pa.array([texts[k] for k in np.flatnonzero(bare)], pa.string()))
    return marks, bare


def text_likeness(x: list[str], y: list[str], of_x: tuple[np.ndarray, np.ndarray], of_y: tuple[np.ndarray, np.ndarray]) -> list[float]:
    """Likeness of each text of ``x`` and its counterpart in ``y``, given their fingerprints.

    Where only one of them has lexicon terms, both are compared by all their terms.
    """
    (a, bare_a), (b, bare_b) = of_x, of_y
    apart = np.flatnonzero(bare_a != bare_b)
    if len(apart):
        a, b = a.copy(), b.copy()
        a[apart], b[apart] = (all_term_hashes(pa.array([t[k] for k in apart], pa.string())) for t in (x, y))
    return [likeness(p, q) for p, q in zip(a, b, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the subsets that either text has terms of.

    Taken at the smallest subsets of which a quarter are in use, where the share comes closest to
    the share of common terms.  Equal fingerprints give 1.
    """
    if np.array_equal(a, b):
        return 1.0
    used = (a | b) > 0
    for k in reversed(range(0, _ALL, SUBSETS)):
        part = used[k:k + SUBSETS]
        if part.sum() >= SUBSETS // 4 or not k:
            same = (a[k:k + SUBSETS] == b[k:k + SUBSETS]) & part
            return float(same.sum() / max(part.sum(), 1))
    return 0.0


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows in runs of ascending (doc_id, text), each run led by the last row of the run before.

    ``guest`` marks the leading copies.  The first run is led by the last row of all, so every
    other row follows the one that comes next in descending order.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("id"),
                       F.xxhash64("text").alias("h"))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inner = sorted(set(docs.stat.approxQuantile("id", [k / runs for k in range(1, runs)], 0.2 / runs))) if runs > 1 else []
    splits = [-float("inf"), *(inner or [0.0]), float("inf")]
    placed = (Bucketizer(splits=splits, inputCol="at", outputCol="run")
              .transform(docs.withColumn("at", F.col("id").cast("double"))).drop("at").withColumn("run", F.col("run").cast("int")))
    lasts = sorted(placed.groupBy("run").agg(F.max(F.struct("id", "h")).alias("last")).collect())
    moves = [(a.last.id, a.last.h, lasts[(k + 1) % len(lasts)].run) for k, a in enumerate(lasts)]
    guests = docs.sparkSession.createDataFrame(moves, "id long, h long, run int")
    led = (docs.join(F.broadcast(guests), ["id", "h"]).dropDuplicates(["id", "h", "run"])
           .select("doc_id", "text", "id", "h", "run", F.lit(True).alias("guest")))
    return (placed.withColumn("guest", F.lit(False)).unionByName(led).repartition("run")
            .sortWithinPartitions("run", F.col("guest").desc(), "id", "h"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half taken from the next document.

    The next document is the one before in ascending order of id (then of text hash); the first
    one's next is the last.  Null texts are empty ones, a null id comes first.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(build_lexicon(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = ""
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                guest = batch.column("guest").to_pylist()
                before = [following, *texts[:-1]]
                edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, before, strict=True)]
                every, bare = text_fingerprints([following, *texts], lexicon.value)
                marks, of_texts = every[1:], (every[1:], bare[1:])
                new_marks, _ = of_edited = text_fingerprints(edited, lexicon.value)
                near_edited = text_likeness(texts, edited, of_texts, of_edited)
                near_next = text_likeness(texts, before, of_texts, (every[:-1], bare[:-1]))
                following = texts[-1]
                keep = [r for r, g in enumerate(guest) if not g]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(keep, pa.int64())),
                    pa.array([len(texts[r]) for r in keep], pa.int64()),
                    pa.array([hashlib.sha256(edited[r].encode()).hexdigest() for r in keep], pa.string()),
                    pa.array([marks[r].tobytes().hex() for r in keep], pa.string()),
                    pa.array([new_marks[r].tobytes().hex() for r in keep], pa.string()),
                    pa.array([near_edited[r] for r in keep], pa.float64()),
                    pa.array([near_next[r] for r in keep], pa.float64()),
                ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _with_next(docs).select("doc_id", "text", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
