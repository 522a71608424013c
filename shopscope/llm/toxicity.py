"""Toxicity by the nearest labelled examples, found exactly with a block-max inverted index.

Texts become TF-IDF vectors over the terms that the labelled examples tie to one of the labels.
The index keeps the examples in small blocks; for each term and block it knows the highest weight,
so the best similarity a block could hold is known before any of its examples is looked at.
Blocks are visited by that bound until none can change the nearest neighbours: the result equals a
comparison with every example.

Neighbours vote with their squared similarity against the share of toxic texts among examples
without any such term, which is also the score of texts like them (empty texts included).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.words import text_words

BLOCK = 64


@dataclass
class ExampleIndex:
    """Unit vectors of the examples (rows), blocks of rows, and each block's highest weights."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    vectors: np.ndarray
    highest: np.ndarray
    prior: float


def term_counts(column: pa.Array, terms: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, term, count) of the terms of each text, or of those in the sorted array ``terms``.

    A term is a run of letters and digits with A-Z lower-cased.
    """
    for words in text_words(column, letters_only=True):
        row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)) + words.first_row
        term = words.number
        if terms is not None:
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            there = terms[at] == term
            row, term = row[there], at[there].astype(np.uint64)
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(row), 1), bool), (row[1:] != row[:-1]) | (term[1:] != term[:-1]))))
        yield row[first], term[first], np.diff(np.append(first, len(row)))


def build_index(examples: DataFrame, least_z: float = 6.0, most_terms: int = 1024) -> ExampleIndex:
    """Index ``examples`` (doc_id, text, toxic 0/1), a table small enough for one machine.

    A term is used when the number of toxic texts with it is at least ``least_z`` standard
    deviations from what the overall share gives; of these, the ``most_terms`` strongest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, term, _ in term_counts(batch.column("text")):
                term, at = np.unique(term, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(np.bincount(at, minlength=len(term))),
                     pa.array(np.bincount(at, toxic[row], len(term)).astype(np.int64))], names=["term", "n", "toxic"])

    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = min(max(toxic / max(total, 1), 1e-6), 1 - 1e-6)
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (examples.select("text", "toxic").mapInArrow(count, "term long, n long, toxic long")
              .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
              .filter(F.abs(z) >= least_z).orderBy(F.abs(z).desc(), "term").limit(most_terms).select("term", "n").toArrow())
    terms = chosen.column(0).to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms, idf = terms[order], np.log(1 + total / chosen.column(1).to_numpy()[order])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in _vectors(batch.column("text"), terms, idf):
                some = np.flatnonzero(part.any(1))
                empty = np.setdiff1d(np.arange(len(part)), some)
                keep = batch.slice(first, len(part)).select(["doc_id", "toxic"])
                yield pa.RecordBatch.from_arrays(
                    [*keep.take(pa.array(np.concatenate((some, empty)))).columns,
                     pa.array([part[r].tobytes() for r in some] + [None] * len(empty), pa.binary())],
                    names=["doc_id", "toxic", "vector"])

    rows = (examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), "text")
            .mapInArrow(vectors, "doc_id long, toxic long, vector binary"))
    rows = rows.toArrow() if len(terms) else examples.select("doc_id", "toxic", F.lit(None).cast("binary").alias("vector")).toArrow()
    label, there = rows.column(1).to_numpy(), rows.column(2).is_valid().to_numpy()
    ids = rows.column(0).fill_null(-1).to_numpy()[there]
    matrix = np.frombuffer(b"".join(rows.column(2).drop_null().to_pylist()), np.float32).reshape(len(ids), len(terms))
    # Examples with the same strongest term share blocks, which keeps the bounds close.
    order = np.lexsort((ids, matrix.argmax(1) if matrix.size else ids, label[there]))
    matrix = matrix[order]
    highest = np.array([matrix[k:k + BLOCK].max(0) for k in range(0, len(matrix), BLOCK)], np.float32)
    highest = highest.reshape(-(-len(matrix) // BLOCK), len(terms))
    rest = label[~there]
    return ExampleIndex(terms, idf, ids[order], label[there][order], matrix, highest,
                        (rest.sum() + share) / (len(rest) + 1))


def _vectors(column: pa.Array, terms: np.ndarray, idf: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Unit TF-IDF vectors of the texts, in slices of at most 256 rows: (first row, matrix)."""
    for begin in range(0, len(column), 256):
        part = column.slice(begin, 256)
        out = np.zeros((len(part), len(terms)), np.float32)
        for row, term, n in term_counts(part, terms):
            out[row, term.astype(np.int64)] = (1 + np.log(n)) * idf[term.astype(np.int64)]
        yield begin, out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-30)


def nearest(index: ExampleIndex, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and similarities of the ``k`` examples nearest to a unit vector; ties go to the first row."""
    used = np.flatnonzero(vector)
    weights = vector[used]
    bound = index.highest[:, used] @ weights
    rows, near = np.zeros(0, np.int64), np.zeros(0, np.float32)
    order = np.argsort(-bound, kind="stable")
    at = 0
    while at < len(order) and bound[order[at]] > 0 and (len(near) < k or bound[order[at]] >= near[-1] - 1e-6):
        blocks = order[at:at + 8]
        at += 8
        more = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        more = more[more < len(index.vectors)]
        rows = np.concatenate((rows, more))
        near = np.concatenate((near, index.vectors[np.ix_(more, used)] @ weights))
        best = np.lexsort((rows, -near))[:k]
        rows, near = rows[best], near[best]
    return rows[near > 0], near[near > 0]


def toxicity_scores(docs: DataFrame, index: ExampleIndex, k: int = 15) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1) and ``evidence``, the nearest examples' ids."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix = shared.value
        seen: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            found = []
            for _, part in _vectors(batch.column("text"), ix.terms, ix.idf) if len(ix.terms) else ():
                some = part.any(1)
                for v, there in zip(part, some, strict=True):
                    if not there:
                        found.append((ix.prior, []))
                        continue
                    key = v.tobytes()
                    if key not in seen:
                        rows, near = nearest(ix, v, k)
                        votes = near.astype(np.float64) ** 2
                        value = (votes @ ix.toxic[rows] + 0.5 * ix.prior) / (votes.sum() + 0.5)
                        if len(seen) > 5000:
                            seen.clear()
                        seen[key] = float(value), ix.ids[rows].tolist()
                    found.append(seen[key])
            found = found or [(ix.prior, [])] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                names=[*batch.schema.names, "score", "evidence"])

    docs = docs.drop("score", "evidence")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double, evidence array<long>")


def labelled_examples(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 20_000) -> DataFrame:
    """At most ``most`` labelled texts for which ``usable`` holds, chosen by a hash of their id.

    Rows without an id, a text or a label are left out; of labels that contradict each other the
    higher one counts.
    """
    chosen = (labels.filter(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))


def held_out() -> Column:
    """Every fifth document by a checksum of its id: never used for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learnt_index(spark: SparkSession, root: str) -> ExampleIndex:
    """The index of the labelled documents outside the held-out fifth."""
    return build_index(labelled_examples(spark.read.parquet(f"{root}/documents.parquet"),
                                         spark.read.parquet(f"{root}/labels.parquet"), ~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the labelled documents it rests on."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return (toxicity_scores(docs, learnt_index(spark, root))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))
