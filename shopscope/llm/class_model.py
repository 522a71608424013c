"""Language-model scores from word classes (Brown clustering by exchange).

Every word belongs to a class; a text's probability is the product of class transitions and of
word emissions within the classes.  The model has these parts:

- The corpus-wide count of every word of the training documents.
- Units: frequent words are units of their own, every other word belongs to the unit of its
  last three bytes.  Their number is a parameter, so the class model has a fixed size while the
  word counts grow with the corpus.
- Classes of units.  Each round counts, over all training documents, which classes stand before
  and after each unit, then moves units one at a time to the class with the highest likelihood.
- Probabilities: transitions smoothed towards the class frequency, add-one emissions.  A word
  outside the training documents counts as one unseen word of its unit, so the probabilities of
  all next words add up to one.

A null text is an empty one: only its end token is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.storage import array_blocks, stored, summed_array
from shopscope.llm.words import Words, text_words

ENDINGS = 4096
LISTED_WORDS = 1 << 20


@dataclass
class WordTable:
    """Counts of the training documents; the arrays hold at most ``LISTED_WORDS`` frequent words."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    n_units: int
    unit_tokens: np.ndarray
    unit_words: np.ndarray


def _ending(words: Words) -> np.ndarray:
    """The unit of a rare word: a number below ENDINGS from its last three bytes."""
    out = np.zeros(len(words.start), np.uint64)
    for k in range(1, 4):
        there = words.end - k >= words.start
        out[there] = out[there] * np.uint64(257) + words.data[words.end[there] - k] + np.uint64(1)
    return ((out * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts: how often each word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch.column(0)):
                number, at, n = np.unique(words.number, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.view(np.int64)), pa.array(_ending(words)[at].astype(np.int32)),
                     pa.array(n)], names=["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _least_count(histogram: list, most: int) -> int:
    """The smallest count such that at most ``most`` words occur that often."""
    total, least = 0, None
    for n, words in sorted(histogram, reverse=True):
        total += words
        if total > most:
            break
        least = n
    return least if least is not None else (max(n for n, _ in histogram) + 1 if histogram else 1)


def word_table(counts: DataFrame, documents: int, units: int) -> WordTable:
    """Choose the frequent words and sum up the rest by unit; unit 0 is the end of a document."""
    histogram = [(n, w) for n, w in counts.groupBy("n").count().collect()]
    unit_least, listed_least = _least_count(histogram, units), _least_count(histogram, LISTED_WORDS)
    listed = counts.filter(F.col("n") >= listed_least).select("word", "ending", "n").toArrow()
    word, ending, n = (listed.column(k).to_numpy() for k in range(3))
    order = np.argsort(word.view(np.uint64))
    word, ending, n = word.view(np.uint64)[order], ending[order].astype(np.int64), n[order]
    own = n >= unit_least
    unit = 1 + ending
    unit[own] = 1 + ENDINGS + np.arange(own.sum())
    n_units = 1 + ENDINGS + int(own.sum())
    unit_tokens, unit_words = np.zeros(n_units, np.int64), np.zeros(n_units, np.int64)
    unit_tokens[0], unit_tokens[unit[own]] = documents, n[own]
    for e, tokens, words in (counts.filter(F.col("n") < unit_least).groupBy("ending")
                             .agg(F.sum("n"), F.count("*")).collect()):
        unit_tokens[1 + e], unit_words[1 + e] = tokens, words
    return WordTable(sum(a * b for a, b in histogram) + documents,
                     sum(b for _, b in histogram) + (documents > 0), word, n, unit, n_units,
                     unit_tokens, unit_words)


ENCODED = ("row long, doc_id long, held_out boolean, n_tokens long, n_listed long, listed_sum double, "
           "rare_sum double, units binary, unlisted array<long>")


def encode_units(docs: DataFrame, table: WordTable) -> DataFrame:
    """Each text as units, with the sums over its listed words and the words left to look up."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        keys = np.append(t.words, np.uint64(2**64 - 1))
        log_count, unit_of = np.log10(np.append(t.counts, 0) + 1.0), np.append(t.units, 0)
        for batch in batches:
            for words in text_words(batch.column("text")):
                rows, n_rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)), len(words.bounds) - 1
                at = np.searchsorted(t.words, words.number)
                listed = keys[at] == words.number
                listed &= at < len(t.words)
                unit = np.where(listed, unit_of[at], 1 + _ending(words))
                value = np.where(listed, log_count[at], 0.0)
                ends = words.bounds[1:]
                coded = np.insert(unit.astype(np.uint16), ends, 0)  # an end token after each text
                places = 2 * np.concatenate(([0], ends + np.arange(1, n_rows + 1)))
                kept = np.concatenate(([0], np.cumsum(np.bincount(rows[~listed], minlength=n_rows))))
                part = batch.slice(words.first_row, n_rows)
                n_tokens = np.diff(words.bounds) + 1
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id"), part.column("held_out"), pa.array(n_tokens),
                    pa.array(np.bincount(rows[listed], minlength=n_rows)),
                    pa.array(np.bincount(rows, value, n_rows)),
                    pa.array(np.bincount(rows, np.where(unit <= ENDINGS, value, 0.0), n_rows)),
                    pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(places.astype(np.int32)),
                                                                pa.py_buffer(coded)]),
                    pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)),
                                             pa.array(words.number[~listed].view(np.int64))),
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_listed", "listed_sum", "rare_sum",
                          "units", "unlisted"])

    return docs.mapInArrow(encode, ENCODED)


def _neighbour_counts(encoded: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class stands before and after each unit: an array (2, units, classes)."""
    n = len(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * n * k, np.int64)
        for batch in batches:
            units = np.frombuffer(b"\0\0" + b"".join(batch.column(0).to_pylist()), np.uint16).astype(np.int64)
            totals[:n * k] += np.bincount(units[1:] * k + classes[units[:-1]], minlength=n * k)
            totals[n * k:] += np.bincount(units[:-1] * k + classes[units[1:]], minlength=n * k)
        yield array_blocks(totals)

    blocks = (encoded.filter(~F.col("held_out")).select("units")
              .mapInArrow(count, "first long, data binary"))
    return summed_array(blocks, 2 * n * k).reshape(2, n, k)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange(around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move units, most frequent first, to the class that gives the highest likelihood."""
    before, after = around.astype(np.float64)
    k = before.shape[1]
    pairs = np.zeros((k, k))
    np.add.at(pairs, classes, after)
    size = before.sum(1)
    total = np.bincount(classes, size, k)
    classes = classes.copy()
    for u in np.argsort(-size):
        if not size[u]:
            break
        b, a, old = before[u], after[u], classes[u]
        pairs[:, old] = np.maximum(pairs[:, old] - b, 0)
        pairs[old] = np.maximum(pairs[old] - a, 0)
        total[old] -= size[u]
        left, right = np.flatnonzero(b), np.flatnonzero(a)
        gain = (_x_log_x(pairs[left] + b[left, None]) - _x_log_x(pairs[left])).sum(0)
        gain += (_x_log_x(pairs[:, right] + a[right]) - _x_log_x(pairs[:, right])).sum(1)
        gain -= 2 * (_x_log_x(total + size[u]) - _x_log_x(total))
        new = int(np.argmax(gain))
        classes[u] = new
        pairs[:, new] += b
        pairs[new] += a
        total[new] += size[u]
    return classes


def learn_classes(encoded: DataFrame, table: WordTable, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, and the counts of class pairs in the training documents."""
    order = np.argsort(-table.unit_tokens, kind="stable")
    classes = np.zeros(table.n_units, np.int64)
    classes[order] = np.arange(table.n_units) % k
    best, found = -np.inf, None
    for left in range(rounds, -1, -1):
        around = _neighbour_counts(encoded, classes, k)
        pairs = np.zeros((k, k))
        np.add.at(pairs, classes, around[1])
        fit = _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(1)).sum()
        if fit > best:
            best, found = fit, (classes, pairs)
        if left:
            classes = exchange(around, classes)
    return found


def class_scores(docs: DataFrame, held_out, classes: int = 64, units: int = 12_000, rounds: int = 5,
                 pull: float = 20.0) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a class model of those not ``held_out``.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens (words and one end token),
    n_known (tokens that the training documents hold), train_tokens, base_score (log10 of the
    add-one word frequencies) and score (log10 of the class model's probability).  ``held_out``
    is a boolean column expression; null counts as false.  ``pull`` is the weight, in tokens, of
    a class's overall frequency in each transition.  Repeated rows are scored each on its own.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    table = word_table(counts, training.count(), units)
    encoded = stored(encode_units(docs.withColumn("row", F.monotonically_increasing_id()), table), "units")
    unit_class, pairs = learn_classes(encoded, table, classes, rounds)

    size = pairs.sum(0)
    share = (size + 1) / (size.sum() + classes)
    transition = np.log10((pairs + pull * share) / (pairs.sum(1, keepdims=True) + pull))
    members = np.bincount(unit_class, minlength=classes)
    tokens = np.bincount(unit_class, table.unit_tokens, classes)
    emission = np.log10((table.unit_tokens + 1) / (tokens + members)[unit_class])
    rare = slice(1, 1 + ENDINGS)
    emission[rare] -= np.log10(table.unit_tokens[rare] + table.unit_words[rare] + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for k, text in enumerate(batch.column("units")):
                u = np.frombuffer(text.as_buffer(), np.uint16)
                c = unit_class[u]
                found[k] = emission[u].sum() + transition[np.concatenate((unit_class[:1], c[:-1])), c].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)],
                                             names=[*batch.schema.names[:-1], "class_sum"])

    columns = ["row", "doc_id", "held_out", "n_tokens", "n_listed", "listed_sum", "rare_sum"]
    scored = encoded.select(*columns, "units").mapInArrow(
        score, ", ".join(f"{c} {encoded.schema[c].dataType.simpleString()}" for c in columns) + ", class_sum double")
    looked_up = (encoded.select("row", F.explode("unlisted").alias("word"))
                 .join(counts.select("word", "n"), "word")
                 .groupBy("row").agg(F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias("found_sum")))
    end_known = int(table.unit_tokens[0] > 0)
    end_value = float(np.log10(table.unit_tokens[0] + 1))
    found_sum = F.coalesce("found_sum", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_listed") + F.coalesce("n_found", F.lit(0)) + end_known).alias("n_known"),
        F.lit(table.tokens).cast("long").alias("train_tokens"),
        (F.col("listed_sum") + found_sum + end_value
         - F.col("n_tokens") * float(np.log10(table.tokens + table.distinct + 1))).alias("base_score"),
        (F.col("class_sum") + F.col("rare_sum") + found_sum).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learnt from those whose id does not hash to the held-out seventh."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return class_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
