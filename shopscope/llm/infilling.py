"""Fill-in-the-middle training texts: each document is cut in three and its middle moved to the end.

Cuts fall between units: a run of ASCII letters is one unit, any other character is one by itself.
All texts of a batch make one sequence of small character classes, held in a wavelet matrix.  Ranks
of the classes that begin a unit add up to the number of units before any place, and a bisection on
that number finds all cuts of the batch at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Character classes.  A letter that follows a letter belongs to the unit before it.
LETTER_AGAIN, LETTER, DIGIT, SPACE, OTHER = range(5)
_UNIT_STARTS = (LETTER, DIGIT, SPACE, OTHER)
_CLASS_BITS = 3
_ASCII_CLASS = np.array([LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else
                         SPACE if chr(c).isspace() else OTHER for c in range(128)] + [OTHER], np.uint8)


class BitRanks:
    """How many bits are set before any place of a bit vector."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.blocks.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)))

    def rank(self, places: np.ndarray) -> np.ndarray:
        block, bit = places >> 6, (places & 63).astype(np.uint64)
        part = self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[block] + np.bitwise_count(part)


class WaveletMatrix:
    """Rank queries on a sequence of small numbers, from one bit vector per bit of the numbers."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            bit = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, len(bit) - int(np.count_nonzero(bit)), BitRanks(bit)))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of the places."""
        low, high = np.zeros_like(places[:1]), places
        for shift, zeros, ones in self.levels:
            low_ones, high_ones = ones.rank(low), ones.rank(high)
            if symbol >> shift & 1:
                low, high = zeros + low_ones, zeros + high_ones
            else:
                low, high = low - low_ones, high - high_ones
        return high - low


class Units:
    """Units of several texts that stand one after the other in one sequence."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        classes = _ASCII_CLASS[np.minimum(codes, 128)]
        again = np.zeros(len(classes), bool)
        again[1:] = (classes[1:] == LETTER) & (classes[:-1] == LETTER)
        again[self.bounds[:-1][np.diff(self.bounds) > 0]] = False
        classes[again] = LETTER_AGAIN
        self.matrix = WaveletMatrix(classes, _CLASS_BITS)
        self.before = self.begun(self.bounds)
        self.count = np.diff(self.before)

    def begun(self, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place of the sequence."""
        return sum(self.matrix.rank(symbol, places) for symbol in _UNIT_STARTS)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """Characters of each text before its unit number ``units`` (from 0), all of them if there is none."""
        wanted = self.before[:-1] + units
        low, high = self.bounds[:-1].copy(), self.bounds[1:].copy()
        while (open_ := low < high).any():  # the last place with no more than the wanted units before it
            half = (low + high + 1) >> 1
            fits = self.begun(half) <= wanted
            low, high = np.where(open_ & fits, half, low), np.where(open_ & ~fits, half - 1, high)
        return low - self.bounds[:-1]


def _rearranged(text: str, form: str, first: int, second: int) -> str:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


_RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


def _cut_texts() -> Callable[..., Column]:
    @F.arrow_udf(_RESULT)
    def cut(texts: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        texts, form = [t or "" for t in texts.to_pylist()], form.to_pylist()
        draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)]).astype(np.int64)
        rows = []
        for part in text_slices(texts):
            units = Units(texts[part])
            drawn = np.sort(draws[:, part] % (units.count + 1), axis=0)
            cuts = zip(units.count.tolist(), texts[part], form[part],
                       *(units.place_after(d).tolist() for d in drawn), strict=True)
            rows += [{"n": n, "form": f, "output": t} if f == "plain" else
                     {"n": n, "form": f, "prefix_chars": a, "middle_chars": b - a, "output": _rearranged(t, f, a, b)}
                     for n, t, f, a, b in cuts]
        return pa.array(rows, pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                                         ("middle_chars", pa.int64()), ("output", pa.string())]))
    return cut


def infilling_texts(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one more column, the struct ``infilling``.

    It holds the number of units ``n``, the ``form``, the characters of prefix and middle, and the
    ``output``.  Form "psm" puts the suffix before the middle, "spm" puts it first, and "plain"
    leaves the text as it is.  Cuts and form are drawn from a hash of ``seed`` and the doc_id, so they are
    the same on every run; repeated ids get the same draws, and null ids those of an empty id.

    Empty and null texts stay plain and give an empty output, as do texts that hold one of the three
    marks, which could not be taken apart again.  A text of any length is cut whole.  All columns
    and rows are kept; a column named ``infilling`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draw(2) % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    return docs.withColumn("infilling", _cut_texts()("text", form, draw(0), draw(1)))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of ``infilling_texts`` was made from."""
    def after(mark: str) -> Column:
        return F.locate(mark, output) + len(mark)

    def between(first: str, second: str) -> Column:
        return output.substr(after(first), F.locate(second, output) - after(first))
    middle = output.substr(after(MIDDLE), F.length(output))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's infilling text and of the text restored from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    made = infilling_texts(docs).select("doc_id", "infilling.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
