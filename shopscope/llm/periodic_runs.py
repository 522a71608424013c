"""Runs of words that repeat with a period, such as looping generated text, found and collapsed.

A run is a longest stretch in which words one period apart are equal.  Every run that holds its
period at least three times begins with copies of a Lyndon word, a word sequence smaller than all
its own endings, under one of the two orders of the words.  The first phase of a suffix sorter gives
the Lyndon word at each place: it groups suffixes and moves each group's words to the suffixes that
they follow.  Two equal neighbours are then extended both ways as far as they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_THIN_OUT_ROUNDS = 12


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    All suffixes in a group begin with the same Lyndon word.  From the highest group down, each
    suffix passes this word on to the nearest earlier suffix of a lower group.  Those that receive
    it leave their group for a new one right above it; more copies received rank higher.
    """
    alphabet = sorted(set(letters))
    number = {letter: k for k, letter in enumerate(alphabet, 1)}
    group = [0, *(number[letter] for letter in letters)]  # place 0 and group 0 only mark the ends
    members: list[list[int]] = [[] for _ in range(len(alphabet) + 1)]
    for place in range(1, len(group)):
        members[group[place]].append(place)
    length = [1] * len(members)
    below = [len(alphabet), *range(len(alphabet))]
    above = [*range(1, len(alphabet) + 1), 0]
    earlier = list(range(len(group)))  # itself while a suffix waits, then the one it passed its word to
    out = [0] * len(group)
    now = below[0]
    while now:
        size, receiver, copies = length[now], 0, 0
        moved: dict[tuple[int, int], list[int]] = {}
        for place in members[now]:
            if group[place] != now:
                continue
            out[place] = size
            found = place - 1
            while earlier[found] != found:
                found = earlier[found]
            earlier[place] = found
            if found == receiver:
                copies += 1
            else:
                if receiver:
                    moved.setdefault((copies, group[receiver]), []).append(receiver)
                receiver, copies = found, 1
        if receiver:
            moved.setdefault((copies, group[receiver]), []).append(receiver)
        for copies, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, next_up = len(members), above[old]
            members.append(moved[copies, old])
            length.append(length[old] + copies * size)
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new
            for place in members[new]:
                group[place] = new
        now = below[now]
    return out[1:]


def _agreement(words: np.ndarray, first: int, second: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on, the later of the two."""
    same, size = 0, 32
    while True:
        right = words[second + same:second + same + size]
        different = np.flatnonzero(words[first + same:first + same + len(right)] != right)
        if len(different):
            return same + int(different[0])
        same += len(right)
        if len(right) < size:
            return same
        size *= 2


def _runs_within(words: np.ndarray, least_words: int, least_repeats: int) -> Iterator[tuple[int, int, int]]:
    backwards, last = words[::-1], len(words) - 1
    for ordered in (words, -words):
        root = np.array(lyndon_lengths(ordered.tolist()))
        following = np.arange(len(words)) + root
        pairs = np.flatnonzero(following < len(words))
        follower = following[pairs]
        pairs = pairs[(root[follower] == root[pairs]) & (words[follower] == words[pairs])]
        run_end: dict[int, int] = {}
        for place, period in zip(pairs.tolist(), root[pairs].tolist(), strict=True):
            if place + period <= run_end.get(period, 0):
                continue  # runs of one period share less than a period
            forward = _agreement(words, place, place + period)
            if forward < period:
                continue
            back = _agreement(backwards, last - place - period + 1, last - place + 1) if place else 0
            run_end[period] = place + period + forward
            length = back + period + forward
            if length >= max(least_words, least_repeats * period):
                yield place - back, length, period


def _stretches(words: np.ndarray, least_words: int, least_repeats: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts that can hold runs: a run has each of its words at least ``least_repeats`` times."""
    waiting = [(0, words, 0)]
    while waiting:
        first, part, rounds = waiting.pop()
        if len(part) < least_words:
            continue
        _, index, count = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[index] < least_repeats)
        if not len(rare) or rounds == _THIN_OUT_ROUNDS:
            yield first, part
            continue
        starts, ends = np.concatenate(([0], rare + 1)), np.concatenate((rare, [len(part)]))
        long = ends - starts >= least_words
        waiting += [(first + a, part[a:b], rounds + 1)
                    for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]


def find_runs(words: list, least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of so many words and periods at least, by start and period."""
    if least_repeats < 3:
        raise ValueError("runs are found from three repeats on")
    if len(words) < least_words:
        return []
    seen: dict = {}
    numbers = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    found = {run for first, part in _stretches(numbers, least_words, least_repeats)
             for start, *run_size in _runs_within(part, least_words, least_repeats)
             for run in [(first + start, *run_size)]}
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[k] for k in np.flatnonzero(keep).tolist()]


_RESULT = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                     ("collapsed", pa.string())])


def collapse_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """``docs`` (text, ...) with one more column, the struct ``repeats``.

    It holds the ``runs`` (start, length and period in words, by start and period) and the
    ``collapsed`` text: the words that no run holds after its first period, with single blanks
    between them.  Words are runs of characters other than ASCII white space; case matters.  Null and
    empty texts have no runs and an empty collapsed text.  A text of any length is searched whole.
    All columns and rows are kept; a column named ``repeats`` is replaced.
    """
    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = (text.as_py() or "").encode().split()  # bytes part at ASCII white space only
            runs = find_runs(words, least_words, least_repeats)
            rows.append({"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
                         "collapsed": b" ".join(without_repeats(words, runs)).decode()})
        return pa.array(rows, _RESULT)
    return docs.withColumn("repeats", search("text"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repeats, and digests of all runs and of the collapsed text.

    Of runs with equal repeats the first counts, then the one with the shortest period; without
    runs its columns are null.
    """
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")

    def more_repeats(best: Column, run: Column) -> Column:  # runs come by start and period
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    empty = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("top", F.aggregate("runs", empty, more_repeats))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
