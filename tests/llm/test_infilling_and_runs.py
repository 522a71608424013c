"""Infilling texts and periodic runs against plain searches over made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import infilling, periodic_runs

SCHEMA = "doc_id BIGINT, text STRING, repeats INT, infilling STRING"
TEXTS = ["", None, " ", "one", "Ärger über 3 Dinge, isn't it?\n", "ab" * 40_000, "🙂 x 🙂\x00", "has a <S> mark",
         "a" * 70 + " " + "1" * 70, "la la " * 30, "b a n a n a " * 9 + "end", "é" * 130]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text under many ids, a repeated row, a null id, and columns named like the results."""
    rows = [(k, TEXTS[k % len(TEXTS)], 1, "x") for k in range(240)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)], SCHEMA).repartition(3)


def units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


def test_infilling_cuts_between_units_and_can_be_restored(docs):
    made = infilling.infilling_texts(docs).select("doc_id", "text", "repeats", "infilling.*")
    rows = made.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == 242 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        assert r.restored == text and r.n == len(units(text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        assert text and "<S>" not in text
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert len(units(text[:a])) + len(units(text[a:b])) + len(units(text[b:])) == r.n
        order = f"<P>{text[:a]}<S>{text[b:]}" if r.form == "psm" else f"<S>{text[b:]}<P>{text[:a]}"
        assert r.output == f"{order}<M>{text[a:b]}"
    assert infilling.infilling_texts(docs.limit(0)).count() == 0


def test_every_unit_of_every_text_is_found():
    texts = [t or "" for t in TEXTS if len(t or "") < 1000]
    found = infilling.Units(texts)
    for k in range(max(found.count) + 1):
        places = found.place_after(np.minimum(k, found.count))
        assert places.tolist() == [len("".join(units(t)[:k])) for t in texts]


def test_wavelet_matrix_counts_like_a_scan():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = infilling.WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def scanned_runs(words, least_words, least_repeats):
    """All runs by comparing the words with themselves, one period at a time."""
    found = {}
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)  # the smallest period of the stretch
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_scan_of_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 5))]
            words += (part * rng.randint(1, 7))[:rng.randint(1, 30)]
        least = rng.choice([3, 6, 12])
        assert periodic_runs.find_runs(words, least, 3) == scanned_runs(words, least, 3)
    with pytest.raises(ValueError):
        periodic_runs.find_runs([1, 1], 1, 2)


def test_lyndon_words_equal_their_definition():
    rng = random.Random(6)
    for _ in range(800):
        word = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 12))]
        want = [max(n for n in range(1, len(word) - k + 1) if all(word[k:k + n] < word[j:k + n] for j in range(k + 1, k + n)))
                for k in range(len(word))]
        assert periodic_runs.lyndon_lengths(word) == want


def test_repeats_collapse_to_their_first_period(spark, docs):
    rows = {r.text: r for r in periodic_runs.collapse_runs(docs).select("text", "repeats.*", "infilling").collect()}
    assert rows["la la " * 30].collapsed == "la"
    assert rows["b a n a n a " * 9 + "end"].collapsed == "b a n a n a end"
    assert rows[None].runs == [] and rows[None].collapsed == "" and rows["one"].collapsed == "one"
    report = periodic_runs.run_report(spark.createDataFrame(
        [(1, "x " * 30 + "a b c " * 10), (2, "x " * 30 + "y " + "z " * 30), (3, None)], "doc_id BIGINT, text STRING"))
    got = {r.doc_id: tuple(r)[1:6] for r in report.collect()}
    assert got == {1: (2, 0, 30, 1, 30_000), 2: (2, 0, 30, 1, 30_000), 3: (0, None, None, None, None)}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_long_repeating_texts_take_no_quadratic_time():
    words = ["a"] * 200_000 + ["b", "a", "c"] * 60_000
    assert [run[1:] for run in periodic_runs.find_runs(words)] == [(200_000, 1), (180_000, 3)]
