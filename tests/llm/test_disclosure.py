"""Personal data and the words that give it away, on texts and people made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopscope.llm import disclosure

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def no_terms(spark):
    return spark.createDataFrame([], "term STRING, action STRING")


def spans_of(df):
    return {r.doc_id: [tuple(s) for s in r.private] for r in df.select("doc_id", "private").collect()}


def test_entities_equal_a_plain_search(spark, no_terms):
    rng = random.Random(4)
    parts = ["a@b.cd", "x.y@", "@", ".", "%", "_z@q.r", "10.0.0.1", "256", "255.", "+1 (234) 555-0199", "+", "4111 1111 1111 1111",
             "4111111111111111", "-", " ", "é", "🙂", "77", "(", "\n", "0001.2.3.4", "c@d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 40_000, "a" * 10_000, "a@b.c " * 3000, "1 " * 20_000, "+1" + "(" * 50_000, "x@" + "y." * 20_000]
    rows = [(k, t, "p", "r") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a@b.cd", None, None)], "doc_id BIGINT, text STRING, private STRING, row STRING")
    got = disclosure.with_private_spans(docs.repartition(4), no_terms)
    assert set(got.columns) == set(docs.columns) and got.count() == len(texts) + 2
    found = spans_of(got)
    for k, text in enumerate(texts):
        assert found[k] == plain_spans(text or ""), text[:200]
    assert disclosure.with_private_spans(docs.limit(0), no_terms).count() == 0


def test_running_totals_cross_blocks(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        got = spark.range(1).select(disclosure.running_totals(F.slice(F.sequence(F.lit(1), F.lit(1001)), 1, n))).first()[0]
        assert got == [k * (k + 1) // 2 for k in range(1, n + 1)]


def made_up_people():
    """A name beside its owner's address in ten texts and alone in one; a rare word in near copies only."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]

    def some(n):
        return " ".join(rng.choices(words, k=n))
    texts = [some(80) for _ in range(300)]
    texts += [f"{some(30)} Zofia zofia@mail.example {some(30)}" for _ in range(10)]
    texts += [f"{some(30)} ZOFIA {some(9)}"]
    texts += [f"{some(30)} Quentin {some(6)}" for _ in range(9)] + [f"{some(20)} Quentin q@mail.example {some(20)}" for _ in range(6)]
    copy = f"{some(40)} rareword copied@mail.example {some(40)}"
    texts += [copy.replace(copy.split()[k], "changed") for k in range(12)] + [copy] * 20
    return texts


def test_words_beside_one_entity_disclose_it(spark):
    texts = made_up_people()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(4)
    terms = disclosure.disclosing_terms(docs)
    assert {r.term: r.action for r in terms.collect()} == {"zofia": "remove", "quentin": "generalise"}
    found = disclosure.with_private_spans(docs, terms)
    clean = {r.doc_id: r.text for r in disclosure.sanitised(found).collect()}
    for k, text in enumerate(texts):
        want = re.sub(r"\S+@mail\.example", "[email]", text)
        want = re.sub("Zofia|ZOFIA", "", want).replace("Quentin", "Q.")
        assert clean[k] == want
    assert disclosure.disclosing_terms(docs.limit(0)).count() == 0


def test_overlapping_spans_are_taken_out_once(spark, no_terms):
    texts = ["é" * 100 + "+1 234 555 0199@x.yz, 10.0.0.1", "a@b.cd, " * 400, None, "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(disclosure.with_private_spans(docs, no_terms)).collect()}
    assert clean[0] == "é" * 100 + "[phone], [ip]" and clean[2] is None and clean[3] == "plain"
    assert clean[1] == "[email], " * 400
