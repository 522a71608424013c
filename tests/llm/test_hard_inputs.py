"""Inputs that are long, dense or collide, made up for the tests."""

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from shopscope.llm import fingerprints, jaccard_join, piece_codec, secret_scan, token_store
from tests.llm.test_corpus_operators import PIECES


def test_keys_with_one_equal_hash_get_slots_of_their_own():
    keys = np.array([[7, 1], [7, 2], [7, 3], [9, 1]] + [[k, k] for k in range(100, 3000)], np.uint64)
    table, slots = token_store.minimal_perfect_hash(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert token_store.hash_slots(table, keys).tolist() == slots.tolist()
    with pytest.raises(ValueError):
        token_store.minimal_perfect_hash(keys[[0, 0]])


def test_long_runs_of_token_beginnings_take_linear_time():
    begun = time.monotonic()
    assert secret_scan.find_secrets("eyJ" * 400_000) == []
    token = "eyJhbGciOi.eyJzdWIiOiIxMjM0NTY3.abcdefghijklmnop"
    assert secret_scan.find_secrets(f"eyJ {token}") == [("web_token", 4, 4 + len(token))]
    assert time.monotonic() - begun < 20


def test_new_words_of_a_long_text_are_encoded_in_little_memory():
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400_000))
    codec, library = piece_codec.piece_codec(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tracemalloc.start()
    ids = codec.encode([text])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == library.encode(text) and peak < 600 << 20


def linked_groups(sets, percent):
    group = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                a, b = group[x], group[y]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


@pytest.mark.parametrize("edits", [(0, 3), (0, 12), (4, 30)])
def test_dense_groups_of_near_copies_equal_pairwise_linking(edits):
    rng = np.random.default_rng(edits[1])
    first, sets = np.arange(100, dtype=np.uint64), []
    for k in range(500):
        own = first.copy()
        at = rng.choice(100, rng.integers(*edits), replace=False)
        own[at] = rng.integers(1000, 1040, len(at))
        sets.append(np.unique(own))
    join = jaccard_join.SetJoin(sets, 80)
    join.join(np.arange(len(sets)))
    assert [join.find(k) for k in range(len(sets))] == linked_groups(sets, 80)


def test_a_large_group_of_near_copies_is_joined_in_seconds():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate((np.arange(40, 600, dtype=np.uint64), rng.integers(1000, 2**60, 20, np.uint64)))) for _ in range(20_000)]
    begun = time.monotonic()
    join = jaccard_join.SetJoin(sets, 90)
    join.join(np.arange(len(sets)))
    assert {join.find(k) for k in range(len(sets))} == {0} and time.monotonic() - begun < 60


def test_fingerprints_hash_terms_in_order(spark):
    values = np.array([3, 5, 5, 3], np.uint64)
    a, b = fingerprints._in_order(values, np.array([0, 2]))
    assert a != b
    docs = spark.createDataFrame([(k, f"same {k % 7} text of {k % 3}") for k in range(40)], "doc_id BIGINT, text STRING")
    lexicon = fingerprints.build_lexicon(docs, 0.1, 0.5)
    count = {}
    for text in {r.text for r in docs.collect()}:
        for word in set(text.split()):
            count[word] = count.get(word, 0) + 1
    n = len({r.text for r in docs.collect()})
    words = [w for w, c in count.items() if 0.1 * n <= c <= 0.5 * n]
    numbers = next(fingerprints.text_words(pa.array([" ".join(words)]))).number
    assert lexicon.terms.tolist() == sorted(numbers.tolist())
