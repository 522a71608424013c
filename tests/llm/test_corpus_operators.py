"""Corpus operators against brute force, library round trips and held-out labels, on made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.llm import (class_model, fingerprints, jaccard_join, packing, piece_codec, secret_scan,
                           token_store, toxicity, vector_join)

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id BIGINT, text STRING, n INT, row STRING"


def made_up_texts(n=120):
    """Random words, near copies, repeated rows, and nulls, blanks and odd characters."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) + rng.choice(["", "\n", ".\n\nEnd  here "]) for _ in range(n)]
    for k in range(0, n, 6):
        near = texts[k].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
        texts.append(texts[k])
    texts += [None, "", " ", "  \t\n", "x", "A a", "🙂  🙂 \x00", "▁ low", "don't  <|endoftext|> stop", "long " * 3000]
    rows = [(k, t, 1, "r") for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_class_model_counts_and_beats_word_frequencies(spark, docs, nothing):
    out = class_model.class_scores(docs, F.col("doc_id") % 7 == 2, classes=8, units=50, rounds=2).collect()
    train = [words(t) for k, t, *_ in ROWS if k is None or k % 7 != 2]
    count = {}
    for w in [w for t in train for w in t] + [""] * len(train):
        count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    text = {k: t for k, t, *_ in ROWS}
    assert len(out) == len(ROWS)
    for r in out:
        tokens = [*words(text[r.doc_id]), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        base = sum(np.log10((count.get(t, 0) + 1) / (total + len(count) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in out if not r.held_out) > sum(r.base_score for r in out if not r.held_out)
    assert class_model.class_scores(nothing, F.lit(False), classes=4, rounds=1).count() == 0


def test_token_store_returns_what_the_tokenizer_gives(spark, docs, nothing):
    path = scratch_path(spark, "store")
    token_store.write_token_store(docs, path, BPE)
    got = {(r.doc_id, r.copy): r for r in token_store.read_documents(token_store.stored_keys(spark, path), path).collect()}
    library, start, copies = token_store.byte_bpe(BPE).library, 0, {}
    for k, t, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        r = got[k, copies.setdefault(k, 0)]
        assert np.frombuffer(r.ids, np.uint32).tolist() == ids and r.start == start
        copies[k] += 1
        start += len(ids)
    absent = spark.createDataFrame([(10**6, 0), (5, 9)], "doc_id BIGINT, copy INT")
    assert token_store.read_documents(absent, path).count() == 0
    path = scratch_path(spark, "store")
    token_store.write_token_store(nothing, path, BPE)
    assert token_store.read_documents(absent, path).count() == 0


def test_secrets_are_scanned_once_and_joined_to_all_copies(spark, nothing):
    # Credentials made up for this test.
    key, secret = "AKIA" + "Z" * 16, "passWord = 'abcdefgh12'"
    docs = spark.createDataFrame([(1, f"é {secret} {key}"), (2, f"é {secret} {key}"), (3, "token: short " + "0a" * 16), (4, None)],
                                 "doc_id BIGINT, text STRING")
    ledger = scratch_path(spark, "ledger")
    secret_scan.scan_unseen(docs, ledger)
    secret_scan.scan_unseen(docs, ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == 3
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.findings(docs, ledger).collect()}
    assert found[1] == found[2] == [("assign", 2, 24), ("access", 26, 46)]
    assert found[3] == [("hex", 13, 45)] and found[4] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, ledger).collect()}
    assert clean == {1: "é [secret]' [secret]", 2: "é [secret]' [secret]", 3: "token: short [secret]", 4: None}
    secret_scan.scan_unseen(nothing, ledger)


def test_private_keys_are_redacted_with_their_body(spark):
    # Keys made up for this test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEow" + "aB3/" * 14, "xY+9" * 16, "Qz7="]
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123\n\n"
    body, written = "\n".join(lines), "\\n".join(lines)
    texts = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[secret]\nb",
        f"a {begin}\n{sealed}{body}\n{end} b": "a [secret] b",
        f'k = "{begin}\\n{written}\\n{end}\\n"': 'k = "[secret]\\n"',
        f"> {begin}\n> {lines[0]}\n> {lines[2]}\n> {end}\nb": "> [secret]\nb",
        f"a {begin}\n{body}\n\nplain words follow": "a [secret]\n\nplain words follow",
        f"a {begin}\n{lines[0]}\n\nplain words follow": "a [secret]\n\nplain words follow",
        f"a {begin}\r\n{sealed}{lines[0]}\r\n{lines[1][:9]}": "a [secret]",
        f"{begin}\n{body}\n{begin}\n{body}\n{end}\nb": "[secret]\n[secret]\nb",
        f"the line {begin} starts a key": "the line [secret] starts a key",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    ledger = scratch_path(spark, "ledger")
    secret_scan.scan_unseen(docs, ledger)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, ledger).collect()}
    assert [clean[k] for k in range(len(texts))] == list(texts.values())


def test_nearest_examples_equal_a_full_comparison_and_find_toxic_texts(spark, nothing):
    rng = random.Random(5)
    plain, bad = [f"w{k}" for k in range(200)], ["awful", "nasty", "vile"]
    rows = [(k, " ".join(rng.choices(plain, k=30) + (rng.choices(bad, k=3) if k % 5 == 0 else [])), int(k % 5 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    index = toxicity.build_index(docs.filter("doc_id < 400"))
    out = toxicity.toxicity_scores(docs.select("doc_id", "text", F.lit(1).alias("score")), index).filter("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in out]) > 0.95
    for v in index.vectors[::17]:
        near = index.vectors @ v
        best = np.lexsort((np.arange(len(near)), -near))[:15]
        assert np.allclose(toxicity.nearest(index, v, 15)[1], near[best][near[best] > 0], atol=1e-6)
    empty = toxicity.build_index(docs.filter("false"))
    assert toxicity.toxicity_scores(docs.limit(2), empty).count() == 2
    assert toxicity.toxicity_scores(nothing, index).count() == 0


def test_packing_keeps_every_token_and_meets_the_bound(spark, docs, nothing):
    out = packing.pack_documents(docs, BPE, capacity=64).collect()
    library, text = token_store.byte_bpe(BPE).library, {k: t for k, t, *_ in ROWS}
    sequences, lengths = {}, {}
    for r in out:
        ids = np.array([*library.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths.setdefault(r.doc_id, []).append(r.length)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    bound = packing.least_sequences(np.array([r.length for r in out]), 64)
    assert bound <= len(sequences) <= bound + 2
    assert packing.pack_documents(nothing, BPE).count() == 0


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 32))
    x = np.concatenate([base, base[:20] + 0.2 * rng.normal(size=(20, 32)), base[:1].repeat(5, 0)])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(90, None), (91, [0.0] * 32), (92, [float("nan")] * 32), (93, [None] * 32), (94, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    out = {r.vec_id: r for r in vector_join.vector_groups(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([out[k].n_links for k in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(out[k].n_links == 0 and out[k].kept for k in range(90, 95)) and out[64].component_id == 0
    assert vector_join.vector_groups(vectors.filter("false")).count() == 0


def test_jaccard_groups_match_brute_force(spark, docs, nothing):
    def shingles(t):
        w = words(t)
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    sets = {k: shingles(t) for k, t, *_ in ROWS}
    label = {k: k for k in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if a is not None and b is not None and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    out = jaccard_join.near_duplicate_groups(docs, 3, 90).collect()
    assert len(out) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == {(k, len(s), label[k]) for k, s in sets.items()}
    kept = [r.doc_id for r in jaccard_join.keep_one_of_each_group(docs, 3, 90).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(k for k in sets if k is not None and label[k] == k)
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    texts = ["one text about ships and the sea", "another text on trains in the hills", "another text on trains in the hills"]
    docs = spark.createDataFrame(list(zip([1, 1, 2], texts, strict=True)), "doc_id BIGINT, text STRING")
    assert sorted(r.text for r in jaccard_join.keep_one_of_each_group(docs).collect()) == sorted(set(texts))


def test_pivot_regions_find_the_same_groups_as_full_comparison():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        base = np.unique(rng.integers(0, 10**6, 80).astype(np.uint64))
        sets += [np.unique(np.concatenate((base[rng.random(len(base)) > 0.03], rng.integers(0, 10**6, 2).astype(np.uint64)))) for _ in range(12)]
    by_region, in_full = jaccard_join.SetJoin(sets, 80), jaccard_join.SetJoin(sets, 80)
    by_region.join(np.arange(len(sets)))
    in_full.compare(np.arange(len(sets)))
    assert [by_region.find(k) for k in range(len(sets))] == [in_full.find(k) for k in range(len(sets))]


def test_piece_ids_and_texts_equal_the_library(spark, docs, nothing):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    text = {k: t for k, t, *_ in ROWS}
    for r in piece_codec.encode_and_decode(docs, PIECES).collect():
        ids = library.encode(text[r.doc_id] or "")
        assert r.ids == ",".join(map(str, ids)) and r.n_tokens == len(ids) and r.decoded == library.decode(ids)
    assert piece_codec.encode_and_decode(nothing, PIECES).count() == 0


def test_fingerprints_tell_edited_texts_from_others(spark, docs, nothing):
    import hashlib
    out = fingerprints.edited_fingerprints(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    text = {k: t or "" for k, t, *_ in ROWS if k is not None}
    marks = {}
    for r in out:
        t, following = text[r.doc_id], text[r.doc_id - 1 if r.doc_id else max(text)]
        edited = t[:len(t) - len(t) // 2] + following[:len(t) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert marks.setdefault(t, r.fingerprint) == r.fingerprint
    assert np.mean([r.near_edited for r in out]) > np.mean([r.near_next for r in out])
    assert fingerprints.edited_fingerprints(nothing).count() == 0


def test_many_copies_of_a_text_keep_their_fingerprint(spark):
    rng = random.Random(6)
    rows = [" ".join(f"w{rng.randrange(300)}" for _ in range(20)) for _ in range(60)]
    copied = " ".join(f"c{k}" for k in range(40))
    docs = spark.createDataFrame(list(enumerate([*rows, *[copied] * 40])), "doc_id BIGINT, text STRING")
    lexicon = fingerprints.build_lexicon(docs)
    assert fingerprints.subset_hashes(pa.array([copied]), lexicon).any()
    # Texts without lexicon terms are told apart, and stay close to a copy that gains such a term.
    texts = [" ".join(f"{c}{k}" for k in range(60)) for c in "xy"]
    others = [texts[1], texts[0] + " " + rows[0].split(" ")[0]]
    x, y = [texts[0]] * 2, others
    apart, near = fingerprints.text_likeness(x, y, fingerprints.text_fingerprints(x, lexicon), fingerprints.text_fingerprints(y, lexicon))
    assert apart < 0.1 and near > 0.5
