"""SentencePiece BPE encoding through a table of last tokens, and decoding.

For every prefix of a word there is exactly one token that its encoding can end with.  A rolling
hash of the last characters lists all tokens that end at each place; the right one is compatible
with the last token of what stands before it, meaning that encoding the two side by side leaves
them as they are.  With the table filled from left to right, the ids are read backwards from the
word's end.  Words of a batch go through this together, and each distinct word only once.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from shopscope.llm.words import text_slices

SPACE = "▁"
_MOST_WORDS = 800_000
_LEARN_CHARS = 1 << 20  # new words are encoded so many characters at a time
_PAIR_SLOTS = 1 << 22


class PieceCodec:
    """Encodes and decodes texts as the library does with the same model file."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        spec, norm = model.trainer_spec, model.normalizer_spec
        if (spec.model_type != 2 or not spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or any(p.type not in (1, 2, 3, 6) for p in model.pieces)):
            raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged text")
        pieces = [(n, p.piece, p.score) for n, p in enumerate(model.pieces) if p.type == 1]
        self._bytes = {int(p.piece[3:5], 16): n for n, p in enumerate(model.pieces) if p.type == 6}
        self._id = {piece: n for n, piece, _ in pieces}
        self._score = {piece: score for _, piece, score in pieces}
        size = len(model.pieces) + 1
        self._unknown = size - 1
        self._raw = [b""] * size
        for byte, n in self._bytes.items():
            self._raw[n] = bytes([byte])
        self._decimal = [str(n) for n in range(size)]
        self._length = np.ones(size, np.int64)
        # When each token is formed: single characters are there from the start.
        self._time = np.full(size, -1, np.int64)
        self._left, self._right = np.zeros((2, size), np.int64)
        for n, piece, score in pieces:
            self._raw[n], self._length[n] = piece.replace(SPACE, " ").encode(), len(piece)
            if len(piece) > 1:
                self._time[n] = int(-score)
        joins = {}
        whole = []
        for n, piece, _ in pieces:
            for k in range(1, len(piece)):
                a, b = self._id.get(piece[:k]), self._id.get(piece[k:])
                if a is not None and b is not None:
                    joins[a * size + b] = n
            if piece.strip(SPACE) or piece == SPACE:
                parts = self._merge(piece, steps := [])
                if len(parts) == 1:  # the others never come out of an encoding
                    whole.append(n)
                    if steps:
                        self._left[n], self._right[n] = self._id[steps[-1][0]], self._id[steps[-1][1]]
        self._prepare_matching(whole)
        self._joins = np.array(sorted(joins), np.int64)
        self._joined = np.array([joins[k] for k in sorted(joins)], np.int64)
        self._pairs = np.full(_PAIR_SLOTS, -1, np.int64)
        self._ids_of: dict[str, bytes] = {}

    def _prepare_matching(self, tokens: list[int]) -> None:
        """Sorted hashes of all tokens, and a bit table that most other strings fail."""
        text = [self._raw[n].decode().replace(" ", SPACE) for n in tokens]
        self._longest = max(map(len, text), default=1)
        hashes = np.zeros(len(text), np.uint64)
        for k, t in enumerate(text):
            *_, last = self._rolling(t)
            hashes[k] = last[-1]
        order = np.argsort(hashes)
        self._hashes, self._tokens = hashes[order], np.array(tokens, np.int64)[order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._hashes >> np.uint64(44)] = True

    def _rolling(self, text: str) -> Iterator[np.ndarray]:
        """Hashes of the last 1, 2, ... characters at each place, one length after the other up to the longest token."""
        char = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        char *= np.uint64(0x9E3779B97F4A7C15)
        char ^= char >> np.uint64(29)
        hashes = char * np.uint64(0xBF58476D1CE4E5B9)
        yield hashes
        for _ in range(1, min(self._longest, len(text))):
            hashes[1:] = hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + char[1:]
            yield hashes

    def _matches(self, text: str, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(end, token) of every token within a word; ``place`` numbers the characters of each word from 1."""
        ends, tokens = [], []
        for k, hashes in enumerate(self._rolling(text)):
            at = np.flatnonzero(self._maybe[hashes >> np.uint64(44)] & (place > k))
            found = np.minimum(np.searchsorted(self._hashes, hashes[at]), len(self._hashes) - 1)
            same = self._hashes[found] == hashes[at]
            ends.append(at[same] + 1)
            tokens.append(self._tokens[found[same]])
        return np.concatenate(ends), np.concatenate(tokens)

    def _merge(self, text: str, steps: list | None = None) -> list[str]:
        """Merge neighbours, best score first and then leftmost; used for tokens and runs of blanks."""
        part, after = list(text), [*range(1, len(text)), -1]
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and part[a] + part[b] in self._score:
                heapq.heappush(queue, (-self._score[part[a] + part[b]], a, part[a] + part[b], b))

        for k in range(len(text) - 1):
            offer(k, k + 1)
        while queue:
            _, a, joined, b = heapq.heappop(queue)
            if not part[a] or not part[b] or after[a] != b or part[a] + part[b] != joined:
                continue
            if steps is not None:
                steps.append((part[a], part[b]))
            part[a], part[b], after[a] = joined, "", after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in part if p]

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when they stand side by side.

        Their formation is undone step by step, last merge first.  A merge across the border
        spoils the pair if it comes before the merge that either side took at that moment.
        """
        size, good = len(self._time), np.ones(len(a), bool)
        left = np.flatnonzero((a != self._unknown) & (b != self._unknown))
        x, y, limit = a[left], b[left], np.full(len(left), np.iinfo(np.int64).max)
        while len(left):
            code = x * size + y
            at = np.minimum(np.searchsorted(self._joins, code), len(self._joins) - 1)
            spoilt = (self._joins[at] == code) & (2 * self._time[self._joined[at]] < limit)
            good[left[spoilt]] = False
            go = ~spoilt & ((self._time[x] >= 0) | (self._time[y] >= 0))
            left, x, y, limit = left[go], x[go], y[go], limit[go]
            undo_x = self._time[x] > self._time[y]
            limit = np.where(undo_x, 2 * self._time[x], 2 * self._time[y] + 1)
            x, y = np.where(undo_x, self._right[x], x), np.where(undo_x, y, self._left[y])
        return good

    def _compatible_kept(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_compatible`` with the answers of earlier pairs."""
        code = a * len(self._time) + b
        slot = (code * 0x9E3779B1 >> 7) % _PAIR_SLOTS
        kept = self._pairs[slot]
        good = (kept & 1).astype(bool)
        new = np.flatnonzero(kept >> 1 != code)
        if len(new):
            pair, at = np.unique(code[new], return_inverse=True)
            answer = self._compatible(pair // len(self._time), pair % len(self._time))[at]
            good[new] = answer
            self._pairs[slot[new]] = code[new] * 2 + answer
        return good

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with the blank before it, and keep the results."""
        flat = SPACE + SPACE.join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.concatenate(([0], np.cumsum(lengths)))
        place = np.arange(1, len(flat) + 1) - np.repeat(start[:-1], lengths)
        end, token = self._matches(flat, place)
        # A character that no token holds is a token of its own, written as bytes later.
        single = np.zeros(len(flat) + 1, bool)
        single[end[self._length[token] == 1]] = True
        alone = np.flatnonzero(~single[1:]) + 1
        end, token = np.concatenate((end, alone)), np.concatenate((token, np.full(len(alone), self._unknown)))
        place = place[end - 1]
        order = np.argsort(place.astype(np.uint16) if len(place) and place.max() < 1 << 16 else place, kind="stable")
        end, token, place = end[order], token[order], place[order]
        begin = end - self._length[token]
        at_start = self._length[token] == place
        last = np.full(len(flat) + 1, self._unknown)
        steps = np.flatnonzero(np.diff(place, prepend=-1))
        for a, b in zip(steps, [*steps[1:], len(place)], strict=True):
            good = at_start[a:b].copy()
            rest = np.flatnonzero(~good)
            good[rest] = self._compatible_kept(last[begin[a:b][rest]], token[a:b][rest])
            last[end[a:b][good]] = token[a:b][good]
        used, position, begin = np.zeros(len(flat) + 1, bool), start[1:], start[:-1]
        while len(position):
            used[position] = True
            position = position - self._length[last[position]]
            more = position > begin
            position, begin = position[more], begin[more]
        place = np.flatnonzero(used)
        token, which = last[place], np.searchsorted(start, place, "left") - 1
        odd = np.flatnonzero(token == self._unknown)
        if len(odd):
            raw = [flat[p - 1].encode() for p in place[odd].tolist()]
            times = np.ones(len(token), np.int64)
            times[odd] = list(map(len, raw))
            which, token = np.repeat(which, times), np.repeat(token, times)
            token[token == self._unknown] = [self._bytes[b] for b in b"".join(raw)]
        ids = token.astype(np.uint32).tobytes()
        ends = 4 * np.cumsum(np.bincount(which, minlength=len(words)))
        for word, a, b in zip(words, [0, *ends.tolist()], ends.tolist(), strict=False):
            self._ids_of[word] = ids[a:b]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the blank that encoding puts before a text."""
        return b"".join(map(self._raw.__getitem__, ids)).decode(errors="replace")[1:]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        if len(self._ids_of) > _MOST_WORDS:
            self._ids_of.clear()
        new = set().union(*split).difference(self._ids_of)
        new.discard("")
        words = list(new)
        for part in text_slices(words, _LEARN_CHARS):
            self._learn(words[part])
        return [np.frombuffer(b"".join(self._with_runs(words) if "" in words else map(self._ids_of.__getitem__, words)),
                              np.uint32).tolist() for words in split]

    def _with_runs(self, words: list[str]) -> Iterator[bytes]:
        """Encoded words where several blanks stand together; only a blank left alone joins a run."""
        run, space = 0, np.uint32(self._id[SPACE]).tobytes()
        for word in [*words, None]:
            if word == "":
                run += 1
                continue
            encoded = self._ids_of[word] if word is not None else b""
            if run:
                alone = encoded.startswith(space)
                yield np.array([self._id[p] for p in self._merge(SPACE * (run + alone))], np.uint32).tobytes()
                encoded = encoded[len(space) * alone:]
            yield encoded
            run = 0

    def decimal(self, ids: list[int]) -> str:
        """The ids as decimal numbers joined by commas."""
        return ",".join(map(self._decimal.__getitem__, ids))


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python process."""
    return PieceCodec(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every row: ids as decimal text joined by commas.

    A null text is an empty one: no ids, and an empty text decoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in text_slices(texts, 4 * _LEARN_CHARS):
                ids = codec.encode(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, part.stop - part.start), pa.array(map(len, ids), pa.int64()),
                     pa.array(map(codec.decimal, ids), pa.string()), pa.array(map(codec.decode, ids), pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids string, decoded string")


def document_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    return (encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
            .selectExpr("doc_id", "n_tokens", "sha2(cast(ids AS binary), 256) AS ids_sha256",
                        "sha2(cast(decoded AS binary), 256) AS decoded_sha256"))
