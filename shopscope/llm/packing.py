"""Pack documents into training sequences of a fixed length with certified best-fit decreasing.

Each partition packs its pieces with best-fit decreasing and compares the number of sequences
with a lower bound from dual-feasible functions (step functions of the piece length that no full
sequence can exceed).  Where the bound is met, the partition's full sequences stay.  All other
loosely filled sequences give their pieces back; these are dealt anew to fewer partitions and
packed again, until the pieces left fit into one partition or no partition can be saved.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_bpe import byte_bpe
from shopscope.llm.storage import stored

PIECES_PER_PARTITION = 50_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 2) -> DataFrame:
    """Encode texts with an end id and cut those longer than ``capacity``; only a first piece is shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(bpe.encode(text.as_py() or "") + end)
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    length = (total - at) % capacity or capacity
                    rows.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                    at, piece = at + length, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    Two families of dual-feasible functions are tried.  One drops short pieces and counts each
    piece that only a dropped one could join as a full sequence; the other rounds lengths to
    multiples of ``1 / k``.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * size)
    shortest = np.arange(capacity // 2 + 1)
    alone = pieces[-1] - pieces[capacity - shortest]
    between = tokens[capacity - shortest] - np.where(shortest > 0, tokens[shortest - 1], 0)
    best = int(np.max(alone - (-between // capacity)))
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, (scaled // capacity) * capacity)
        best = max(best, -int(-(count * value).sum() // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and how full each sequence is.

    Longest first, each piece goes where it leaves the least room.
    """
    where, offset, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some sequence has room for exactly r tokens
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(filled), capacity
            filled.append(0)
        where[k], offset[k] = at, filled[at]
        filled[at] += length
        room -= length
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return where, offset, np.array(filled, np.int64)


def pack(pieces: DataFrame, capacity: int, slack: int = 4) -> DataFrame:
    """Give every piece (a row with ``length`` of at most ``capacity``) a sequence_id and an offset.

    Offsets within a sequence leave no gap.  Pieces of equal length, repeated rows included, are
    interchangeable.  A sequence counts as full with at most ``slack`` tokens of room.
    """
    names = pieces.columns
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def pack_group(turn: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table.column("length").to_numpy()
            where, offset, filled = best_fit_decreasing(lengths, capacity)
            certified = len(filled) == least_sequences(lengths, capacity)
            # A certified partition can only share its emptiest sequence with others.
            loose = np.arange(len(filled)) == np.argmin(filled) if certified else np.ones(len(filled), bool)
            loose &= filled < capacity - slack
            ids = (turn << 54) + (key[0].as_py() << 24) + where
            return pa.Table.from_arrays([*table.drop_columns(["part"]).columns, pa.array(ids), pa.array(offset),
                                         pa.array(loose[where])],
                                        names=[*names, "sequence_id", "offset", "loose"])
        return run

    whole = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, turn, done = pieces.filter(F.col("length") < capacity), 0, [whole]
    parts = -(-left.count() // PIECES_PER_PARTITION)
    while parts:
        dealt = left.select(F.floor(F.rand(turn) * parts).cast("long").alias("part"), "*")
        packed = stored(dealt.groupBy("part").applyInArrow(
            pack_group(turn), f"{fields}, sequence_id long, offset long, loose boolean"), "packed")
        left = packed.filter("loose").drop("sequence_id", "offset", "loose")
        fewer = -(-left.count() // PIECES_PER_PARTITION) if parts > 1 else 0
        final = fewer in (0, parts)
        done.append((packed if final else packed.filter("NOT loose")).drop("loose"))
        parts, turn = 0 if final else fewer, turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): where it starts, its checksum and its place.

    A null text is an empty one, a piece of one end id.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
