"""Token files with a minimal perfect hash index for access by document id.

Layout below one folder:

- ``blocks``: documents in ascending id order, encoded and joined into blocks of a few megabytes.
  A block is one row whose ``payload`` is nothing but little-endian ids (16 or 32 bits each).
- ``index``: buckets of a few thousand document keys.  A bucket's minimal perfect hash gives each
  key a slot of its own; the slot holds a fingerprint of the key and the document's place.  Finding
  a document takes a constant number of steps however many there are, and a key that was never
  stored is told by its fingerprint.

Documents that share an id keep their rows, told apart by ``copy`` (0, 1, ... in file order).  A
null id comes first, a null text is an empty one (just the end id).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.llm.byte_bpe import byte_bpe
from shopscope.llm.storage import stored
from shopscope.llm.words import mixed

BLOCK_BYTES = 1 << 22
KEYS_PER_BUCKET = 4096
_BLOCKS = ("shard int, block int, width int, n_tokens long, payload binary, doc_ids array<long>, "
           "copies array<int>, lengths array<int>")
_LONG_LIST, _INT_LIST = pa.list_(pa.int64()), pa.list_(pa.int32())


def _encode_blocks(tokenizer: str, end_id: int, width: int):
    """Join a sorted partition's documents into blocks."""
    kind = np.dtype("<u2" if width == 2 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer), np.array([end_id], kind).tobytes()
        shard, block, size, copy, before = TaskContext.get().partitionId(), 0, 0, 0, ()
        ids, copies, lengths, parts = [], [], [], []

        def row() -> pa.RecordBatch:
            payload = b"".join(parts)
            values = [shard, block, width, len(payload) // width, payload, ids, copies, lengths]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), _LONG_LIST, _INT_LIST, _INT_LIST]
            names = ["shard", "block", "width", "n_tokens", "payload", "doc_ids", "copies", "lengths"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(bpe.encode(text.as_py() or ""), np.uint32).astype(kind).tobytes() + end
                copy = copy + 1 if before == (doc_id,) else 0
                before = (doc_id,)
                ids.append(doc_id)
                copies.append(copy)
                lengths.append(len(part) // width)
                parts.append(part)
                size += len(part)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, size = block + 1, 0
                    ids, copies, lengths, parts = [], [], [], []
        if parts:
            yield row()
    return encode


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    """A new draw per level for keys of two 64-bit numbers (the rows of ``keys``)."""
    return mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level + 1)))


def minimal_perfect_hash(keys: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Build the hash of distinct 128-bit keys: its bits, and the slot of each key.

    Level by level, every key left picks one place of a bit array twice their number; keys alone
    in their place are settled and the others go on.  A key's slot is the number of settled
    places before its own.
    """
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("equal keys cannot have slots of their own")
    left, place = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    levels, begin = [], 0
    while len(left):
        size = 2 * len(left) + 64
        at = (_level_hash(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        place[left[alone[at]]] = begin + at[alone[at]]
        left = left[~alone[at]]
        levels.append(alone)
        begin += size
    taken = np.concatenate(levels) if levels else np.zeros(0, bool)
    sizes = np.array([len(levels), *map(len, levels)], np.uint32)
    return sizes.tobytes() + np.packbits(taken).tobytes(), (np.cumsum(taken) - 1)[place] if len(keys) else place


def hash_slots(table: bytes, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some keys that the hash was not built for."""
    n = int(np.frombuffer(table, np.uint32, 1)[0])
    sizes = np.frombuffer(table, np.uint32, n, 4).astype(np.int64)
    taken = np.unpackbits(np.frombuffer(table, np.uint8, offset=4 + 4 * n)).astype(bool)
    rank = np.cumsum(taken) - 1
    slots, left, begin = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = begin + (_level_hash(keys[left], level) % np.uint64(size)).astype(np.int64)
        slots[left[taken[at]]] = rank[at[taken[at]]]
        left, begin = left[~taken[at]], begin + size
    return slots


def _keys(table: pa.Table) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().view(np.uint64) for c in ("key", "key2")], axis=1)


def _with_key(df: DataFrame, doc_id: str, copy: str) -> DataFrame:
    """Two hashes of a document's key: one may collide among billions of documents, not both."""
    return df.withColumn("key", F.xxhash64(doc_id, copy)).withColumn("key2", F.xxhash64(F.lit("second"), copy, doc_id))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys[:, 1] ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


_PLACE = ["shard", "block", "offset", "length", "start"]
_PLACE_TYPES = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]


def _build_bucket(key: tuple, table: pa.Table) -> pa.Table:
    keys = _keys(table)
    bits, slots = minimal_perfect_hash(keys)
    order = np.argsort(slots)
    places = [pa.array([table.column(c).to_numpy()[order]], pa.list_(t)) for c, t in zip(_PLACE, _PLACE_TYPES, strict=True)]
    return pa.Table.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([bits], pa.binary()),
                                 pa.array([_fingerprint(keys[order]).tobytes()], pa.binary()), *places],
                                names=["bucket", "hash", "fingerprints", *_PLACE])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) in ascending id order and write blocks and index to ``path``."""
    spark = docs.sparkSession
    width = 2 if byte_bpe(tokenizer).library.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(_encode_blocks(tokenizer, end_id, width), _BLOCKS)
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").drop("payload")
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start")))
    in_shard = Window.partitionBy("shard").orderBy("block")
    docs_placed = (
        blocks.join(shards, "shard")
        .withColumn("block_start", F.col("shard_start") + F.sum("n_tokens").over(in_shard) - F.col("n_tokens"))
        .select("shard", "block", "block_start", F.posexplode(F.arrays_zip("doc_ids", "copies", "lengths")))
        .withColumn("length", F.col("col.lengths"))
        .withColumn("offset", F.sum("length").over(Window.partitionBy("shard", "block").orderBy("pos")) - F.col("length"))
        .select("col.doc_ids", "col.copies", "shard", "block", F.col("offset").cast("int"),
                "length", (F.col("block_start") + F.col("offset")).alias("start")))
    docs_placed = _with_key(docs_placed, "doc_ids", "copies").drop("doc_ids", "copies")
    buckets = max(1, blocks.agg(F.sum(F.size("doc_ids"))).first()[0] or 0) // KEYS_PER_BUCKET + 1
    (docs_placed.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket"))
     .applyInArrow(_build_bucket, "bucket long, hash binary, fingerprints binary, "
                   "shard array<int>, block array<int>, offset array<int>, length array<int>, start array<long>")
     .withColumn("buckets", F.lit(buckets).cast("long"))
     .write.parquet(f"{path}/index"))


def stored_keys(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, copy) of every stored document."""
    return (spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
            .select(F.explode(F.arrays_zip("doc_ids", "copies")).alias("k"))
            .select(F.col("k.doc_ids").alias("doc_id"), F.col("k.copies").alias("copy")))


def _find(wanted: pa.Table, index: pa.Table) -> pa.Table:
    """Places of the wanted keys of one bucket, left out where the fingerprint differs."""
    keys = _keys(wanted)
    found, places = np.zeros(0, np.int64), [np.zeros(0, t.to_pandas_dtype()) for t in _PLACE_TYPES]
    if index.num_rows:
        slots = hash_slots(index.column("hash")[0].as_py(), keys)
        marks = np.frombuffer(index.column("fingerprints")[0].as_py(), np.uint32)
        found = np.flatnonzero(slots >= 0)
        found = found[marks[slots[found]] == _fingerprint(keys[found])]
        places = [index.column(c)[0].values.to_numpy()[slots[found]] for c in _PLACE]
    return pa.Table.from_arrays([wanted.column("doc_id").combine_chunks().take(pa.array(found)),
                                 wanted.column("copy").combine_chunks().take(pa.array(found)),
                                 *map(pa.array, places)], names=["doc_id", "copy", *_PLACE])


def _cut_ids(places: pa.Table, block: pa.Table) -> pa.Table:
    """The ids of the wanted documents of one block, as 32-bit numbers."""
    ids = np.zeros(0, np.uint32)
    if block.num_rows and places.num_rows:
        kind = "<u2" if block.column("width")[0].as_py() == 2 else "<u4"
        ids = np.frombuffer(block.column("payload")[0].as_buffer(), kind).astype("<u4")
    cut = [ids[a:a + n].tobytes() for a, n in zip(places.column("offset").to_pylist(), places.column("length").to_pylist(),
                                                  strict=True)]
    return pa.Table.from_arrays([places.column("doc_id"), places.column("copy"), places.column("start"),
                                 places.column("length").cast(pa.int64()), pa.array(cut, pa.binary())],
                                names=["doc_id", "copy", "start", "n_tokens", "ids"])


def read_documents(keys: DataFrame, path: str) -> DataFrame:
    """Look up documents by (doc_id, copy) through the index and cut their ids from the blocks.

    Returns doc_id, copy, start (ids of all documents before it), n_tokens and ids (binary,
    little-endian unsigned 32 bits).  Keys that are not stored have no row.
    """
    spark = keys.sparkSession
    index = spark.read.parquet(f"{path}/index")
    first = index.select("buckets").first()
    keys = (_with_key(keys, "doc_id", "copy")
            .withColumn("bucket", F.pmod("key", F.lit(first[0] if first else 1))))
    # Buckets and blocks without a wanted document stay where they are.
    index = index.join(keys.select("bucket").distinct(), "bucket", "left_semi")
    places = stored(keys.groupBy("bucket").cogroup(index.groupBy("bucket"))
                    .applyInArrow(_find, "doc_id long, copy int, shard int, block int, offset int, length int, start long"), "places")
    blocks = (spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").select("shard", "block", "width", "payload")
              .join(places.select("shard", "block").distinct(), ["shard", "block"], "left_semi"))
    return (places.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(_cut_ids, "doc_id long, copy int, start long, n_tokens long, ids binary"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read each back by its key, and give a checksum of its ids."""
    path = scratch_path(spark, "token-store")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (read_documents(stored_keys(spark, path), path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"))
