"""Prepare documents for training: filter, deduplicate, redact and pack them.

``run(spark, root)`` applies the stages in order.  Each stage's result is written as Parquet and
read back for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.llm.jaccard_join import keep_one_of_each_group
from shopscope.llm.line_dedup import deduplicate_lines
from shopscope.llm.packing import pack_documents
from shopscope.llm.secret_scan import redact_secrets, scan_unseen
from shopscope.llm.storage import stored
from shopscope.llm.toxicity import learnt_index, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled examples do not mark them as toxic."""
    return toxicity_scores(docs, learnt_index(spark, root)).filter("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without any text go."""
    cleaned = deduplicate_lines(docs).filter((F.size("removed_lines") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("removed_lines") > 0, F.length("text").cast("long"))
                                     .otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by a mark."""
    ledger = scratch_path(spark, "secret-ledger")
    scan_unseen(docs, ledger)
    return redact_secrets(docs, ledger)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens placed in training sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
