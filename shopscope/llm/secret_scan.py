"""Secret scanning with a ledger of what was scanned before.

Every version of a text is addressed by the SHA-256 of its content (a blob).  The ledger holds one
row per blob and rule version that was ever scanned, with its findings.  A run scans only pairs
that the ledger lacks, one text per blob however many documents carry it, and findings are joined
back to every document.  Ledger batches are separate folders, so runs can write side by side.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.llm.storage import key_filter

# A private key goes on after its first line: up to its END line or, where that is cut off, over the
# encoded lines that follow.  Lines may also be parted by a written "\n", as in strings and settings.
_KEY_END = r"[^-]*(?:-(?!----(?:BEGIN |END [A-Z ]*PRIVATE KEY-----))[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
_KEY_GAP = r"""(?:[\s"',>|]|\\[nr])+"""
_KEY_LINES = (rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info): *[^\s\\]+)*(?:{_KEY_GAP}[A-Za-z0-9+/]{{16,}}=*)+"
              r"""(?:["',]*(?:\r?\n|\\n)[ \t"'>|]*[A-Za-z0-9+/]+=*(?=["', \r]*(?:\n|\\n|\Z)))?""")

# kind: (pattern, group that must reach the least length, least length).  In the order of reports.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    "private_key": (rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_END}|{_KEY_LINES})?", 0, 1),
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
}
RULE_VERSION = "4"
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_LEDGER = f"blob string, rule_version string, spans {_SPANS}"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
# A run of hexadecimal digits can only count from 32 on; asking for that at once skips ordinary words.
_FAST = {"hex": r"[0-9a-f]{32,}"}


def find_secrets(text: str, rules: dict[str, tuple[str, int, int]] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets of a text, by start and then in the order of the rules.

    Matches of a kind do not overlap; one whose decisive group is too short is dropped.
    """
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        pattern = _FAST.get(kind, pattern) if rules is RULES else pattern
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, re.ASCII)
                  if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a ledger; an empty table where nothing was written yet."""
    try:
        return spark.read.schema(_LEDGER).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def content_address(text: Column | str = "text") -> Column:
    """The blob id of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256)


def scan_unseen(docs: DataFrame, ledger: str, rules: dict[str, tuple[str, int, int]] = RULES,
                rule_version: str = RULE_VERSION) -> None:
    """Scan the texts of ``docs`` (doc_id, text) that the ledger lacks and add them as a new batch."""
    spark = docs.sparkSession
    known = read_ledger(spark, ledger).filter(F.col("rule_version") == rule_version).select("blob")
    row = F.xxhash64("doc_id", "text")
    # One row stands for each blob; only its text moves, and copies of one text meet as hashes only.
    chosen = (docs.select(content_address().alias("blob"), row.alias("row"))
              .groupBy("blob").agg(F.min("row").alias("row")).join(known, "blob", "left_anti"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "", rules)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([rule_version] * len(spans), pa.string()), pa.array(spans, _SPAN_TYPE)],
                names=["blob", "rule_version", "spans"])

    # Two texts may share the short hash of their rows; the blob decides.
    (docs.select(row.alias("row"), "text").join(chosen, "row").filter(content_address() == F.col("blob")).select("blob", "text")
     .mapInArrow(scan, _LEDGER).write.parquet(f"{ledger}/batch-{uuid.uuid4().hex}"))


def findings(docs: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Every row of ``docs`` with the ``spans`` found in its text, all columns kept.

    A repeated row, or a blob that two runs scanned at once, gets its findings once.
    """
    found = (read_ledger(docs.sparkSession, ledger).filter(F.col("rule_version") == rule_version)
             .groupBy("blob").agg(F.first("spans").alias("_spans")))
    return (docs.withColumn("_blob", content_address())
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
            .drop("_blob").drop("spans").withColumnRenamed("_spans", "spans"))


def redact_secrets(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` (text, ...) with every finding of the ledger replaced by ``mark``; all columns stay."""
    found = (read_ledger(docs.sparkSession, ledger).filter((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
             .groupBy("blob").agg(F.first("spans").alias("_spans")))
    blob = F.xxhash64(content_address())
    holds = key_filter(found.select(F.xxhash64("blob")))(blob)

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found_here in zip(texts, spans, strict=True):
            at, parts = 0, []
            for s in sorted(found_here if found_here is not None else [], key=lambda s: s["start"]):
                if s["end"] > at:  # spans of several kinds may overlap
                    parts += [text[at:s["start"]], mark] if s["start"] >= at else []
                    at = s["end"]
            out.append("".join(parts) + text[at:] if text is not None else None)
        return pd.Series(out, dtype=object)

    changed = (docs.filter(holds).withColumn("_blob", content_address()).join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
               .withColumn("text", without("text", "_spans")))
    return docs.filter(~holds).unionByName(changed.select(docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts per basic kind, a digest of the basic spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    ledger = scratch_path(spark, "secret-ledger")
    scan_unseen(docs, ledger)

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))
    return findings(docs, ledger).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_listed(of("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
