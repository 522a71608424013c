"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form.  They are the protected entities.  A word
that keeps turning up beside one of them, in different surroundings, and seldom anywhere else tells
a reader whom the text is about even where the entity itself is gone: a name next to its owner's
address, for example.  How much a word discloses is its pointwise mutual information with the entity,
as a share of the entity's own information content: 1 if the word never occurs without the
entity, 0 if it says nothing about it.

Everything here is made of DataFrame functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.storage import stored

# kind: pattern, in the order of reports.  The patterns match what their plain forms (without the
# possessive signs and look-behinds) match, but read a long run of letters or digits only once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"\p{L}[\p{L}\p{M}]{2,}+"
_BLOCK = 256  # a step in a running total copies what its block has so far
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_TABLE_BITS = 20


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals_within(numbers: Column, first: Column) -> Column:
    start = F.struct(first.cast("int").alias("total"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(numbers, start, lambda so_far, n: F.struct(
        (so_far["total"] + n).alias("total"), F.concat(so_far["all"], F.array(so_far["total"] + n)).alias("all")))["all"]


def running_totals(numbers: Column) -> Column:
    """The sum of each number of an array and all before it."""
    def by_block(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                             lambda k: F.slice(values, k * _BLOCK + 1, _BLOCK))
        return _let(blocks, lambda parts: F.flatten(F.zip_with(
            parts, F.concat(F.array(F.lit(0)), _totals_within(
                F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: a + b)), F.lit(0))),
            lambda part, before: F.when(part.isNotNull(), _totals_within(part, before)).otherwise(F.array().cast("array<int>")))))
    return _let(numbers, lambda values: F.when(F.size(values) <= _BLOCK, _totals_within(values, F.lit(0)))
                .otherwise(by_block(values)))


def _matches(text: Column, pattern: str, reach: int = 0) -> Column:
    """All matches with their places, and with ``reach`` characters of the text on both sides."""
    def tail(gap: Column) -> Column:  # a word that the cut splits is left out
        return F.when(F.length(gap) <= reach, gap).otherwise(F.regexp_replace(F.right(gap, F.lit(reach)), r"^\S*", ""))

    def head(gap: Column) -> Column:
        return F.when(F.length(gap) <= reach, gap).otherwise(F.regexp_replace(F.left(gap, F.lit(reach)), r"\S*$", ""))

    def placed(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        ends = running_totals(F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda f, g: F.length(f) + F.length(g)))

        def match(end: Column, k: Column) -> Column:
            near = F.concat_ws(" ", tail(gaps[k]), head(gaps[k + 1])) if reach else F.lit("")
            return F.struct(found[k].alias("found"), (end - F.length(found[k])).alias("start"), end.alias("end"), near.alias("near"))
        return F.transform(ends, match)
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    nothing = F.array().cast("array<struct<found: string, start: int, end: int, near: string>>")
    return F.when(text.rlike(pattern), _let(parts, placed)).otherwise(nothing)


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = F.translate(found, " -", "")
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.translate(found, "+ ().-", "")).between(10, 15)
    return F.lit(True)


def protected_entities(text: Column, reach: int = 0) -> Column:
    """Personal data in a text: kind, found text, start, end and what stands beside it, kind by kind.

    Matches of a kind do not overlap.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def of_kind(kind: str, pattern: str) -> Column:
        valid = F.filter(_matches(text, pattern, reach), lambda m: _is_valid(kind, m["found"]))
        return F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), *(m[name].alias(name) for name in ("start", "end", "found", "near"))))
    return F.concat(*(of_kind(kind, pattern) for kind, pattern in PATTERNS.items()))


def _may_hold(terms: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every ``term`` of a table and for few other words.

    Its bit table has a fixed size, so it can be part of the query; a join decides afterwards.
    """
    def slot(term: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(term), 64 - _TABLE_BITS)
    bits = (terms.select(slot(F.col("term")).alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("k"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")))
    table = [0] * (1 << _TABLE_BITS - 6)
    for k, value in bits.collect():  # at most one row per entry of the table
        table[k] = value
    held = F.from_json(F.lit(str(table)), "array<bigint>")
    return lambda term: _let(slot(term), lambda s: F.getbit(held[F.shiftright(s, 6).cast("int")], s.bitwiseAND(63).cast("int")) == 1)


def _row_key(text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), text).cast("binary")))


def disclosing_terms(docs: DataFrame, generalise_at: float = 0.75, remove_at: float = 0.95, least_contexts: int = 3,
                     reach: int = 120) -> DataFrame:
    """Words (lower case) of ``docs`` (doc_id, text) that give an entity away: term, disclosure, action.

    A word counts with an entity if it has stood within ``reach`` characters of it in at least
    ``least_contexts`` different surroundings, and in a different one in every fourth document.  So
    copies of one text, near copies included, are no evidence.  The action is "remove" from
    ``remove_at`` on and "generalise" from ``generalise_at`` on.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.filter(protected_entities(F.col("text"), reach), lambda m: m["near"] != "")
    beside = docs.select(_row_key(text).alias("row"), F.explode(found).alias("m"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("m.near"), F.lit(_WORD), F.lit(0)))
    beside = beside.select("row", F.concat_ws(":", "m.kind", F.lower("m.found")).alias("entity"), words.alias("words"))
    # The least hash among the other words stands for the surroundings; near copies mostly share it.
    beside = beside.withColumn("least", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 2))
    beside = stored(beside, "beside-entities")
    entities = beside.groupBy("entity").agg(F.count_distinct("row").alias("entity_docs")).filter(F.col("entity_docs") >= least_contexts)
    context = F.when(F.xxhash64("term") == F.col("least")[0], F.get("least", F.lit(1))).otherwise(F.col("least")[0])
    pairs = (beside.select("row", "entity", "least", F.explode("words").alias("term"))
             .groupBy("entity", "term", "row").agg(F.min(context).alias("context"))
             .groupBy("entity", "term").agg(F.count("*").alias("both"), F.count_distinct("context").alias("contexts"))
             .filter((F.col("contexts") >= least_contexts) & (F.col("contexts") * 4 >= F.col("both"))))
    pairs = stored(pairs.join(entities, "entity"), "entity-terms")

    wanted = _may_hold(pairs)
    here = F.array_distinct(F.filter(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), wanted))
    term_docs = docs.select(F.explode(here).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    total = F.lit(max(docs.count(), 2))
    information = F.log2(total / F.least("entity_docs", total - 1))
    mutual = F.log2(total * F.col("both") / (F.col("entity_docs") * F.greatest("term_docs", "both")))
    return (pairs.join(term_docs, "term").groupBy("term").agg(F.max(mutual / information).alias("disclosure"))
            .filter(F.col("disclosure") >= generalise_at)
            .withColumn("action", F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")))


def with_private_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the column ``private``: kind, start and end of all personal data.

    Kinds are those of ``PATTERNS``, then "generalise" and "remove" for the words in ``terms`` (term,
    action).  Spans are sorted by start, then kind in that order; places count characters from 0.
    Null and empty texts have none, texts of any length are searched whole, repeated rows are kept.
    All other columns are kept; a column named ``private`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    may_be = _may_hold(terms)
    possible = docs.filter(F.exists(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: may_be(F.lower(w))))
    words = F.filter(_matches(text, _WORD), lambda m: may_be(F.lower(m["found"])))
    spans = (possible.select(_row_key(text).alias("_row"), F.explode(words).alias("m"))
             .select("_row", F.lower("m.found").alias("term"), "m.start", "m.end").distinct().join(terms, "term")
             .groupBy("_row").agg(F.collect_list(F.struct(F.col("action").alias("kind"), "start", "end")).alias("_terms")))
    order = F.array(*map(F.lit, [*PATTERNS, "generalise", "remove"]))
    base = F.transform(protected_entities(F.col("text")), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    together = F.concat("_base", F.coalesce("_terms", F.array().cast(_SPANS)))
    ranked = F.array_sort(F.transform(together, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return (docs.drop("private").withColumn("_base", base).withColumn("_row", _row_key(text)).join(spans, "_row", "left")
            .withColumn("private", F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
            .drop("_base", "_row", "_terms"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` (text, private, ...) with all personal data taken out of the texts.

    Entities become their kind in brackets, words to generalise their first letter, words to remove
    nothing.  Where spans overlap, the first one that begins there stands for all of them.  A null text stays null.
    """
    size = 64
    blocks = F.regexp_extract_all(F.col("text"), F.lit(rf"(?s).{{1,{size}}}"), F.lit(0))

    def between(cut: Column, start: Column, end: Column) -> Column:  # reads only the blocks it needs
        first = F.floor(start / size).cast("int")
        covering = F.array_join(F.slice(cut, first + 1, F.floor((end - 1) / size).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(covering, start - first * size + 1, end - start)).otherwise("")

    def add(so_far: Column, s: Column) -> Column:  # joins spans that overlap
        last = so_far[F.size(so_far) - 1]
        joined = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return (F.when((F.size(so_far) > 0) & (s["start"] < last["end"]), F.concat(F.slice(so_far, F.lit(1), F.size(so_far) - 1), F.array(joined)))
                .otherwise(F.concat(so_far, F.array(s))))

    def rewritten(both: Column) -> Column:
        cut, spans = both["cut"], both["spans"]
        def piece(s: Column, k: Column) -> Column:
            before = F.when(k == 0, 0).otherwise(spans[k - 1]["end"])
            mark = (F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", F.concat(between(cut, s["start"], s["start"] + 1), F.lit(".")))
                    .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
            return F.concat(between(cut, before, s["start"]), mark)
        return F.concat(F.array_join(F.transform(spans, piece), ""), between(cut, spans[F.size(spans) - 1]["end"], both["chars"]))
    apart = F.aggregate("private", F.array().cast(_SPANS), add)
    parts = F.struct(blocks.alias("cut"), apart.alias("spans"), F.length("text").alias("chars"))
    return docs.withColumn("text", F.when(F.size("private") > 0, _let(parts, rewritten)).otherwise(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts per kind, a digest of the entities' places, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    terms = stored(disclosing_terms(docs), "disclosing-terms")
    found = with_private_spans(docs, terms.select("term", "action"))

    def of(*kinds: str) -> Column:
        return F.filter("private", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(_listed(of(*PATTERNS)).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("private")).alias("spans"))
