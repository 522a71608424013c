"""Logs that several runs write, batches out of order, long chains and unusual input files."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.functions.dates import parse_document_time
from shopscope.operators.graph import component_labels
from shopscope.operators.merge import apply_batch, compact, merged, pending_batches
from shopscope.sources.files import read_delimited_shoppers


def test_batch_older_than_a_compaction_still_counts(spark):
    target, schema = scratch_path(spark, "merge"), "k INT, n BIGINT"

    def apply(batch):
        return apply_batch(spark, target, batch, spark.createDataFrame([(1, 10 ** batch)], schema))
    assert all([apply(0), apply(1), apply(3)])
    compact(spark, target, schema, ["k"], {"n": "sum"})
    assert pending_batches(spark, target) == 0
    assert apply(2) and not apply(3)
    assert merged(spark, target, schema, ["k"], {"n": "sum"}).first().n == 1111


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = component_labels(links.union(spark.createDataFrame([(5000, 5000), (5001, None)], "a BIGINT, b BIGINT")), "a", "b")
    assert {(r.label, r.n) for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()} == {(1, 1000), (5000, 1)}


def test_header_names_the_columns_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="shopscope-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('email;customer_id;first_name\na@example.com;1;"An ""Al"" a"\n')
    assert tuple(read_delimited_shoppers(spark, folder).first()) == ("1", 'An "Al" a', "a@example.com", None)


def test_document_time_with_a_trailing_newline_is_null(spark):
    rows = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02",)], "t STRING")
    assert rows.select(parse_document_time("t").isNull().alias("n")).collect() == [(True,), (False,)]
