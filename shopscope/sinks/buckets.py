"""Tables dealt out by customer when they are written, so that later joins need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopscope.sinks.catalog import ensure_database
from shopscope.sinks.snapshots import new_version_path


def write_bucketed(df: DataFrame, output_root: str, database: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` in ``buckets`` files by ``key``, register it as ``database.table`` and return the table.

    Tables with the same number of buckets join and group by the key where their files lie.  All rows of one
    key share a file, so the key should have no value that holds a large share of the rows.  Each write is a new version; the
    files of earlier ones stay for those who still read them.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
     .option("path", new_version_path(output_root, table)).saveAsTable(f"{database}.{table}"))
    return spark.table(f"{database}.{table}")
