"""Read the retail tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema.

    The schema is declared, not inferred: only the declared columns are read
    and filters on them reach the Parquet scan.
    """
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several retail tables at once, in the order given."""
    return [read_table(spark, root, n) for n in names]
