"""Read files of any format with caller options merged over defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quote inside a quoted field is written twice.
DELIMITED_DEFAULTS = {"header": "true", "escape": '"'}


def read_files(spark: SparkSession, path: str, fmt: str = "csv", options: dict | None = None,
               schema: str | None = None) -> DataFrame:
    """Read ``path`` in ``fmt``; caller options are merged over the defaults, not instead of them.

    For delimited text the defaults keep the header line as column names and
    infer no types, so every column is text exactly as written.
    """
    merged = dict(DELIMITED_DEFAULTS) if fmt == "csv" else {}
    merged.update({k: str(v) for k, v in (options or {}).items()})
    reader = spark.read.format(fmt).options(**merged)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def read_delimited_shoppers(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A delimited export of customers: four text columns, empty fields as null.

    The header names the columns, in any order; one that it lacks is null.
    """
    rows = read_files(spark, path, "csv", {"sep": sep})
    return rows.select(*(F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c)
                         for c in ("customer_id", "first_name", "email", "country")))
