"""Raw inputs, read with declared column types (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from careflow import schemas


# Headed CSV with text kept exactly as stored: no trimming, quotes doubled inside quoted fields.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, source_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read raw table `name` from `source_dir` (a `<name>.<fmt>` file or folder) with its schema."""
    schema = schemas.RAW[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file; types come from `schema`, or are inferred only when none is given."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
