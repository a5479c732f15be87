"""Layer tables on shared storage: one folder per table, replaced as a whole on each write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at `path`.  CSV output is headed."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a layer table back, with a fixed schema when one is given."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable table is stored at `path`."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def row_counts(spark: SparkSession, tables: list[tuple[str, str]], fmt: str = "parquet",
               extra: dict[str, str] | None = None) -> DataFrame:
    """(table_name, n_rows) of tables read back from storage; `tables` holds (name, path)."""
    parts = []
    for name, path in tables:
        cols = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
        parts.append(read_layer(spark, path, fmt=fmt).agg(
            *cols, F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
