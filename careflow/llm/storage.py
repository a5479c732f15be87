"""Intermediate tables in the shared folder, so that lost executors never force a job back to its start."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import shared_root


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a folder of its own below the shared root and read it back.

    This cuts the lineage: what follows rereads the files when an executor is lost. Shuffle files that only
    served to make the table are removed with the end of the write.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of at most `rows`, unless the session sets a size: a batch is held several times."""
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, rows)


def released(*tables: DataFrame) -> None:
    """Free the files of `stored` tables that nothing reads any more, by writing them anew without rows."""
    for table in tables:
        folders = {file.rsplit("/", 1)[0] for file in table.inputFiles()}
        for folder in folders:
            table.sparkSession.createDataFrame([], table.schema).write.mode("overwrite").parquet(folder)


def lookup(table: DataFrame, items: str | None = None, limit: int = 2_000_000) -> DataFrame:
    """A stored table of a few numbers a row, or a row and item of the array column `items`: broadcast if it has at
    most `limit` of them, else joined as planned."""
    size = F.count("*") + (F.coalesce(F.sum(F.size(items)), F.lit(0)) if items else F.lit(0))
    return F.broadcast(table) if table.agg(size).first()[0] <= limit else table


def whole_row(df: DataFrame) -> Column:
    """All columns as one column `row`, so that their names never clash with those that a job adds."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")
