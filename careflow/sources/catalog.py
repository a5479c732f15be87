"""Registering stored tables under qualified names such as gold.meld_scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(spark: SparkSession, entries: list[tuple[str, str, str]], catalog_dir: str,
            fmt: str = "parquet") -> DataFrame:
    """Register (namespace, table, path) entries as external tables; returns their row counts.

    Missing namespaces are created with their folders under `catalog_dir`; an earlier
    registration of the same name is replaced (dropping an external table keeps its files).
    """
    for ns in sorted({e[0] for e in entries}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{catalog_dir}/{ns}.db'")
    for ns, table, path in entries:
        spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{table}`")
        spark.sql(f"CREATE TABLE `{ns}`.`{table}` USING {fmt} LOCATION '{path}'")
    parts = [spark.table(f"`{ns}`.`{table}`").agg(
        F.lit(ns).alias("namespace"), F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows")) for ns, table, _ in entries]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
