"""From raw documents to token ids: rules, deduplication, mixing and encoding, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.llm import bpe, exact_dedup, line_quality, mixing, similar_texts
from careflow.llm.storage import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return line_quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similar_texts.keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, shuffled."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts. An earlier column of that name goes."""
    return bpe.encode(docs.drop("ids"), "text").withColumnRenamed("text", "ids")


STAGES = [("quality rules", keep_good), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents. Each stage's table is stored before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
