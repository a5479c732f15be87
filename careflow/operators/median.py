"""Exact median of a column of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1000


def _bucket(value: Column, low: float | None, high: float | None) -> Column:
    """Number of the equal-width part of [low, high] that holds a value; infinities and NaN have parts of their own."""
    inside = F.lit(0)
    if low is not None and high > low:  # halves, as the width itself may exceed the largest number
        share = (value / 2 - low / 2) / (high / 2 - low / 2)
        inside = F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1))
    return (F.when(F.isnan(value), BUCKETS + 1).when(value == float("inf"), BUCKETS)
            .when(value == float("-inf"), -1).otherwise(inside).cast("int"))


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of the non-null values, the mean of the middle two if they are even in number; null without any.

    Selection by rank: rows are counted in a thousand buckets between the smallest and largest value, and the
    bucket that holds the middle is divided again until it has a single value. Each pass only sends these
    counts over the network; three passes tell fifty million values apart. NaN counts as the largest value.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    finite = F.when(F.abs("v") < float("inf"), F.col("v"))
    low, high, count = values.agg(F.min(finite), F.max(finite), F.count("*")).first()
    if not count:
        return None
    lower, upper = (count - 1) // 2, count // 2  # ranks of the middle values, from 0
    while True:
        parts = values.groupBy(_bucket(F.col("v"), low, high).alias("bucket")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"),
            F.min("v").eqNullSafe(F.max("v")).alias("single")).orderBy("bucket").collect()
        before, middle = 0, []
        for part in parts:
            if before <= upper and lower < before + part.n:
                middle.append((before, part))
            before += part.n
        if len(middle) == 2:  # the middle falls between two buckets
            return (middle[0][1].high + middle[1][1].low) / 2
        before, part = middle[0]
        if part.single:
            return part.low
        low, high, lower, upper = part.low, part.high, lower - before, upper - before
        values = values.where(F.col("v").between(low, high))
