"""MELD scores as they stood on past nights, each from only the results stored by then.

A patient's score changes on few nights. Those are found from aggregates per patient and night; the nights
between carry the last score on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import MeldItems
from careflow.functions.times import date_literal
from careflow.operators.meld import ALL_INPUTS, SCORED_INPUTS, carry_forward, gold_meld_scores

JOB_HOUR = 2  # the nightly job reads the results stored before this hour


def first_night(stored_at: Column) -> Column:
    """The date of the first nightly run that sees a result stored at this time."""
    return F.date_add(F.to_date(stored_at - F.expr(f"INTERVAL {JOB_HOUR} HOURS")), 1)


def _nights_of_sodium(sodium: DataFrame, scored: DataFrame) -> DataFrame:
    """The night from which each sodium result counts: once it is stored, and a score is dated no earlier than it.

    `scored` (patient_id, night, t) holds the time of each patient's latest score per night, which never goes back. So
    the first score at or after a result in time is also the first one by night. Time runs backwards here, to carry
    that night to the results before it; a microsecond puts a score ahead of a result of the same second.
    """
    backwards = lambda t, ahead: F.timestamp_micros(-(F.unix_micros(t) + ahead))
    events = scored.groupBy("patient_id", "t").agg(F.min("night").alias("from_night")).select(
        "patient_id", backwards("t", 1).alias("at"), "from_night").unionByName(
        sodium.select("patient_id", backwards("t", 0).alias("at"), "t", "v", "night"), allowMissingColumns=True)
    found = carry_forward(events, "patient_id", "at", ("from_night",))
    return found.where("t IS NOT NULL AND from_night IS NOT NULL").select(
        "patient_id", F.greatest("night", "from_night").alias("night"), "t", "v")


def scores_by_night(bronze_lab: DataFrame, first: dt.date, last: dt.date, items: MeldItems = MeldItems()) -> DataFrame:
    """run_date, patient_id and the score of each night from `first` to `last`.

    A result without a readable store time counts as stored when it was charted. A night's rows do not depend on
    `first` and `last`.
    """
    names = {number: name for name, number in items.as_dict().items()}
    night = first_night(F.coalesce("storetime_parsed", "charttime_parsed"))
    results = (bronze_lab.where(F.col("charttime_parsed").isNotNull() & F.col("patient_id").isNotNull()
                                & F.col("itemid").isin(*names) & (night <= date_literal(last)))
               .groupBy("patient_id", "itemid", night.alias("night"), F.col("charttime_parsed").alias("t"))
               .agg(F.max("valuenum").alias("v")))
    reading = F.struct("t", "v")
    by_night = Window.partitionBy("patient_id").orderBy("night")  # one row a night
    latest = lambda c: F.max(c).over(by_night)

    new = results.where(F.col("itemid") != items.sodium).groupBy("patient_id", "night").agg(*[
        F.max(F.when(F.col("itemid") == items.as_dict()[c], reading)).alias(c) for c in SCORED_INPUTS])
    scored = new.select("patient_id", "night", *[latest(c).alias(c) for c in SCORED_INPUTS]).dropna()
    scored = scored.withColumn("t", F.greatest(*[F.col(f"{c}.t") for c in SCORED_INPUTS]))
    sodium = _nights_of_sodium(results.where(F.col("itemid") == items.sodium).drop("itemid"), scored)
    changes = scored.unionByName(sodium.groupBy("patient_id", "night").agg(F.max(reading).alias("sodium")),
                                 allowMissingColumns=True)
    changes = changes.groupBy("patient_id", "night").agg(*[F.max(c).alias(c) for c in ALL_INPUTS])
    states = changes.select("patient_id", "night", F.lead("night").over(by_night).alias("next"),
                            *[latest(c).alias(c) for c in ALL_INPUTS])
    start = F.greatest("night", date_literal(first))
    end = F.least(F.date_sub("next", 1), date_literal(last))
    nights = states.where(start <= end).select(
        F.explode(F.sequence(start, end)).alias("run_date"), "patient_id",
        F.greatest(*[F.col(f"{c}.t") for c in SCORED_INPUTS]).alias("charttime"),
        *[F.col(f"{c}.v").alias(c) for c in ALL_INPUTS])
    return gold_meld_scores(nights, keep=("run_date",)).drop("etl_timestamp")


# Equivalent SQL (DuckDB): every night scores all results stored by then anew.
MELD_SCORE_BACKFILL_SQL = sqltext.statement("""
WITH nights AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2025-01-02', DATE '2025-05-02', INTERVAL 1 DAY) r(d)),
known AS (
  SELECT run_date, patient_id, itemid, charttime_parsed AS t, max(valuenum) AS v
  FROM bronze_lab JOIN nights ON coalesce(storetime_parsed, charttime_parsed) < run_date + INTERVAL 2 HOUR
  WHERE charttime_parsed IS NOT NULL AND itemid BETWEEN 810001 AND 810004 GROUP BY ALL),
latest AS (
  SELECT run_date, patient_id, max(t) AS t, arg_max(v, t) FILTER (WHERE itemid = 810001) AS bilirubin,
    arg_max(v, t) FILTER (WHERE itemid = 810002) AS inr, arg_max(v, t) FILTER (WHERE itemid = 810003) AS creatinine
  FROM known WHERE itemid <> 810004 GROUP BY ALL)
SELECT run_date, patient_id, s AS meld_score, bilirubin, inr, creatinine, sodium,
  CASE WHEN s <= 10 THEN 'Low' WHEN s <= 20 THEN 'Medium' ELSE 'High' END AS risk_category,
  CASE WHEN s <= 10 THEN 1 WHEN s <= 20 THEN 2 ELSE 3 END AS risk_score, CAST(t AS DATE) AS score_date
FROM (SELECT l.*, 3.78 * bilirubin + 11.2 * inr + 9.57 * creatinine + 6.43 AS s,
        (SELECT arg_max(k.v, k.t) FROM known k WHERE k.run_date = l.run_date AND k.patient_id = l.patient_id
           AND k.itemid = 810004 AND k.t <= l.t) AS sodium
      FROM latest l WHERE bilirubin IS NOT NULL AND inr IS NOT NULL AND creatinine IS NOT NULL)
""", "bronze_lab")
