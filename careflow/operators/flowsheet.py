"""A patient's course day by day: the latest known value of every vital sign and lab on each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.functions.meld import meld_log

# Columns of the flowsheet in order, and the item whose readings each one shows.
VITAL_SIGNS = {"heart_rate": 710001, "systolic_blood_pressure": 710002, "mean_arterial_pressure": 710003,
               "respiratory_rate": 710004, "spo2": 710005, "temperature": 710006, "central_venous_pressure": 710007}
LABS = {"bilirubin": 810001, "inr": 810002, "creatinine": 810003, "sodium": 810004, "hemoglobin": 810005,
        "platelet_count": 810006, "white_blood_cells": 810007, "albumin": 810008, "potassium": 810009}


def patient_flowsheet(bronze_chart: DataFrame, bronze_lab: DataFrame) -> DataFrame:
    """One row per patient and date from the first to the last with a reading, days without any included.

    Values are carried on however old they are; of readings at one instant the highest counts. Readings are reduced to
    one row per patient and date before values are carried, and only then are the days between filled in.
    """
    items = VITAL_SIGNS | LABS
    columns = ["patient_id", "itemid", "valuenum", "charttime_parsed"]
    events = (bronze_chart.select(*columns).where(F.col("itemid").isin(*VITAL_SIGNS.values()))
              .unionByName(bronze_lab.select(*columns).where(F.col("itemid").isin(*LABS.values())))
              .where("charttime_parsed IS NOT NULL"))
    reading = F.struct("charttime_parsed", "valuenum")
    daily = events.groupBy("patient_id", F.to_date("charttime_parsed").alias("date")).agg(
        F.count("*").alias("n_readings"),
        *[F.max(F.when(F.col("itemid") == item, reading)).alias(name) for name, item in items.items()])
    days = Window.partitionBy("patient_id").orderBy("date")  # one row a date
    known = daily.select(
        "patient_id", "date", "n_readings", F.lead("date").over(days).alias("next"),
        *[F.last(f"{name}.valuenum", ignorenulls=True).over(days).alias(name) for name in items])
    return known.withColumnRenamed("date", "read_on").select(
        "*", F.explode(F.sequence("read_on", F.coalesce(F.date_sub("next", 1), "read_on"))).alias("date")).select(
        "patient_id", "date", F.when(F.col("date") == F.col("read_on"), F.col("n_readings")).otherwise(0).alias("n_readings"),
        *items, meld_log(F.col("bilirubin"), F.col("inr"), F.col("creatinine")).alias("meld_score"))


# Equivalent SQL (DuckDB): every date looks back at all readings and scores.
PATIENT_FLOWSHEET_SQL = sqltext.statement(f"""
WITH readings AS (
  SELECT patient_id, itemid, valuenum AS v, charttime_parsed AS t FROM bronze_chart WHERE itemid BETWEEN 710001 AND 710007
  UNION ALL SELECT patient_id, itemid, valuenum, charttime_parsed FROM bronze_lab WHERE itemid BETWEEN 810001 AND 810009),
dated AS (SELECT * FROM readings WHERE t IS NOT NULL),
days AS (SELECT patient_id, CAST(unnest(generate_series(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY)) AS DATE) AS date
         FROM dated GROUP BY patient_id)
SELECT d.patient_id, d.date, count(*) FILTER (WHERE t::DATE = date) AS n_readings,
  {", ".join(f"arg_max(v, {{'t': t, 'v': v}}) FILTER (WHERE itemid = {item}) AS {name}" for name, item in (VITAL_SIGNS | LABS).items())},
  (SELECT arg_max(meld_score, charttime) FROM meld_history m
   WHERE 'P' || m.subject_id = d.patient_id AND charttime < d.date + 1) AS meld_score
FROM days d JOIN dated r ON r.patient_id = d.patient_id AND r.t < d.date + 1
GROUP BY d.patient_id, d.date
""", "bronze_chart", "bronze_lab", "meld_history")
