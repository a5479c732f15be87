"""Silver layer: hourly rollups, the chart-and-lab union, patient and daily summaries.

All aggregates are algebraic (count, sum, min, max, avg, stddev), so Spark combines them
map-side before the shuffle; a patient holding a large share of readings is pre-aggregated per
task and the shuffle carries at most one partial row per task and group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_RUN_TS
from careflow.functions import rules
from careflow.functions.times import timestamp_literal

HOURLY_KEYS = ("patient_id", "itemid", "item_name", "date", "hour")
HOURLY_COLUMNS = ("patient_id", "itemid", "item_name", "date", "hour", "avg_value", "max_value",
                  "min_value", "measurement_count", "avg_quality_score", "data_type")


def hourly_rollup(bronze: DataFrame) -> DataFrame:
    """One row per data_type, patient, item, item name, date and hour of one bronze table.

    Null names, dates and hours are groups of their own; name variants are not merged.
    """
    return (bronze
            .groupBy("data_type", "patient_id", "itemid", "item_name",
                     F.col("measurement_date").alias("date"),
                     F.col("measurement_hour").alias("hour"))
            .agg(F.avg("valuenum").alias("avg_value"),
                 F.max("valuenum").alias("max_value"),
                 F.min("valuenum").alias("min_value"),
                 F.count(F.lit(1)).alias("measurement_count"),
                 F.avg("data_quality_score").alias("avg_quality_score"))
            .select(*HOURLY_COLUMNS))


def check_same_columns(left: DataFrame, right: DataFrame) -> None:
    """Stop before a union whose inputs disagree in column names, order or types."""
    lf = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rf = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    if lf != rf:
        raise ValueError(f"hourly chart and lab columns differ: {lf} vs {rf}")


def hourly_measurements(bronze_chart: DataFrame, bronze_lab: DataFrame) -> DataFrame:
    """Hourly rows of chart and lab; chart and lab never share a row."""
    chart, lab = hourly_rollup(bronze_chart), hourly_rollup(bronze_lab)
    check_same_columns(chart, lab)
    return chart.unionByName(lab)


def combined_measurements(hourly: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Hourly rows with the value band of the hourly mean and the volatility trend."""
    return hourly.select(
        *HOURLY_COLUMNS,
        rules.value_category(F.col("avg_value")).alias("risk_level"),
        rules.volatility_trend(F.col("min_value"), F.col("max_value"), F.col("avg_value")).alias("trend"),
        timestamp_literal(run_ts).alias("etl_timestamp"),
    )


def patient_summary(combined: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per patient: items, hourly rows, mean hourly quality, observed days, frequency, risk score.

    The quality mean is rounded to 9 places before banding, so three 0.7 readings band as 0.7.
    """
    agg = combined.groupBy("patient_id").agg(
        F.count_distinct("itemid").alias("unique_measurements"),
        F.count(F.lit(1)).alias("total_measurements"),
        F.avg("avg_quality_score").alias("avg_quality_score"),
        F.min("date").alias("first_measurement_date"),
        F.max("date").alias("last_measurement_date"),
        F.count_distinct("date").alias("measurement_days"),
    )
    return agg.select(
        "patient_id", "unique_measurements", "total_measurements", "avg_quality_score",
        "first_measurement_date", "last_measurement_date", "measurement_days",
        F.try_divide(F.col("total_measurements").cast("double"),
                     F.col("measurement_days").cast("double")).alias("measurement_frequency"),
        rules.quality_risk_score(F.round("avg_quality_score", 9)).alias("patient_risk_score"),
        timestamp_literal(run_ts).alias("etl_timestamp"),
    )


def daily_summary(combined: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per date and item: hourly rows, mean and sample spread of hourly means, banded rows."""
    return (combined
            .groupBy("date", "itemid", "item_name")
            .agg(F.count("patient_id").alias("patient_count"),
                 F.avg("avg_value").alias("avg_value"),
                 F.stddev_samp("avg_value").alias("std_value"),
                 F.count("risk_level").alias("risk_count"))
            .withColumn("etl_timestamp", timestamp_literal(run_ts)))


# Equivalent SQL (DuckDB) of the silver tables.
_HOURLY_SQL_PART = """
SELECT patient_id, itemid, item_name, measurement_date AS date, measurement_hour AS hour,
  avg(valuenum) AS avg_value, max(valuenum) AS max_value, min(valuenum) AS min_value,
  CAST(count(*) AS BIGINT) AS measurement_count, avg(data_quality_score) AS avg_quality_score,
  '{dt}' AS data_type
FROM {src} GROUP BY ALL
"""
sqltext.define("hourly", _HOURLY_SQL_PART.format(dt="chart", src="bronze_chart")
               + " UNION ALL " + _HOURLY_SQL_PART.format(dt="lab", src="bronze_lab"),
               ("bronze_chart", "bronze_lab"))
sqltext.define("combined", """
SELECT *,
  CASE WHEN avg_value < 0.5 THEN 'Critical' WHEN avg_value < 0.8 THEN 'High'
       WHEN avg_value < 1.0 THEN 'Medium' ELSE 'Low' END AS risk_level,
  CASE WHEN max_value - min_value > 0.5 * avg_value THEN 'Volatile'
       WHEN max_value - min_value > 0.2 * avg_value THEN 'Stable' ELSE 'Very Stable' END AS trend,
  TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM hourly
""", ("hourly",))
sqltext.define("patient_summary", """
SELECT patient_id,
  CAST(count(DISTINCT itemid) AS BIGINT) AS unique_measurements,
  CAST(count(*) AS BIGINT) AS total_measurements,
  avg(avg_quality_score) AS avg_quality_score,
  min(date) AS first_measurement_date, max(date) AS last_measurement_date,
  CAST(count(DISTINCT date) AS BIGINT) AS measurement_days,
  CASE WHEN count(DISTINCT date) > 0 THEN count(*) / count(DISTINCT date) END AS measurement_frequency,
  CAST(CASE WHEN round(avg(avg_quality_score), 9) < 0.7 THEN 3
            WHEN round(avg(avg_quality_score), 9) < 0.9 THEN 2 ELSE 1 END AS INTEGER)
    AS patient_risk_score,
  TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM combined GROUP BY patient_id
""", ("combined",))
sqltext.define("daily_summary", """
SELECT date, itemid, item_name,
  CAST(count(patient_id) AS BIGINT) AS patient_count, avg(avg_value) AS avg_value,
  stddev_samp(avg_value) AS std_value, CAST(count(risk_level) AS BIGINT) AS risk_count,
  TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM combined GROUP BY ALL
""", ("combined",))

HOURLY_MEASUREMENTS_SQL = sqltext.statement("SELECT * FROM hourly", "hourly")
COMBINED_MEASUREMENTS_SQL = sqltext.statement("SELECT * FROM combined", "combined")
PATIENT_SUMMARY_SQL = sqltext.statement("SELECT * FROM patient_summary", "patient_summary")
DAILY_SUMMARY_SQL = sqltext.statement("SELECT * FROM daily_summary", "daily_summary")
