"""Hourly patient monitoring on streams of bedside and lab events.

The bronze rules apply row by row; one-hour event-time windows per data type, patient, item and
item name hold the hourly statistics, with value band, trend and alert derived from them.  The
watermark allows lateness over the whole event span by default, so no row is dropped; late rows
update their window, and the update-mode sink keeps every window's latest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow import schemas, sqltext
from careflow.config import DEFAULT_RUN_TS
from careflow.functions import rules
from careflow.operators import bronze
from careflow.streaming.sink import fold_batches, latest_versions, run_to_completion, start_stream

MONITOR_KEYS = ("data_type", "patient_id", "itemid", "item_name", "window_start")
MONITOR_COLUMNS = MONITOR_KEYS + ("avg_value", "max_value", "min_value", "measurement_count",
                                  "avg_quality_score", "risk_level", "trend", "alert_level",
                                  "recommended_action", "priority_score")
DEFAULT_LATENESS = "121 days"


def event_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in `folder` whose names match `file_glob`: files, or folders of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def patient_monitoring(chart_stream: DataFrame, lab_stream: DataFrame,
                       lateness: str = DEFAULT_LATENESS,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Streaming hourly windows with statistics, band, trend and alert (update mode)."""
    cols = ["data_type", "patient_id", "itemid", "item_name", "valuenum", "data_quality_score",
            "charttime_parsed"]
    events = (bronze.bronze_chartevents(chart_stream, run_ts).select(*cols)
              .unionByName(bronze.bronze_labevents(lab_stream, run_ts).select(*cols))
              .filter(F.col("charttime_parsed").isNotNull())
              .withWatermark("charttime_parsed", lateness))
    hourly = (events.groupBy("data_type", "patient_id", "itemid", "item_name",
                             F.window("charttime_parsed", "1 hour").alias("w"))
              .agg(F.avg("valuenum").alias("avg_value"), F.max("valuenum").alias("max_value"),
                   F.min("valuenum").alias("min_value"),
                   F.count(F.lit(1)).alias("measurement_count"),
                   F.avg("data_quality_score").alias("avg_quality_score")))
    risk = rules.value_category(F.col("avg_value"))
    trend = rules.volatility_trend(F.col("min_value"), F.col("max_value"), F.col("avg_value"))
    level, action, priority = rules.alert_rules(risk, trend)
    return hourly.select(
        "data_type", "patient_id", "itemid", "item_name", F.col("w.start").alias("window_start"),
        "avg_value", "max_value", "min_value", "measurement_count", "avg_quality_score",
        risk.alias("risk_level"), trend.alias("trend"), level.alias("alert_level"),
        action.alias("recommended_action"), priority.alias("priority_score"))


def start_patient_monitoring(spark: SparkSession, source_dir: str, work: str,
                             processing_time: str = "1 minute",
                             lateness: str = DEFAULT_LATENESS,
                             max_files_per_trigger: int | None = None):
    """Start the monitor as a continuously running query; read it with `monitoring_state(work)`."""
    chart = event_stream(spark, source_dir, "chartevents*.parquet", schemas.CHARTEVENTS,
                         max_files_per_trigger)
    lab = event_stream(spark, source_dir, "labevents*.parquet", schemas.LABEVENTS,
                       max_files_per_trigger)
    return start_stream(patient_monitoring(chart, lab, lateness), f"{work}/sink",
                        f"{work}/checkpoint", "update", processing_time=processing_time)


def monitoring_state(spark: SparkSession, work: str) -> DataFrame:
    """The latest version of every window written so far by a monitor using `work`."""
    return latest_versions(spark, f"{work}/sink", MONITOR_KEYS, MONITOR_COLUMNS)


def run_patient_monitoring(spark: SparkSession, source_dir: str, work: str,
                           lateness: str = DEFAULT_LATENESS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over the event files available now; return every window's latest version.

    `work` holds the checkpoint and the sink; rerunning with the same `work` resumes from the
    checkpoint, neither losing nor double counting rows.
    """
    chart = event_stream(spark, source_dir, "chartevents*.parquet", schemas.CHARTEVENTS,
                         max_files_per_trigger)
    lab = event_stream(spark, source_dir, "labevents*.parquet", schemas.LABEVENTS,
                       max_files_per_trigger)
    stream = patient_monitoring(chart, lab, lateness)
    run_to_completion(stream, f"{work}/sink", f"{work}/checkpoint", "update")
    fold_batches(spark, f"{work}/sink", MONITOR_KEYS)
    return monitoring_state(spark, work)


def run_alert_monitoring(spark: SparkSession, source_dir: str, work: str,
                         lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The live alert list: windows whose latest version raises an alert (not Normal).

    Filtering the latest versions, not the stream, lets a window whose late rows calm it down
    leave the list.
    """
    return run_patient_monitoring(spark, source_dir, work, lateness).filter(
        F.col("alert_level") != "Normal")


# Equivalent SQL (DuckDB): after all input, the windows equal the dated hourly decision rows.
STREAM_PATIENT_MONITORING_SQL = sqltext.statement("""
SELECT data_type, patient_id, itemid, item_name,
  CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS window_start,
  avg_value, max_value, min_value, measurement_count, avg_quality_score, risk_level, trend,
  alert_level, recommended_action, priority_score
FROM decision_support WHERE date IS NOT NULL""", "decision_support")
STREAM_ALERTS_SQL = sqltext.statement("""
SELECT data_type, patient_id, itemid, item_name,
  CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS window_start,
  avg_value, max_value, min_value, measurement_count, avg_quality_score, risk_level, trend,
  alert_level, recommended_action, priority_score
FROM decision_support WHERE date IS NOT NULL AND alert_level <> 'Normal'""", "decision_support")
