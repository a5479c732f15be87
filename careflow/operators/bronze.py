"""Bronze layer: validity filter, lineage stamp, data quality score, parsed times and value bands.

One filter and one projection per table, so the whole layer is a single narrow stage that reads
only the raw columns and never shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_RUN_TS
from careflow.functions import rules
from careflow.functions.times import parse_event_time, timestamp_literal

CHART_RAW_COLUMNS = ("patient_id", "itemid", "item_name", "value", "valuenum", "charttime",
                     "storetime", "caregiver_id", "warning", "error", "resultstatus")
LAB_RAW_COLUMNS = ("patient_id", "itemid", "item_name", "value", "valuenum", "charttime",
                   "storetime", "specimen_id", "flag", "priority")
DERIVED_COLUMNS = ("data_type", "etl_timestamp", "data_quality_score", "charttime_parsed",
                   "storetime_parsed", "value_category", "measurement_date", "measurement_hour",
                   "patient_risk_level")


def is_valid_measurement(valuenum: Column) -> Column:
    """A usable reading: present, a number (NaN compares above 0 in Spark) and above 0."""
    return valuenum.isNotNull() & ~F.isnan(valuenum) & (valuenum > 0)


def valid_measurements(events: DataFrame) -> DataFrame:
    """Keep readings with a usable value.  Repeated rows stay."""
    return events.filter(is_valid_measurement(F.col("valuenum")))


def lineage_stamp(df: DataFrame, data_type: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add data_type and etl_timestamp (the run instant, or the current time when none is given)."""
    stamp = timestamp_literal(run_ts) if run_ts is not None else F.current_timestamp()
    return df.withColumns({"data_type": F.lit(data_type), "etl_timestamp": stamp})


def _bronze(events: DataFrame, raw_columns: tuple[str, ...], data_type: str,
            quality: Column, run_ts: dt.datetime) -> DataFrame:
    charttime_parsed = parse_event_time(F.col("charttime"))
    return lineage_stamp(valid_measurements(events).select(*raw_columns), data_type, run_ts).withColumns({
        "data_quality_score": quality,
        "charttime_parsed": charttime_parsed,
        "storetime_parsed": parse_event_time(F.col("storetime")),
        "value_category": rules.value_category(F.col("valuenum")),
        "measurement_date": F.to_date(charttime_parsed),
        "measurement_hour": F.hour(charttime_parsed).cast("int"),
        "patient_risk_level": rules.quality_risk_label(quality),
    })


def bronze_chartevents(chartevents: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean bedside readings: the raw columns, then lineage, quality, parsed times and bands."""
    quality = rules.chart_quality_score(F.col("error"), F.col("warning"))
    return _bronze(chartevents, CHART_RAW_COLUMNS, "chart", quality, run_ts)


def bronze_labevents(labevents: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean lab results with the lab quality rule (flag exactly A, B, C or D lowers it)."""
    quality = rules.lab_quality_score(F.col("flag"))
    return _bronze(labevents, LAB_RAW_COLUMNS, "lab", quality, run_ts)


# Equivalent SQL (DuckDB) of the bronze tables.
_DUCK_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
              "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _bronze_sql(table: str, raw: tuple[str, ...], data_type: str, quality: str) -> str:
    ct = _DUCK_TIME.format(c="charttime")
    return f"""
SELECT {", ".join(raw)},
  '{data_type}' AS data_type,
  TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp,
  q AS data_quality_score,
  {ct} AS charttime_parsed,
  {_DUCK_TIME.format(c="storetime")} AS storetime_parsed,
  CASE WHEN valuenum < 0.5 THEN 'Critical' WHEN valuenum < 0.8 THEN 'High'
       WHEN valuenum < 1.0 THEN 'Medium' ELSE 'Low' END AS value_category,
  CAST({ct} AS DATE) AS measurement_date,
  CAST(hour({ct}) AS INTEGER) AS measurement_hour,
  CASE WHEN q < 0.7 THEN 'High Risk' WHEN q < 0.9 THEN 'Medium Risk' ELSE 'Low Risk' END
    AS patient_risk_level
FROM (SELECT *, CAST({quality} AS DOUBLE) AS q FROM {table})
WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND valuenum > 0
"""


sqltext.define("bronze_chart", _bronze_sql(
    "chartevents", CHART_RAW_COLUMNS, "chart",
    "CASE WHEN error = 1 THEN 0.5 WHEN warning = 1 THEN 0.8 ELSE 1.0 END"))
sqltext.define("bronze_lab", _bronze_sql(
    "labevents", LAB_RAW_COLUMNS, "lab",
    "CASE WHEN flag IN ('A', 'B', 'C', 'D') THEN 0.7 ELSE 1.0 END"))

BRONZE_CHARTEVENTS_SQL = sqltext.statement("SELECT * FROM bronze_chart", "bronze_chart")
BRONZE_LABEVENTS_SQL = sqltext.statement("SELECT * FROM bronze_lab", "bronze_lab")
