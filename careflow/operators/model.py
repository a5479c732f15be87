"""Reporting-model tables keyed by subject_id: patients, lab_results, clinical_indicators and
risk_assessment (meld_scores is `meld.meld_score_history`).

Per-patient tables use combinable aggregates (max over a struct, min_by/max_by, counts), so a
patient with many rows is reduced map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_AS_OF
from careflow.functions import rules
from careflow.functions.times import date_literal, subject_id_of

STAY_COLUMNS = ("hadm_id", "hospital_id", "admission_date", "discharge_date", "age", "gender")


def patient_stays(admissions: DataFrame) -> DataFrame:
    """One row per subject from the stay with the latest admission (ties: larger hadm_id).

    Repeated rows are identical, so taking the maximum struct needs no separate de-duplication.
    """
    latest = (admissions.groupBy("subject_id")
              .agg(F.max(F.struct("admission_date", "hadm_id", "hospital_id", "discharge_date",
                                  "age", "gender")).alias("_s"))
              .select("subject_id", "_s.*"))
    seconds = (F.unix_micros("discharge_date") - F.unix_micros("admission_date")) / 1e6
    length = F.when(F.col("discharge_date") >= F.col("admission_date"), seconds / 86400.0)
    return latest.select(
        "subject_id", *STAY_COLUMNS,
        length.alias("icu_length_days"),
        rules.icu_severity(length).alias("icu_severity"),
        F.year("admission_date").cast("bigint").alias("admission_year"),
        F.concat(F.lit("Q"), F.quarter("admission_date").cast("string")).alias("admission_quarter"),
    )


def normal_range_bounds(normal_range):
    """Split `lo-hi` at the first hyphen, trim both parts and read them as numbers (else null)."""
    lo = F.trim(F.regexp_extract(normal_range, r"^([^-]*)-", 1))
    hi = F.trim(F.regexp_extract(normal_range, r"^[^-]*-(.*)$", 1))
    return lo.try_cast("double"), hi.try_cast("double")


def lab_results(bronze_lab: DataFrame, item_map: DataFrame) -> DataFrame:
    """Bronze lab rows named and united from the item map, flagged against the normal range."""
    mapping = item_map.select("itemid", F.col("item_name").alias("concept_name"),
                              F.col("unit").alias("valueuom"), "normal_range")
    joined = bronze_lab.join(mapping, "itemid", "left")
    lo, hi = normal_range_bounds(F.col("normal_range"))
    value = F.col("valuenum")
    abnormal = F.when(lo.isNotNull() & hi.isNotNull(), (value < lo) | (value > hi))
    return joined.select(
        subject_id_of(F.col("patient_id")).alias("subject_id"),
        F.col("charttime_parsed").alias("charttime"),
        "concept_name", "valuenum", "valueuom",
        abnormal.alias("is_abnormal"),
    )


def clinical_indicators(bronze_chart: DataFrame, bronze_lab: DataFrame) -> DataFrame:
    """Per subject: rows, distinct items, rows per observed day, chart warning rate, complexity.

    Events are counted per item and date first, so distinct values are looked for among few rows.
    """
    cols = ["patient_id", "itemid", "measurement_date"]
    chart = bronze_chart.select(*cols, F.lit(True).alias("_chart"),
                                (F.col("warning") == 1).alias("_warn"))
    lab = bronze_lab.select(*cols, F.lit(False).alias("_chart"), F.lit(False).alias("_warn"))
    events = chart.unionByName(lab).withColumn("subject_id", subject_id_of(F.col("patient_id")))
    daily = events.groupBy("subject_id", "itemid", "measurement_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_warn").alias("_warned"), F.count_if("_chart").alias("_chart_rows"))
    agg = daily.groupBy("subject_id").agg(
        F.sum("_n").alias("total_measurements"),
        F.count_distinct("itemid").alias("unique_parameters"),
        F.count_distinct("measurement_date").alias("_days"),
        F.sum("_warned").alias("_warned"),
        F.sum("_chart_rows").alias("_chart_rows"),
    )
    return agg.select(
        "subject_id", "total_measurements", "unique_parameters",
        F.try_divide(F.col("total_measurements").cast("double"),
                     F.col("_days").cast("double")).alias("measurement_frequency"),
        F.try_divide(F.col("_warned").cast("double"),
                     F.col("_chart_rows").cast("double")).alias("warning_rate"),
        rules.clinical_complexity(F.col("unique_parameters")).alias("clinical_complexity"),
    )


def risk_assessment(scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per subject: score count, mean, range, spread, trend, current band and days since last."""
    agg = scores.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("meld_calculations"),
        F.avg("meld_score").alias("avg_meld_score"),
        F.max("meld_score").alias("max_meld_score"),
        F.min("meld_score").alias("min_meld_score"),
        F.stddev_samp("meld_score").alias("meld_variability"),
        F.min_by("meld_score", "charttime").alias("_first"),
        F.max_by(F.struct("meld_score", "risk_category"), "charttime").alias("_last"),
        F.max("charttime").alias("_last_time"),
    )
    last = F.col("_last.meld_score")
    trend = rules.ladder([(last < F.col("_first"), "Improving"),
                          (last > F.col("_first"), "Deteriorating")], "Stable")
    return agg.select(
        "subject_id", "meld_calculations", "avg_meld_score", "max_meld_score", "min_meld_score",
        "meld_variability",
        trend.alias("risk_trend"),
        F.col("_last.risk_category").alias("current_risk_category"),
        F.datediff(date_literal(as_of), F.to_date("_last_time")).cast("bigint")
        .alias("days_since_last_calc"),
    )


# Equivalent SQL (DuckDB) of the reporting-model tables.
sqltext.define("patients", """
SELECT subject_id, hadm_id, hospital_id, admission_date, discharge_date, age, gender, len AS icu_length_days,
  CASE WHEN len IS NULL THEN NULL WHEN len <= 3 THEN 'Mild' WHEN len <= 7 THEN 'Moderate' ELSE 'Severe' END
    AS icu_severity,
  CAST(year(admission_date) AS BIGINT) AS admission_year, 'Q' || quarter(admission_date) AS admission_quarter
FROM (SELECT *, CASE WHEN discharge_date >= admission_date
                THEN epoch_us(discharge_date - admission_date) / 1e6 / 86400.0 END AS len
      FROM (SELECT DISTINCT * FROM admissions)
      QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admission_date DESC, hadm_id DESC) = 1)
""")
sqltext.define("lab_results", """
SELECT CAST(substr(b.patient_id, 2) AS BIGINT) AS subject_id, b.charttime_parsed AS charttime,
  m.item_name AS concept_name, b.valuenum, m.unit AS valueuom,
  CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN b.valuenum < lo OR b.valuenum > hi END AS is_abnormal
FROM bronze_lab b LEFT JOIN (
  SELECT *, TRY_CAST(trim(split_part(normal_range, '-', 1)) AS DOUBLE) AS lo,
    CASE WHEN strpos(normal_range, '-') > 0
         THEN TRY_CAST(trim(substr(normal_range, strpos(normal_range, '-') + 1)) AS DOUBLE) END AS hi
  FROM itemid_to_variable_map) m USING (itemid)
""", ("bronze_lab",))
sqltext.define("clinical_indicators", """
SELECT subject_id, CAST(count(*) AS BIGINT) AS total_measurements,
  CAST(count(DISTINCT itemid) AS BIGINT) AS unique_parameters,
  CASE WHEN count(DISTINCT measurement_date) > 0 THEN count(*) / count(DISTINCT measurement_date) END
    AS measurement_frequency,
  CASE WHEN count(*) FILTER (WHERE chart) > 0
       THEN (count(*) FILTER (WHERE chart AND warning = 1)) / (count(*) FILTER (WHERE chart)) END
    AS warning_rate,
  CASE WHEN count(DISTINCT itemid) <= 3 THEN 'Low' WHEN count(DISTINCT itemid) <= 6 THEN 'Medium'
       ELSE 'High' END AS clinical_complexity
FROM (SELECT CAST(substr(patient_id, 2) AS BIGINT) AS subject_id, itemid, measurement_date, true AS chart, warning
      FROM bronze_chart
      UNION ALL
      SELECT CAST(substr(patient_id, 2) AS BIGINT), itemid, measurement_date, false, NULL FROM bronze_lab)
GROUP BY subject_id
""", ("bronze_chart", "bronze_lab"))
sqltext.define("risk_assessment", """
SELECT subject_id, CAST(count(*) AS BIGINT) AS meld_calculations, avg(meld_score) AS avg_meld_score,
  max(meld_score) AS max_meld_score, min(meld_score) AS min_meld_score,
  stddev_samp(meld_score) AS meld_variability,
  CASE WHEN arg_max(meld_score, charttime) < arg_min(meld_score, charttime) THEN 'Improving'
       WHEN arg_max(meld_score, charttime) > arg_min(meld_score, charttime) THEN 'Deteriorating'
       ELSE 'Stable' END AS risk_trend,
  arg_max(risk_category, charttime) AS current_risk_category,
  CAST(DATE '2025-04-30' - CAST(max(charttime) AS DATE) AS BIGINT) AS days_since_last_calc
FROM meld_history GROUP BY subject_id
""", ("meld_history",))

PATIENT_STAYS_SQL = sqltext.statement("SELECT * FROM patients", "patients")
LAB_RESULTS_SQL = sqltext.statement("SELECT * FROM lab_results", "lab_results")
CLINICAL_INDICATORS_SQL = sqltext.statement("SELECT * FROM clinical_indicators", "clinical_indicators")
RISK_ASSESSMENT_SQL = sqltext.statement("SELECT * FROM risk_assessment", "risk_assessment")
