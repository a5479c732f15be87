"""Gold layer: risk stratification, profiles, decision support and summary statistics.

Both joins are left equi-joins on patient_id against a one-row-per-patient MELD table.  With
adaptive execution the MELD side is broadcast at run time when its shuffle output is small, and a
hot patient's partition of hourly rows is split by the skew-join rule otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_RUN_TS
from careflow.functions import rules
from careflow.functions.times import timestamp_literal

SUMMARY_COLUMNS = ("patient_id", "unique_measurements", "total_measurements", "avg_quality_score",
                   "first_measurement_date", "last_measurement_date", "measurement_days",
                   "measurement_frequency", "patient_risk_score")
MELD_COLUMNS = ("meld_score", "bilirubin", "inr", "creatinine", "sodium", "risk_category",
                "risk_score", "score_date")


def risk_stratification(summary: DataFrame, gold_meld: DataFrame,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each patient summary with its MELD row, overall risk score, tier and monitoring frequency.

    Unscored patients keep a null overall score and fall into Tier 3.
    """
    joined = summary.select(*SUMMARY_COLUMNS).join(
        gold_meld.select("patient_id", *MELD_COLUMNS), "patient_id", "left")
    overall = (F.col("patient_risk_score") + F.col("risk_score")).cast("int")
    tier, frequency = rules.risk_tier(overall)
    return joined.select(
        *SUMMARY_COLUMNS, *MELD_COLUMNS,
        overall.alias("overall_risk_score"),
        tier.alias("risk_tier"),
        frequency.alias("monitoring_frequency"),
        timestamp_literal(run_ts).alias("etl_timestamp"),
    )


def patient_profiles(stratification: DataFrame) -> DataFrame:
    """Stratified patients with observation-length group, care complexity and stability score."""
    return stratification.withColumns({
        "age_group": rules.observation_group(F.col("measurement_days")),
        "care_complexity": rules.care_complexity(F.col("unique_measurements")),
        "stability_score": rules.stability_score(F.col("measurement_frequency")),
    })


def clinical_decision_support(combined: DataFrame, gold_meld: DataFrame) -> DataFrame:
    """Every combined hourly row with its patient's MELD row and the alert of its band and trend."""
    joined = combined.join(
        gold_meld.select("patient_id", "meld_score", "risk_category", "risk_score", "score_date"),
        "patient_id", "left")
    level, action, priority = rules.alert_rules(F.col("risk_level"), F.col("trend"))
    return joined.select(
        *combined.columns, "meld_score", "risk_category", "risk_score", "score_date",
        level.alias("alert_level"), action.alias("recommended_action"),
        priority.alias("priority_score"))


def summary_statistics(daily: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per date: items measured, hourly rows, and the mean and spread of per-item daily means."""
    return (daily.groupBy("date")
            .agg(F.count_distinct("itemid").alias("unique_measurements"),
                 F.sum("patient_count").cast("bigint").alias("total_patients"),
                 F.avg("avg_value").alias("avg_value"),
                 F.stddev_samp("avg_value").alias("std_value"))
            .withColumn("etl_timestamp", timestamp_literal(run_ts)))


def tier_monitoring_counts(stratification: DataFrame) -> DataFrame:
    """Patients per risk tier with the tier's monitoring frequency."""
    return (stratification.groupBy("risk_tier", "monitoring_frequency")
            .agg(F.count(F.lit(1)).alias("n_patients")))


def patient_overview(profiles: DataFrame) -> DataFrame:
    """One row per scored patient: score, category, group and complexity."""
    return profiles.where("meld_score IS NOT NULL").select(
        "patient_id", "meld_score", "risk_category", "age_group", "care_complexity")


def preview_rows(df: DataFrame, order_by: str = "patient_id", n: int = 10) -> DataFrame:
    """A repeatable preview: the first n rows by a sort key (code-point order for strings)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


# Equivalent SQL (DuckDB) of the gold tables.
sqltext.define("stratification", """
SELECT s.patient_id, unique_measurements, total_measurements, avg_quality_score,
  first_measurement_date, last_measurement_date, measurement_days, measurement_frequency,
  patient_risk_score, m.meld_score, m.bilirubin, m.inr, m.creatinine, m.sodium, m.risk_category,
  m.risk_score, m.score_date, CAST(patient_risk_score + m.risk_score AS INTEGER) AS overall_risk_score,
  CASE WHEN patient_risk_score + m.risk_score <= 2 THEN 'Tier 1 - Low Risk'
       WHEN patient_risk_score + m.risk_score <= 4 THEN 'Tier 2 - Medium Risk'
       ELSE 'Tier 3 - High Risk' END AS risk_tier,
  CASE WHEN patient_risk_score + m.risk_score <= 2 THEN 'Daily'
       WHEN patient_risk_score + m.risk_score <= 4 THEN 'Twice Daily' ELSE 'Continuous' END
    AS monitoring_frequency,
  TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM patient_summary s LEFT JOIN gold_meld m USING (patient_id)
""", ("patient_summary", "gold_meld"))
sqltext.define("profiles", """
SELECT *,
  CASE WHEN measurement_days <= 7 THEN 'Acute' WHEN measurement_days <= 30 THEN 'Subacute'
       ELSE 'Chronic' END AS age_group,
  CASE WHEN unique_measurements <= 3 THEN 'Simple' WHEN unique_measurements <= 6 THEN 'Moderate'
       ELSE 'Complex' END AS care_complexity,
  CAST(CASE WHEN measurement_frequency <= 1 THEN 1 WHEN measurement_frequency <= 3 THEN 2 ELSE 3 END
       AS INTEGER) AS stability_score
FROM stratification
""", ("stratification",))
sqltext.define("decision_support", """
SELECT c.*, m.meld_score, m.risk_category, m.risk_score, m.score_date,
  CASE WHEN risk_level = 'Critical' THEN 'High Alert' WHEN risk_level = 'High' THEN 'Medium Alert'
       WHEN trend = 'Volatile' THEN 'Low Alert' ELSE 'Normal' END AS alert_level,
  CASE WHEN risk_level = 'Critical' THEN 'Immediate Intervention'
       WHEN risk_level = 'High' THEN 'Close Monitoring'
       WHEN trend = 'Volatile' THEN 'Regular Check' ELSE 'Routine Care' END AS recommended_action,
  CAST(CASE WHEN risk_level = 'Critical' THEN 3 WHEN risk_level = 'High' THEN 2 ELSE 1 END AS INTEGER)
    AS priority_score
FROM combined c LEFT JOIN gold_meld m USING (patient_id)
""", ("combined", "gold_meld"))
sqltext.define("summary_statistics", """
SELECT date, CAST(count(DISTINCT itemid) AS BIGINT) AS unique_measurements,
  CAST(sum(patient_count) AS BIGINT) AS total_patients, avg(avg_value) AS avg_value,
  stddev_samp(avg_value) AS std_value, TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM daily_summary GROUP BY date
""", ("daily_summary",))

RISK_STRATIFICATION_SQL = sqltext.statement("SELECT * FROM stratification", "stratification")
PATIENT_PROFILES_SQL = sqltext.statement("SELECT * FROM profiles", "profiles")
CLINICAL_DECISION_SUPPORT_SQL = sqltext.statement("SELECT * FROM decision_support", "decision_support")
SUMMARY_STATISTICS_SQL = sqltext.statement("SELECT * FROM summary_statistics", "summary_statistics")
TIER_MONITORING_COUNTS_SQL = sqltext.statement("""
SELECT risk_tier, monitoring_frequency, CAST(count(*) AS BIGINT) AS n_patients
FROM stratification GROUP BY ALL""", "stratification")
PATIENT_OVERVIEW_SQL = sqltext.statement("""
SELECT m.patient_id, m.meld_score, m.risk_category, p.age_group, p.care_complexity
FROM gold_meld m JOIN profiles p USING (patient_id)
WHERE m.patient_id IN (SELECT patient_id FROM stratification)""", "gold_meld", "profiles")
PREVIEW_ROWS_SQL = sqltext.statement("""
SELECT patient_id, meld_score, risk_category, overall_risk_score, risk_tier, monitoring_frequency
FROM stratification ORDER BY patient_id COLLATE "C" LIMIT 10""", "stratification")
