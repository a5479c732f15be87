"""The patient monitoring board: everyone in the unit now, with their risk and the day's alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_AS_OF
from careflow.functions import rules
from careflow.functions.times import date_literal

ALERTS = {"high_alerts": "High Alert", "medium_alerts": "Medium Alert", "low_alerts": "Low Alert"}


def patient_monitoring_board(present: DataFrame, scores: DataFrame, assessment: DataFrame, stratification: DataFrame,
                             combined: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient of `present` (stays not yet ended), whether or not they have scores, readings or alerts.

    The other tables are best cut down to these patients before they are derived.
    """
    latest = scores.groupBy("subject_id").agg(
        F.max_by(F.struct("meld_score", "risk_category"), "charttime").alias("s"), F.max("charttime").alias("scored_at"))
    level, _, _ = rules.alert_rules(F.col("risk_level"), F.col("trend"))
    alerts = combined.where(F.col("date") == date_literal(as_of)).groupBy("patient_id").agg(
        *[F.count_if(level == name).alias(c) for c, name in ALERTS.items()])
    board = (present.select("subject_id", "hospital_id", "admission_date",
                            F.concat(F.lit("P"), F.col("subject_id").cast("string")).alias("patient_id"))
             .join(latest, "subject_id", "left")
             .join(assessment.select("subject_id", "risk_trend"), "subject_id", "left")
             .join(stratification.select("patient_id", "monitoring_frequency", "last_measurement_date"), "patient_id", "left")
             .join(alerts, "patient_id", "left"))
    return board.select("subject_id", "hospital_id", "admission_date", "s.meld_score", "s.risk_category", "scored_at",
                        "risk_trend", "monitoring_frequency", "last_measurement_date",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ALERTS])


# Equivalent SQL (DuckDB): joins of the whole tables.
PATIENT_MONITORING_BOARD_SQL = sqltext.statement("""
SELECT p.subject_id, p.hospital_id, p.admission_date, m.s.m AS meld_score, m.s.c AS risk_category, scored_at, risk_trend,
  monitoring_frequency, last_measurement_date, coalesce(high_alerts, 0) AS high_alerts,
  coalesce(medium_alerts, 0) AS medium_alerts, coalesce(low_alerts, 0) AS low_alerts
FROM patients p
LEFT JOIN (SELECT subject_id, arg_max({'m': meld_score, 'c': risk_category}, charttime) AS s, max(charttime) AS scored_at
           FROM meld_history GROUP BY 1) m USING (subject_id)
LEFT JOIN risk_assessment USING (subject_id)
LEFT JOIN stratification t ON t.patient_id = 'P' || p.subject_id
LEFT JOIN (SELECT patient_id, count(*) FILTER (WHERE alert_level = 'High Alert') AS high_alerts,
             count(*) FILTER (WHERE alert_level = 'Medium Alert') AS medium_alerts,
             count(*) FILTER (WHERE alert_level = 'Low Alert') AS low_alerts
           FROM decision_support WHERE date = DATE '2025-04-30' GROUP BY 1) a ON a.patient_id = 'P' || p.subject_id
WHERE discharge_date IS NULL
""", "patients", "meld_history", "risk_assessment", "stratification", "decision_support")
