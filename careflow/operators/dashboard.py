"""Tile measures of the dashboards for every choice that their slicers offer.

Score rows are reduced once to sums per date, risk category and ICU severity. All choices are answered from
these few cells, so their number does not multiply the work on the scores.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_AS_OF
from careflow.functions.times import date_literal

PERIODS = {"Last 7 Days": 7, "Last 30 Days": 30, "Last 90 Days": 90, "All Time": None}
CATEGORIES = ("Low", "Medium", "High", "Critical")
SEVERITIES = ("Mild", "Moderate", "Severe")
TREND_DAYS = 30


def slicer_choices(values: tuple[str, ...]) -> dict[str, tuple[str, ...] | None]:
    """What a multi-select slicer can be set to: All (no filter) and every non-empty set of its values."""
    sets = [c for n in range(1, len(values) + 1) for c in combinations(values, n)]
    return {"All": None} | {",".join(c): c for c in sets}


def _choices_of(value: Column, values: tuple[str, ...]) -> Column:
    """The choices that let `value` pass. A null passes only without a filter."""
    return F.array_compact(F.array(*[
        F.lit(name) if chosen is None else F.when(value.isin(*chosen), name)
        for name, chosen in slicer_choices(values).items()]))


def score_cells(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Score rows (n) and their sum (total) per date, risk category and severity of the patient's stay."""
    daily = scores.groupBy("subject_id", F.to_date("charttime").alias("date"), "risk_category").agg(
        F.count("*").alias("n"), F.sum("meld_score").alias("total"))
    return (daily.join(patients.select("subject_id", "icu_severity"), "subject_id", "left")
            .groupBy("date", "risk_category", "icu_severity").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def _score_tiles(cells: DataFrame, as_of: dt.date) -> DataFrame:
    """Score measures per risk_categories and icu_severities, with an array entry for each period."""
    chosen = cells.select("date", "n", "total", "risk_category",
                          F.explode(_choices_of(F.col("icu_severity"), SEVERITIES)).alias("icu_severities"))
    chosen = chosen.withColumn("risk_categories", F.explode(_choices_of(F.col("risk_category"), CATEGORIES)))
    choice = Window.partitionBy("risk_categories", "icu_severities")
    dated = chosen.withColumn("recent", F.col("date") > F.date_sub(F.max("date").over(choice), TREND_DAYS))

    def inside(days: int | None) -> Column:
        today = date_literal(as_of)
        return F.lit(True) if days is None else (F.col("date") > F.date_sub(today, days)) & (F.col("date") <= today)

    def rows(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("bigint")

    tiles = [F.struct(F.lit(period).alias("period"), rows(inside(days)).alias("score_rows"),
                      F.sum(F.when(inside(days), F.col("total"))).alias("total"),
                      rows(inside(days) & (F.col("risk_category") == "High")).alias("high"),
                      rows(inside(days) & (F.col("risk_category") == "Critical")).alias("critical"))
             for period, days in PERIODS.items()]
    recent = F.col("recent")
    return dated.groupBy("risk_categories", "icu_severities").agg(
        F.array(*tiles).alias("tiles"),
        F.try_divide(F.sum(F.when(recent, F.col("total"))), rows(recent)).alias("trend_30_days"))


def _patient_tiles(patients: DataFrame, assessment: DataFrame, indicators: DataFrame) -> DataFrame:
    """Patient measures per icu_severities, from counts per severity."""
    severity = patients.select("subject_id", "icu_severity")
    trends = assessment.select("subject_id", "risk_trend").join(severity, "subject_id", "left")
    complexity = indicators.select("subject_id", "clinical_complexity").join(severity, "subject_id", "left")
    counts = (patients.groupBy("icu_severity").agg(F.count("*").alias("stays"), F.count("icu_length_days").alias("lengths"),
                                                   F.sum("icu_length_days").alias("days"))
              .unionByName(trends.groupBy("icu_severity").agg(
                  F.count_if(F.col("risk_trend") == "Improving").alias("improving"),
                  F.count_if(F.col("risk_trend") == "Deteriorating").alias("deteriorating")), allowMissingColumns=True)
              .unionByName(complexity.groupBy("icu_severity").agg(
                  F.count_if(F.col("clinical_complexity") == "High").alias("complex")), allowMissingColumns=True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (counts.withColumn("icu_severities", F.explode(_choices_of(F.col("icu_severity"), SEVERITIES)))
            .groupBy("icu_severities").agg(
                total("stays").alias("total_patients"),
                F.try_divide(F.sum("days"), F.sum("lengths")).alias("avg_icu_length_days"),
                total("improving").alias("patients_improving"), total("deteriorating").alias("patients_deteriorating"),
                total("complex").alias("high_complexity_patients")))


def filtered_dashboard(patients: DataFrame, scores: DataFrame, assessment: DataFrame, indicators: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every tile measure for each choice of period, risk categories and ICU severities.

    Severities filter the patients and, through them, all tables; period and categories filter the scores alone.
    Patients without a stay or a severity count only where severities are not filtered. A choice that leaves no
    rows has counts of 0 and null means.
    """
    names = lambda choices: F.explode(F.array(*map(F.lit, choices)))
    grid = (patients.sparkSession.range(1).select(names(PERIODS).alias("period"))
            .withColumn("risk_categories", names(slicer_choices(CATEGORIES)))
            .withColumn("icu_severities", names(slicer_choices(SEVERITIES))))
    of_period = lambda tiles: F.filter(tiles, lambda t: t["period"] == F.col("period"))[0]
    joined = (grid.join(_score_tiles(score_cells(scores, patients), as_of), ["risk_categories", "icu_severities"], "left")
              .join(_patient_tiles(patients, assessment, indicators), "icu_severities", "left")
              .withColumn("t", of_period(F.col("tiles"))))
    unfiltered = F.when(F.col("risk_categories") == "All", F.col("tiles"))
    whole = joined.withColumn("u", of_period(F.first(unfiltered, ignorenulls=True).over(
        Window.partitionBy("icu_severities"))))  # 64 rows each
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.rsplit(".")[-1])
    return whole.select(
        "period", "risk_categories", "icu_severities", count("t.score_rows"),
        F.try_divide("t.total", "t.score_rows").alias("avg_meld_score"),
        F.coalesce(F.try_divide(F.col("t.score_rows").cast("double"), F.col("u.score_rows")), F.lit(0.0)).alias("share"),
        count("u.high").alias("high_risk_rows"), count("u.critical").alias("critical_risk_rows"), "trend_30_days",
        count("total_patients"), "avg_icu_length_days", count("patients_improving"), count("patients_deteriorating"),
        count("high_complexity_patients"))


# Equivalent SQL (DuckDB): every choice looks at all rows.
_SETS = lambda values: ", ".join(f"('{name}')" for name in slicer_choices(values))
FILTERED_DASHBOARD_SQL = sqltext.statement(f"""
WITH choices AS (SELECT * FROM
    (VALUES ('Last 7 Days', 7), ('Last 30 Days', 30), ('Last 90 Days', 90), ('All Time', NULL)) p(period, days),
    (VALUES {_SETS(CATEGORIES)}) c(risk_categories), (VALUES {_SETS(SEVERITIES)}) s(icu_severities)),
severe AS (SELECT DISTINCT icu_severities FROM choices),
rows_of AS (SELECT m.*, CAST(charttime AS DATE) AS d, icu_severity FROM meld_history m LEFT JOIN patients USING (subject_id)),
scored AS (
  SELECT period, risk_categories, icu_severities, c.ok AND r.inside AS counted, r.inside, c.ok, r.risk_category, meld_score, d
  FROM choices, LATERAL (SELECT *, days IS NULL OR (d > DATE '2025-04-30' - days AND d <= DATE '2025-04-30') AS inside
                         FROM rows_of WHERE icu_severities = 'All' OR list_contains(string_split(icu_severities, ','), icu_severity)) r,
       LATERAL (SELECT risk_categories = 'All' OR list_contains(string_split(risk_categories, ','), r.risk_category) AS ok) c),
last_day AS (SELECT risk_categories, icu_severities, max(d) AS last FROM scored WHERE ok GROUP BY ALL),
tiles AS (
  SELECT period, risk_categories, icu_severities, count(*) FILTER (WHERE counted) AS score_rows,
    avg(meld_score) FILTER (WHERE counted) AS avg_meld_score, count(*) FILTER (WHERE inside) AS whole,
    count(*) FILTER (WHERE inside AND risk_category = 'High') AS high_risk_rows,
    count(*) FILTER (WHERE inside AND risk_category = 'Critical') AS critical_risk_rows,
    avg(meld_score) FILTER (WHERE ok AND d > last - 30) AS trend_30_days
  FROM scored LEFT JOIN last_day USING (risk_categories, icu_severities) GROUP BY ALL),
people AS (
  SELECT icu_severities, (SELECT count(*) FROM patients WHERE pass(icu_severities, icu_severity)) AS total_patients,
    (SELECT avg(icu_length_days) FROM patients WHERE pass(icu_severities, icu_severity)) AS avg_icu_length_days,
    (SELECT count(*) FROM risk_assessment LEFT JOIN patients USING (subject_id)
     WHERE risk_trend = 'Improving' AND pass(icu_severities, icu_severity)) AS patients_improving,
    (SELECT count(*) FROM risk_assessment LEFT JOIN patients USING (subject_id)
     WHERE risk_trend = 'Deteriorating' AND pass(icu_severities, icu_severity)) AS patients_deteriorating,
    (SELECT count(*) FROM clinical_indicators LEFT JOIN patients USING (subject_id)
     WHERE clinical_complexity = 'High' AND pass(icu_severities, icu_severity)) AS high_complexity_patients
  FROM severe)
SELECT c.period, c.risk_categories, c.icu_severities, coalesce(score_rows, 0) AS score_rows, avg_meld_score,
  CASE WHEN whole > 0 THEN score_rows / whole ELSE 0.0 END AS share, coalesce(high_risk_rows, 0) AS high_risk_rows,
  coalesce(critical_risk_rows, 0) AS critical_risk_rows, trend_30_days, total_patients, avg_icu_length_days,
  patients_improving, patients_deteriorating, high_complexity_patients
FROM choices c LEFT JOIN tiles USING (period, risk_categories, icu_severities) JOIN people USING (icu_severities)
""".replace("pass(icu_severities, icu_severity)",
            "(icu_severities = 'All' OR list_contains(string_split(icu_severities, ','), icu_severity))"),
    "patients", "meld_history", "risk_assessment", "clinical_indicators")
