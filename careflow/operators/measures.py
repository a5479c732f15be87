"""Measures and tiles of the reporting model.

Rules: filters flow from `patients` and the one-per-patient tables to the score and lab rows;
two one-to-many tables are never joined row by row.  Row-level tables are first reduced to one
row per patient (or per patient and group) and only then joined to per-patient tables, so the
joins carry aggregates, not readings, and a patient with many rows never skews a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_AS_OF
from careflow.functions.times import date_literal

SCORE_COLUMNS = ("subject_id", "charttime", "meld_score", "bilirubin_value", "inr_value",
                 "creatinine_value", "risk_category")
TRENDS_IN_ORDER = ("Deteriorating", "Improving", "Stable")


def _score_date():
    return F.to_date("charttime")


def total_patients(patients: DataFrame) -> DataFrame:
    return patients.agg(F.count(F.lit(1)).alias("n_patients"))


def avg_meld_score(scores: DataFrame, target: float = 15.0) -> DataFrame:
    """Mean score over score rows and its gap to the target."""
    avg = F.avg("meld_score")
    return scores.agg(avg.alias("avg_meld_score"), F.lit(float(target)).alias("target"),
                      (avg - F.lit(float(target))).alias("gap"))


def risk_category_counts(scores: DataFrame) -> DataFrame:
    """High and Critical score rows, and all score rows."""
    return scores.agg(F.count_if(F.col("risk_category") == "High").alias("high_risk_rows"),
                      F.count_if(F.col("risk_category") == "Critical").alias("critical_risk_rows"),
                      F.count(F.lit(1)).alias("total_rows"))


def meld_trailing_average(scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                          days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Mean score over the n days ending at the last score date and ending at `as_of`."""
    daily = scores.groupBy(_score_date().alias("d")).agg(F.count(F.lit(1)).alias("n"), F.sum("meld_score").alias("s"))
    daily = daily.withColumn("last", F.max("d").over(Window.partitionBy(F.lit(0))))  # one row a date
    rows = []
    for name, anchor, shown in (("last_date", F.col("last"), F.max("last")),
                                ("as_of", date_literal(as_of), date_literal(as_of))):
        for n in days:
            inside = F.col("d").between(F.date_sub(anchor, n - 1), anchor)
            count = F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint")
            rows.append(F.struct(F.lit(name).alias("anchor"), F.lit(n).alias("days"), shown.alias("anchor_date"),
                                 count.alias("n_rows"),
                                 F.try_divide(F.sum(F.when(inside, F.col("s"))), count).alias("avg_meld_score")))
    return daily.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))


def meld_period_averages(scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         cross_year: bool = True) -> DataFrame:
    """Mean score this month, last month and over the calendar year of `as_of`.

    Last month crosses into December of the year before for a January `as_of`; with
    `cross_year=False` it is month − 1 of the same year, so January has none.
    """
    d = _score_date()
    this_start = dt.date(as_of.year, as_of.month, 1)
    if as_of.month > 1:
        last_start = dt.date(as_of.year, as_of.month - 1, 1)
    elif cross_year:
        last_start = dt.date(as_of.year - 1, 12, 1)
    else:
        last_start = None
    this = F.trunc(d, "month") == date_literal(this_start)
    last = (F.trunc(d, "month") == date_literal(last_start)) if last_start else F.lit(False)
    s = F.col("meld_score")
    return scores.agg(F.avg(F.when(this, s)).alias("this_month"),
                      F.avg(F.when(last, s)).alias("last_month"),
                      F.avg(F.when(F.year(d) == as_of.year, s)).alias("ytd"))


def meld_month_over_month(periods: DataFrame) -> DataFrame:
    """(this − last) / last as a fraction; 0 when last is missing or 0."""
    this, last = F.col("this_month"), F.col("last_month")
    return periods.select(
        F.when(last.isNull() | (last == 0), F.lit(0.0))
        .otherwise(F.try_divide(this - last, last)).alias("mom_change"))


def _score_sums(scores: DataFrame, *keys: str) -> DataFrame:
    return scores.groupBy("subject_id", *keys).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.sum("meld_score").alias("_s"))


def _score_sum() -> Column:
    """Sum of the score rows behind a patient's risk assessment."""
    return F.col("avg_meld_score") * F.col("meld_calculations")


def risk_trend_summary(assessment: DataFrame) -> DataFrame:
    """Patients per risk trend, improving and deteriorating counts, and the mean score of their rows."""
    return assessment.groupBy("risk_trend").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(F.col("risk_trend") == "Improving").alias("patients_improving"),
        F.count_if(F.col("risk_trend") == "Deteriorating").alias("patients_deteriorating"),
        F.try_divide(F.sum(_score_sum()), F.sum("meld_calculations").cast("double")).alias("avg_meld_score"))


def avg_icu_length(patients: DataFrame) -> DataFrame:
    return patients.groupBy("icu_severity").agg(F.count(F.lit(1)).alias("n_patients"),
                                                F.avg("icu_length_days").alias("avg_icu_length_days"))


def high_complexity_patients(indicators: DataFrame) -> DataFrame:
    return indicators.groupBy("clinical_complexity").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(F.col("clinical_complexity") == "High").alias("high_complexity_patients"))


def gold_measures(profiles: DataFrame) -> DataFrame:
    """Seven notebook measures overall, by risk_category and by risk_tier, in one grouping-sets pass.

    The critical measure counts `High`, as the notebook defines it.
    """
    high = F.col("risk_category") == "High"
    agg = profiles.groupingSets([[], ["risk_category"], ["risk_tier"]], "risk_category", "risk_tier").agg(
        F.grouping_id().alias("_g"),
        F.count("meld_score").alias("meld_rows"),
        F.count_if(high).alias("high_risk_rows"),
        F.count_if(high).alias("critical_risk_rows"),
        F.avg("meld_score").alias("avg_meld_score"),
        F.count_distinct("risk_category").alias("n_categories"),
        F.count(F.lit(1)).alias("stratification_rows"),
        F.count_if(F.col("care_complexity") == "Complex").alias("complex_profiles"),
    )
    # grouping_id bits: risk_category is the high bit, risk_tier the low bit (1 = aggregated).
    column = (F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, "risk_category")
              .otherwise("risk_tier"))
    value = (F.when(F.col("_g") == 1, F.col("risk_category"))
             .when(F.col("_g") == 2, F.col("risk_tier")))
    return agg.select(column.alias("group_by_column"), value.alias("group_value"), "meld_rows",
                      "high_risk_rows", "critical_risk_rows", "avg_meld_score", "n_categories",
                      "stratification_rows", "complex_profiles")


def component_trends(scores: DataFrame) -> DataFrame:
    return scores.groupBy(_score_date().alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("bilirubin_value").alias("avg_bilirubin"),
        F.avg("inr_value").alias("avg_inr"),
        F.avg("creatinine_value").alias("avg_creatinine"))


def risk_severity_matrix(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Risk category × ICU severity: distinct patients, score rows and mean score per cell."""
    sums = _score_sums(scores, "risk_category")
    cells = sums.join(patients.select("subject_id", "icu_severity"), "subject_id")
    return cells.groupBy("risk_category", "icu_severity").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_s") / F.sum("_n")).alias("avg_meld_score"))


def lab_risk_heatmap(labs: DataFrame, assessment: DataFrame) -> DataFrame:
    """Mean lab value per concept and the patient's current risk category."""
    sums = labs.groupBy("subject_id", "concept_name").agg(F.count(F.lit(1)).alias("_n"),
                                                         F.sum("valuenum").alias("_s"))
    cells = sums.join(assessment.select("subject_id", "current_risk_category"), "subject_id")
    return cells.groupBy("concept_name", "current_risk_category").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_s") / F.sum("_n")).alias("avg_valuenum"))


def admission_calendar(patients: DataFrame) -> DataFrame:
    """Patients by admission year, quarter and month, with quarter, year and total subtotals."""
    agg = patients.rollup(
        F.year("admission_date").cast("bigint").alias("admission_year"),
        F.concat(F.lit("Q"), F.quarter("admission_date").cast("string")).alias("admission_quarter"),
        F.month("admission_date").cast("int").alias("admission_month"),
    ).agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_patients"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return agg.select(level.alias("grouping_level"), "admission_year", "admission_quarter",
                      "admission_month", "n_patients")


def risk_distribution_percent(scores: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Score rows per category over all score rows; a category filter applies after the share."""
    out = (scores.groupBy("risk_category").agg(F.count(F.lit(1)).alias("n_rows"))
           .withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())))
    if categories is not None:
        out = out.filter(F.col("risk_category").isin(*categories))
    return out


def meld_rolling_trend(scores: DataFrame) -> DataFrame:
    """Per score date: same-day, 7-day and 30-day means counted in calendar days.

    The window runs over one row per date, so its single ordering partition is small.
    """
    daily = scores.groupBy(_score_date().alias("score_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("meld_score").alias("_s"))
    order = F.unix_date("score_date")

    def trailing(n: int):
        w = Window.orderBy(order).rangeBetween(-(n - 1), 0)
        return F.sum("_s").over(w) / F.sum("n_rows").over(w)

    return daily.select("score_date", "n_rows", (F.col("_s") / F.col("n_rows")).alias("avg_day"),
                        trailing(7).alias("avg_7"), trailing(30).alias("avg_30"))


def risk_waterfall(assessment: DataFrame) -> DataFrame:
    """Sum of scores per risk trend, with a running total in label order."""
    per_trend = assessment.groupBy("risk_trend").agg(F.sum(_score_sum()).alias("total"))
    w = Window.orderBy("risk_trend").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_trend.select("risk_trend", "total", F.sum("total").over(w).alias("running"))


def score_scatter(scores: DataFrame) -> DataFrame:
    return scores.select("subject_id", "charttime", "bilirubin_value", "meld_score",
                         "creatinine_value", "risk_category")


RELATIVE_PERIODS = {"last_7_days": 7, "last_30_days": 30, "last_90_days": 90, "last_year": 365}


def relative_date_slice(df: DataFrame, period: str | int = 30, as_of: dt.date = DEFAULT_AS_OF,
                        time_col: str = "charttime") -> DataFrame:
    """Rows dated in (as_of − n days, as_of]; 'all_time' keeps everything."""
    if period == "all_time":
        return df
    n = RELATIVE_PERIODS.get(period, period) if isinstance(period, str) else period
    d = F.to_date(time_col)
    anchor = date_literal(as_of)
    return df.filter((d > F.date_sub(anchor, int(n))) & (d <= anchor))


PRESETS = {
    "High Risk Focus": {"categories": ("High", "Critical")},
    "High Risk Only": {"categories": ("High",)},
    "Critical Risk Only": {"categories": ("Critical",)},
    "Recent Trends": {"period": 30},
}


def dashboard_slice(scores: DataFrame, preset: str | None = "High Risk Focus",
                    categories: tuple[str, ...] | None = None,
                    score_range: tuple[float, float] = (0.0, 50.0),
                    as_of: dt.date = DEFAULT_AS_OF, patients: DataFrame | None = None,
                    severities: tuple[str, ...] | None = None) -> DataFrame:
    """AND of the category and ICU severity multi-selects, the score range and a preset's period, if any.

    Chosen severities need the `patients` table. Patients without a severity pass only if none is chosen.
    """
    spec = PRESETS.get(preset, {}) if preset else {}
    cats = categories if categories is not None else spec.get("categories")
    df = scores
    if cats is not None:
        df = df.filter(F.col("risk_category").isin(*cats))
    df = df.filter(F.col("meld_score").between(score_range[0], score_range[1]))
    if "period" in spec:
        df = relative_date_slice(df, spec["period"], as_of)
    if severities is not None:
        df = model_filter_propagation(df, patients, F.col("icu_severity").isin(*severities))
    return df


def model_filter_propagation(table: DataFrame, related: DataFrame, condition: Column) -> DataFrame:
    """Rows of a model table whose subject has a row in a related one that passes the condition, each at most once."""
    return table.join(related.where(condition).select("subject_id"), "subject_id", "left_semi")


def meld_alerts(scores: DataFrame, assessment: DataFrame, min_score: float = 25.0,
                max_days: int = 1) -> DataFrame:
    """Scores of at least `min_score` for patients last scored at most `max_days` ago."""
    recent = assessment.filter(F.col("days_since_last_calc") <= max_days).select(
        "subject_id", "days_since_last_calc")
    return (scores.filter(F.col("meld_score") >= min_score)
            .join(recent, "subject_id")
            .select("subject_id", "charttime", "meld_score", "risk_category", "days_since_last_calc"))


def patient_drill_through(points: DataFrame, patients: DataFrame, assessment: DataFrame) -> DataFrame:
    """Score, stay and assessment detail for chosen score rows."""
    return (points.select("subject_id", "charttime", "meld_score", "risk_category").distinct()
            .join(patients.select("subject_id", "admission_date", "discharge_date", "icu_severity"),
                  "subject_id", "left")
            .join(assessment.select("subject_id", "meld_calculations", "avg_meld_score", "risk_trend",
                                    "current_risk_category"), "subject_id", "left"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each subject's score row with the latest charttime."""
    return (scores.groupBy("subject_id")
            .agg(F.max_by(F.struct("charttime", "meld_score", "risk_category"), "charttime").alias("_l"))
            .select("subject_id", "_l.*"))


def patient_search(scores: DataFrame, patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   min_score: float = 25.0, admitted_days: int = 30,
                   category: str | None = None) -> DataFrame:
    """Subjects whose latest score exceeds `min_score`, admitted from as_of − n days on."""
    latest = latest_scores(scores).filter(F.col("meld_score") > min_score)
    if category is not None:
        latest = latest.filter(F.col("risk_category") == category)
    start = F.to_timestamp(date_literal(as_of - dt.timedelta(days=admitted_days)))
    end = F.to_timestamp(date_literal(as_of + dt.timedelta(days=1)))
    admitted = patients.filter((F.col("admission_date") >= start) & (F.col("admission_date") < end))
    return latest.join(admitted.select("subject_id", "admission_date"), "subject_id").select(
        "subject_id", "charttime", "meld_score", "risk_category", "admission_date")


def highest_risk_patients(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k subjects with the highest latest score, ties by subject_id; ranked 1 to k."""
    top = latest_scores(scores).orderBy(F.col("meld_score").desc(), F.col("subject_id").asc()).limit(k)
    w = Window.orderBy(F.col("meld_score").desc(), F.col("subject_id").asc())
    return top.select(F.row_number().over(w).alias("rank_no"), "subject_id", "meld_score",
                      "charttime", "risk_category")


# Equivalent SQL (DuckDB) of the measures, over the model tables of `model.py`.
TOTAL_PATIENTS_SQL = sqltext.statement(
    "SELECT CAST(count(*) AS BIGINT) AS n_patients FROM patients", "patients")
AVG_MELD_SCORE_SQL = sqltext.statement("""
SELECT avg(meld_score) AS avg_meld_score, 15.0 AS target, avg(meld_score) - 15 AS gap
FROM meld_history""", "meld_history")
RISK_CATEGORY_COUNTS_SQL = sqltext.statement("""
SELECT CAST(count(*) FILTER (WHERE risk_category = 'High') AS BIGINT) AS high_risk_rows,
  CAST(count(*) FILTER (WHERE risk_category = 'Critical') AS BIGINT) AS critical_risk_rows,
  CAST(count(*) AS BIGINT) AS total_rows FROM meld_history""", "meld_history")
MELD_TRAILING_AVERAGE_SQL = sqltext.statement("""
SELECT a.anchor, CAST(n.days AS INTEGER) AS days, a.d AS anchor_date,
  CAST(count(h.meld_score) AS BIGINT) AS n_rows, avg(h.meld_score) AS avg_meld_score
FROM (SELECT 'last_date' AS anchor, max(CAST(charttime AS DATE)) AS d FROM meld_history
      UNION ALL SELECT 'as_of', DATE '2025-04-30') a
CROSS JOIN (SELECT 7 AS days UNION ALL SELECT 30) n
LEFT JOIN meld_history h ON CAST(h.charttime AS DATE) BETWEEN a.d - (n.days - 1) AND a.d
GROUP BY ALL""", "meld_history")
MELD_PERIOD_AVERAGES_SQL = sqltext.statement("""
SELECT avg(meld_score) FILTER (WHERE date_trunc('month', charttime) = DATE '2025-04-01') AS this_month,
  avg(meld_score) FILTER (WHERE date_trunc('month', charttime) = DATE '2025-03-01') AS last_month,
  avg(meld_score) FILTER (WHERE year(charttime) = 2025) AS ytd
FROM meld_history""", "meld_history")
RISK_TREND_SUMMARY_SQL = sqltext.statement("""
SELECT a.risk_trend, CAST(count(DISTINCT a.subject_id) AS BIGINT) AS n_patients,
  CAST(count(DISTINCT a.subject_id) FILTER (WHERE a.risk_trend = 'Improving') AS BIGINT) AS patients_improving,
  CAST(count(DISTINCT a.subject_id) FILTER (WHERE a.risk_trend = 'Deteriorating') AS BIGINT)
    AS patients_deteriorating,
  avg(h.meld_score) AS avg_meld_score
FROM risk_assessment a LEFT JOIN meld_history h USING (subject_id) GROUP BY a.risk_trend
""", "risk_assessment", "meld_history")
AVG_ICU_LENGTH_SQL = sqltext.statement("""
SELECT icu_severity, CAST(count(*) AS BIGINT) AS n_patients, avg(icu_length_days) AS avg_icu_length_days
FROM patients GROUP BY icu_severity""", "patients")
HIGH_COMPLEXITY_PATIENTS_SQL = sqltext.statement("""
SELECT clinical_complexity, CAST(count(*) AS BIGINT) AS n_patients,
  CAST(count(*) FILTER (WHERE clinical_complexity = 'High') AS BIGINT) AS high_complexity_patients
FROM clinical_indicators GROUP BY clinical_complexity""", "clinical_indicators")
GOLD_MEASURES_SQL = sqltext.statement(" UNION ALL ".join(
    f"""SELECT '{name}' AS group_by_column, {value} AS group_value,
  CAST(count(meld_score) AS BIGINT) AS meld_rows,
  CAST(count(*) FILTER (WHERE risk_category = 'High') AS BIGINT) AS high_risk_rows,
  CAST(count(*) FILTER (WHERE risk_category = 'High') AS BIGINT) AS critical_risk_rows,
  avg(meld_score) AS avg_meld_score, CAST(count(DISTINCT risk_category) AS BIGINT) AS n_categories,
  CAST(count(*) AS BIGINT) AS stratification_rows,
  CAST(count(*) FILTER (WHERE care_complexity = 'Complex') AS BIGINT) AS complex_profiles
FROM profiles {group}"""
    for name, value, group in (("all", "CAST(NULL AS VARCHAR)", ""),
                               ("risk_category", "risk_category", "GROUP BY risk_category"),
                               ("risk_tier", "risk_tier", "GROUP BY risk_tier"))), "profiles")
COMPONENT_TRENDS_SQL = sqltext.statement("""
SELECT CAST(charttime AS DATE) AS date, CAST(count(*) AS BIGINT) AS n_rows,
  avg(bilirubin_value) AS avg_bilirubin, avg(inr_value) AS avg_inr, avg(creatinine_value) AS avg_creatinine
FROM meld_history GROUP BY 1""", "meld_history")
RISK_SEVERITY_MATRIX_SQL = sqltext.statement("""
SELECT h.risk_category, p.icu_severity, CAST(count(DISTINCT h.subject_id) AS BIGINT) AS n_patients,
  CAST(count(*) AS BIGINT) AS n_rows, avg(h.meld_score) AS avg_meld_score
FROM meld_history h JOIN patients p USING (subject_id) GROUP BY ALL""", "meld_history", "patients")
LAB_RISK_HEATMAP_SQL = sqltext.statement("""
SELECT l.concept_name, a.current_risk_category, CAST(count(*) AS BIGINT) AS n_rows,
  avg(l.valuenum) AS avg_valuenum
FROM lab_results l JOIN risk_assessment a USING (subject_id) GROUP BY ALL""",
    "lab_results", "risk_assessment")
ADMISSION_CALENDAR_SQL = sqltext.statement("""
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END
    AS grouping_level,
  y AS admission_year, q AS admission_quarter, m AS admission_month, CAST(count(*) AS BIGINT) AS n_patients
FROM (SELECT CAST(year(admission_date) AS BIGINT) AS y, 'Q' || quarter(admission_date) AS q,
        CAST(month(admission_date) AS INTEGER) AS m FROM patients)
GROUP BY ROLLUP (y, q, m)""", "patients")
RISK_DISTRIBUTION_PERCENT_SQL = sqltext.statement("""
SELECT risk_category, CAST(count(*) AS BIGINT) AS n_rows,
  count(*) / (SELECT count(*) FROM meld_history) AS share
FROM meld_history GROUP BY risk_category""", "meld_history")
MELD_ROLLING_TREND_SQL = sqltext.statement("""
SELECT d.score_date, d.n AS n_rows, d.s / d.n AS avg_day,
  (SELECT avg(meld_score) FROM meld_history h
   WHERE CAST(h.charttime AS DATE) BETWEEN d.score_date - 6 AND d.score_date) AS avg_7,
  (SELECT avg(meld_score) FROM meld_history h
   WHERE CAST(h.charttime AS DATE) BETWEEN d.score_date - 29 AND d.score_date) AS avg_30
FROM (SELECT CAST(charttime AS DATE) AS score_date, CAST(count(*) AS BIGINT) AS n, sum(meld_score) AS s
      FROM meld_history GROUP BY 1) d""", "meld_history")
RISK_WATERFALL_SQL = sqltext.statement("""
SELECT risk_trend, total, sum(total) OVER (ORDER BY risk_trend ROWS UNBOUNDED PRECEDING) AS running
FROM (SELECT a.risk_trend, sum(h.meld_score) AS total
      FROM meld_history h JOIN risk_assessment a USING (subject_id) GROUP BY 1)""",
    "meld_history", "risk_assessment")
SCORE_SCATTER_SQL = sqltext.statement("""
SELECT subject_id, charttime, bilirubin_value, meld_score, creatinine_value, risk_category
FROM meld_history""", "meld_history")
RELATIVE_DATE_SLICE_SQL = sqltext.statement("""
SELECT * FROM meld_history WHERE CAST(charttime AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
""", "meld_history")
DASHBOARD_SLICE_SQL = sqltext.statement("""
SELECT * FROM meld_history WHERE risk_category IN ('High', 'Critical') AND meld_score BETWEEN 0 AND 50
""", "meld_history")
MODEL_FILTER_PROPAGATION_SQL = sqltext.statement("""
SELECT * FROM meld_history WHERE subject_id IN (SELECT subject_id FROM patients WHERE icu_severity = 'Severe')
""", "meld_history", "patients")
sqltext.define("meld_alerts", """
SELECT h.subject_id, h.charttime, h.meld_score, h.risk_category, a.days_since_last_calc
FROM meld_history h JOIN risk_assessment a USING (subject_id)
WHERE h.meld_score >= 25 AND a.days_since_last_calc <= 1
""", ("meld_history", "risk_assessment"))
MELD_ALERTS_SQL = sqltext.statement("SELECT * FROM meld_alerts", "meld_alerts")
PATIENT_DRILL_THROUGH_SQL = sqltext.statement("""
SELECT k.subject_id, k.charttime, h.meld_score, h.risk_category, p.admission_date, p.discharge_date,
  p.icu_severity, a.meld_calculations, a.avg_meld_score, a.risk_trend, a.current_risk_category
FROM (SELECT DISTINCT subject_id, charttime FROM meld_alerts) k
LEFT JOIN meld_history h USING (subject_id, charttime)
LEFT JOIN patients p USING (subject_id) LEFT JOIN risk_assessment a USING (subject_id)
""", "meld_alerts", "meld_history", "patients", "risk_assessment")
PATIENT_SEARCH_SQL = sqltext.statement("""
SELECT l.subject_id, l.charttime, l.meld_score, l.risk_category, p.admission_date
FROM (SELECT * FROM meld_history QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY charttime DESC) = 1) l
JOIN patients p USING (subject_id)
WHERE l.meld_score > 25 AND p.admission_date >= TIMESTAMP '2025-03-31 00:00:00'
  AND p.admission_date < TIMESTAMP '2025-05-01 00:00:00'""", "meld_history", "patients")
HIGHEST_RISK_PATIENTS_SQL = sqltext.statement("""
SELECT CAST(row_number() OVER (ORDER BY meld_score DESC, subject_id) AS INTEGER) AS rank_no,
  subject_id, meld_score, charttime, risk_category
FROM (SELECT * FROM meld_history QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY charttime DESC) = 1)
ORDER BY meld_score DESC, subject_id LIMIT 10""", "meld_history")


def score_risk_points(gold_meld: DataFrame) -> DataFrame:
    """The notebook dashboard's second point set: MELD score against its pipeline risk score."""
    return gold_meld.select("patient_id", "meld_score", "risk_score")


SCORE_RISK_POINTS_SQL = sqltext.statement("SELECT patient_id, meld_score, risk_score FROM gold_meld", "gold_meld")


def lab_abnormal_rates(labs: DataFrame) -> DataFrame:
    """Per lab concept and result date: results, results with a range check, abnormal ones, rate.

    The rate is abnormal results over checked results (mapped, with a numeric range);
    it is null when none has one.
    """
    return (labs.groupBy("concept_name", F.to_date("charttime").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.count("is_abnormal").alias("n_checked"),
                 F.count_if(F.col("is_abnormal")).alias("n_abnormal"))
            .withColumn("abnormal_rate",
                        F.try_divide(F.col("n_abnormal").cast("double"), F.col("n_checked").cast("double"))))


LAB_ABNORMAL_RATES_SQL = sqltext.statement("""
SELECT concept_name, CAST(charttime AS DATE) AS date, CAST(count(*) AS BIGINT) AS n_results,
  CAST(count(is_abnormal) AS BIGINT) AS n_checked,
  CAST(count(*) FILTER (WHERE is_abnormal) AS BIGINT) AS n_abnormal,
  CASE WHEN count(is_abnormal) > 0 THEN (count(*) FILTER (WHERE is_abnormal)) / count(is_abnormal) END
    AS abnormal_rate
FROM lab_results GROUP BY ALL""", "lab_results")

MELD_MONTH_OVER_MONTH_SQL = sqltext.statement("""
SELECT CASE WHEN last_month IS NULL OR last_month = 0 THEN 0.0
            ELSE (this_month - last_month) / last_month END AS mom_change
FROM (SELECT avg(meld_score) FILTER (WHERE date_trunc('month', charttime) = DATE '2025-04-01') AS this_month,
        avg(meld_score) FILTER (WHERE date_trunc('month', charttime) = DATE '2025-03-01') AS last_month
      FROM meld_history)""", "meld_history")
