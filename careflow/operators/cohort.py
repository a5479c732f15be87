"""Cohort analytics over an uploaded MELD score table, banded with the clinical scheme.

Every figure is one aggregate over the whole table; only single-row results leave the
executors, and whole-table constants (totals, bounds) enter later steps as scalar subqueries
rather than through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.functions import rules
from careflow.operators.median import exact_median

MARKERS = ("bilirubin", "inr", "creatinine", "sodium")
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def with_clinical_risk(cohort: DataFrame) -> DataFrame:
    """Add risk_category: at least 25 High Risk, at least 15 Medium Risk, else Low Risk."""
    return cohort.withColumn("risk_category", rules.meld_risk_clinical(F.col("meld_score")))


def filter_cohort(cohort: DataFrame, risk_level: str = "All",
                  date_range: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    """Keep one clinical risk level ('All' skips the test) and an inclusive score_date range.

    The range applies only when both ends are given; null dates and categories fail a test.
    """
    df = with_clinical_risk(cohort)
    if risk_level != "All":
        df = df.filter(F.col("risk_category") == F.lit(risk_level))
    if date_range is not None and date_range[0] is not None and date_range[1] is not None:
        lo, hi = date_range
        df = df.filter(F.col("score_date").between(F.lit(lo), F.lit(hi)))
    return df


def average_score(cohort: DataFrame) -> DataFrame:
    return cohort.agg(F.avg("meld_score").alias("avg_score"))


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100.0


def high_risk_share(cohort: DataFrame) -> DataFrame:
    """Rows scored at least 25, all rows, and their percentage (null for an empty cohort)."""
    agg = cohort.agg(F.count_if(F.col("meld_score") >= 25).alias("high_risk_rows"),
                     F.count(F.lit(1)).alias("total_rows"))
    return agg.withColumn("percentage", _percent(F.col("high_risk_rows"), F.col("total_rows")))


def _median_score(cohort: DataFrame) -> Column:
    return F.lit(exact_median(cohort, "meld_score")).cast("double")


def score_range(cohort: DataFrame) -> DataFrame:
    """Minimum, maximum and exact interpolated median of the non-null scores."""
    return cohort.agg(F.min("meld_score").alias("min_score"), F.max("meld_score").alias("max_score"),
                      _median_score(cohort).alias("median_score"))


def score_statistics(cohort: DataFrame) -> DataFrame:
    return cohort.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("meld_score").alias("avg_score"),
        _median_score(cohort).alias("median_score"),
        F.stddev_samp("meld_score").alias("std_score"),
        F.min("meld_score").alias("min_score"),
        F.max("meld_score").alias("max_score"),
    )


def dataset_overview(cohort: DataFrame) -> DataFrame:
    """Rows, score range, date bounds and the sorted distinct clinical categories present."""
    category = rules.meld_risk_clinical(F.col("meld_score"))
    return cohort.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("meld_score").alias("min_score"),
        F.max("meld_score").alias("max_score"),
        F.min("score_date").alias("first_date"),
        F.max("score_date").alias("last_date"),
        F.array_join(F.array_sort(F.collect_set(category)), ", ").alias("categories"),
    )


def daily_average_score(cohort: DataFrame) -> DataFrame:
    """Mean of the non-null scores per non-null score_date."""
    return (cohort.filter(F.col("score_date").isNotNull() & F.col("meld_score").isNotNull())
            .groupBy("score_date")
            .agg(F.avg("meld_score").alias("avg_score"), F.count(F.lit(1)).alias("n_scores")))


def score_trend(daily: DataFrame) -> DataFrame:
    """Change of the daily mean from the first date to the last; a flat change reads decreasing."""
    agg = daily.agg(F.count(F.lit(1)).alias("n_days"),
                    F.min_by("avg_score", "score_date").alias("first_avg"),
                    F.max_by("avg_score", "score_date").alias("last_avg"))
    several = F.col("n_days") >= 2
    change = F.when(several, F.col("last_avg") - F.col("first_avg")).otherwise(F.lit(0.0))
    trend = F.when(~several, "stable").when(change > 0, "increasing").otherwise("decreasing")
    return agg.select("n_days", "first_avg", "last_avg", change.alias("score_change"),
                      trend.alias("trend"))


def cohort_kpis(filtered: DataFrame) -> DataFrame:
    """Headline figures of a filtered cohort (already banded by `filter_cohort`)."""
    return filtered.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("meld_score").alias("avg_score"),
        F.count_if(F.col("risk_category") == "High Risk").alias("high_risk_rows"),
        F.max("meld_score").alias("max_score"),
    )


def biochemistry_summary(cohort: DataFrame) -> DataFrame:
    """Count, mean and sample spread of each lab input: one pass, then one row per marker."""
    stats = []
    for m in MARKERS:
        stats.append(F.struct(F.lit(m).alias("marker"), F.count(m).alias("n_values"),
                              F.avg(m).alias("mean_value"), F.stddev_samp(m).alias("std_value")))
    return cohort.agg(F.array(*stats).alias("_m")).select(F.inline("_m"))


def score_histogram(cohort: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins from the minimum to the maximum score, empty bins kept.

    Bins are left-closed and the last also holds the maximum; equal bounds widen by 0.5 each way.
    """
    scores = cohort.filter(F.col("meld_score").isNotNull())
    bounds = scores.agg(F.struct(F.min("meld_score").alias("lo"),
                                 F.max("meld_score").alias("hi")).alias("b")).scalar()
    flat = bounds.getField("lo") == bounds.getField("hi")
    lo = F.when(flat, bounds.getField("lo") - 0.5).otherwise(bounds.getField("lo"))
    hi = F.when(flat, bounds.getField("hi") + 0.5).otherwise(bounds.getField("hi"))
    width = (hi - lo) / bins
    bin_no = F.least(F.floor((F.col("meld_score") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = scores.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = cohort.sparkSession
    all_bins = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
                .filter(bounds.getField("lo").isNotNull()))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
                    (lo + F.col("bin") * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def risk_breakdown(cohort: DataFrame) -> DataFrame:
    """Rows and percentage per clinical category, largest first; null scores stay in the base."""
    total = cohort.agg(F.count(F.lit(1))).scalar()
    banded = with_clinical_risk(cohort)
    return (banded.filter(F.col("risk_category").isNotNull())
            .groupBy("risk_category").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("percentage", _percent(F.col("n"), total))
            .orderBy(F.col("n").desc(), F.col("risk_category").asc()))


def approx_score_quantiles(cohort: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles; the rank error is at most n / accuracy."""
    q = cohort.agg(F.percentile_approx("meld_score", list(quantiles), accuracy).alias("s"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"),
                         F.col("s").alias("score"))
    return q.filter(F.col("s").isNotNull()).select(F.inline(pairs))


# Equivalent SQL (DuckDB) of the cohort figures.
_BANDED = """
SELECT *, CASE WHEN meld_score IS NULL THEN NULL WHEN meld_score >= 25 THEN 'High Risk'
               WHEN meld_score >= 15 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM meld_cohort
"""
sqltext.define("cohort", _BANDED)
sqltext.define("cohort_daily", """
SELECT score_date, avg(meld_score) AS avg_score, CAST(count(*) AS BIGINT) AS n_scores
FROM meld_cohort WHERE score_date IS NOT NULL AND meld_score IS NOT NULL GROUP BY score_date
""")
FILTER_COHORT_SQL = sqltext.statement("""
SELECT * FROM cohort WHERE risk_category = 'Medium Risk'
  AND score_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'""", "cohort")
AVERAGE_SCORE_SQL = "SELECT avg(meld_score) AS avg_score FROM meld_cohort"
HIGH_RISK_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE meld_score >= 25) AS BIGINT) AS high_risk_rows,
  CAST(count(*) AS BIGINT) AS total_rows,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE meld_score >= 25) / count(*) END AS percentage
FROM meld_cohort"""
SCORE_RANGE_SQL = """
SELECT min(meld_score) AS min_score, max(meld_score) AS max_score, median(meld_score) AS median_score
FROM meld_cohort"""
SCORE_STATISTICS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(meld_score) AS avg_score, median(meld_score) AS median_score,
  stddev_samp(meld_score) AS std_score, min(meld_score) AS min_score, max(meld_score) AS max_score
FROM meld_cohort"""
DATASET_OVERVIEW_SQL = sqltext.statement("""
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(meld_score) AS min_score, max(meld_score) AS max_score,
  min(score_date) AS first_date, max(score_date) AS last_date,
  string_agg(DISTINCT risk_category, ', ' ORDER BY risk_category) AS categories
FROM cohort""", "cohort")
DAILY_AVERAGE_SCORE_SQL = sqltext.statement("SELECT * FROM cohort_daily", "cohort_daily")
SCORE_TREND_SQL = sqltext.statement("""
SELECT CAST(count(*) AS BIGINT) AS n_days, arg_min(avg_score, score_date) AS first_avg,
  arg_max(avg_score, score_date) AS last_avg,
  CASE WHEN count(*) >= 2 THEN arg_max(avg_score, score_date) - arg_min(avg_score, score_date)
       ELSE 0.0 END AS score_change,
  CASE WHEN count(*) < 2 THEN 'stable'
       WHEN arg_max(avg_score, score_date) - arg_min(avg_score, score_date) > 0 THEN 'increasing'
       ELSE 'decreasing' END AS trend
FROM cohort_daily""", "cohort_daily")
COHORT_KPIS_SQL = sqltext.statement("""
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(meld_score) AS avg_score,
  CAST(count(*) FILTER (WHERE risk_category = 'High Risk') AS BIGINT) AS high_risk_rows,
  max(meld_score) AS max_score
FROM cohort WHERE score_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'""", "cohort")
BIOCHEMISTRY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS marker, CAST(count({m}) AS BIGINT) AS n_values, avg({m}) AS mean_value, "
    f"stddev_samp({m}) AS std_value FROM meld_cohort" for m in MARKERS)
SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT meld_score AS v FROM meld_cohort WHERE meld_score IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM s HAVING count(*) > 0),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo, lo + bin * (hi - lo) / 20 AS bin_hi,
  CAST((SELECT count(*) FROM s WHERE least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) = bin)
       AS BIGINT) AS n
FROM bins, b"""
RISK_BREAKDOWN_SQL = sqltext.statement("""
SELECT risk_category, CAST(count(*) AS BIGINT) AS n,
  100.0 * count(*) / (SELECT count(*) FROM meld_cohort) AS percentage
FROM cohort WHERE risk_category IS NOT NULL GROUP BY risk_category""", "cohort")
