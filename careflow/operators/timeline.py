"""How a patient's MELD risk developed: spells in one risk category, and what moved the score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import MeldBounds
from careflow.functions.meld import log_terms


def patient_risk_timeline(scores: DataFrame, bucket: str = "day") -> DataFrame:
    """The successive spells of each patient: longest runs of score rows with the same risk category.

    Runs are closed within time buckets (a `date_trunc` unit) first. Across buckets, one row per bucket is enough to
    see which of them continue the run before, so a patient with a long history is spread over many tasks.
    """
    keys = "subject_id", "bucket"
    rows = scores.select("subject_id", F.date_trunc(bucket, "charttime").alias("bucket"), "charttime", "risk_category",
                         "meld_score")
    inside = Window.partitionBy(*keys).orderBy("charttime")
    starts = F.coalesce(F.col("risk_category") != F.lag("risk_category").over(inside), F.lit(True)).cast("int")
    runs = (rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(inside))
            .groupBy(*keys, "run").agg(F.first("risk_category").alias("risk_category"), F.min("charttime").alias("started_at"),
                                       F.count("*").alias("n_scores"), F.max("meld_score").alias("max_meld_score")))
    edges = rows.withColumn("starts", starts).groupBy(*keys).agg(
        F.sum("starts").alias("runs"), F.min_by("risk_category", "charttime").alias("first"),
        F.max_by("risk_category", "charttime").alias("last"))
    buckets = Window.partitionBy("subject_id").orderBy("bucket")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(buckets), F.lit(False)).cast("int")
    # Runs of the buckets before, less one for each bucket that continues a run, this one included.
    before = F.sum(F.col("runs") - F.col("goes_on")).over(buckets) - F.col("runs")
    numbered = runs.join(edges.withColumn("goes_on", goes_on).select(*keys, before.alias("before")), list(keys)).withColumn(
        "spell_no", (F.col("run") + F.col("before")).cast("bigint"))
    # A spell ends where the next begins: each run also tells the spell before it when it started.
    told = numbered.unionByName(numbered.select("subject_id", (F.col("spell_no") - 1).alias("spell_no"),
                                                F.col("started_at").alias("ended_at")), allowMissingColumns=True)
    return told.where("spell_no > 0").groupBy("subject_id", "spell_no").agg(
        F.max("risk_category").alias("risk_category"), F.min("started_at").alias("started_at"),
        F.min("ended_at").alias("ended_at"), F.sum("n_scores").alias("n_scores"), F.max("max_meld_score").alias("max_meld_score"))


def meld_score_drivers(scores: DataFrame, bounds: MeldBounds = MeldBounds()) -> DataFrame:
    """What each input added to the change from a patient's first score to the latest.

    Patients with a single score are left out. The main driver pushed furthest in the direction of the change; on a
    tie it is the first of bilirubin, INR and creatinine.
    """
    row = F.struct("meld_score", "bilirubin_value", "inr_value", "creatinine_value")
    ends = scores.groupBy("subject_id").agg(F.count("*").alias("n"), F.min_by(row, "charttime").alias("a"),
                                            F.max_by(row, "charttime").alias("b")).where("n > 1")
    terms = lambda end: log_terms(F.col(f"{end}.bilirubin_value"), F.col(f"{end}.inr_value"),
                                  F.col(f"{end}.creatinine_value"), bounds)
    names = "bilirubin", "inr", "creatinine"
    parts = ends.select("subject_id", (F.col("b.meld_score") - F.col("a.meld_score")).alias("score_change"),
                        *[(b - a).alias(f"{name}_change") for name, a, b in zip(names, terms("a"), terms("b"))])
    changes = [F.col(f"{name}_change") for name in names]
    most = F.when(F.col("score_change") > 0, F.greatest(*changes)).when(F.col("score_change") < 0, F.least(*changes))
    driver = F.coalesce(*[F.when(c == most, name) for name, c in zip(names, changes)])
    return parts.withColumn("main_driver", driver)


# Equivalent SQL (DuckDB): one window over each patient's whole history.
PATIENT_RISK_TIMELINE_SQL = sqltext.statement("""
SELECT subject_id, CAST(spell_no AS BIGINT) AS spell_no, any_value(risk_category) AS risk_category,
  min(charttime) AS started_at, lead(min(charttime)) OVER (PARTITION BY subject_id ORDER BY spell_no) AS ended_at,
  count(*) AS n_scores, max(meld_score) AS max_meld_score
FROM (SELECT *, sum(CASE WHEN risk_category IS DISTINCT FROM before THEN 1 ELSE 0 END)
        OVER (PARTITION BY subject_id ORDER BY charttime) AS spell_no
      FROM (SELECT *, lag(risk_category) OVER (PARTITION BY subject_id ORDER BY charttime) AS before FROM meld_history))
GROUP BY subject_id, spell_no
""", "meld_history")
MELD_SCORE_DRIVERS_SQL = sqltext.statement("""
SELECT *, CASE WHEN score_change > 0 THEN CASE greatest(b, i, c) WHEN b THEN 'bilirubin' WHEN i THEN 'inr' ELSE 'creatinine' END
               WHEN score_change < 0 THEN CASE least(b, i, c) WHEN b THEN 'bilirubin' WHEN i THEN 'inr' ELSE 'creatinine' END
          END AS main_driver, b AS bilirubin_change, i AS inr_change, c AS creatinine_change
FROM (SELECT subject_id, arg_max(meld_score, charttime) - arg_min(meld_score, charttime) AS score_change,
        arg_max(lb, charttime) - arg_min(lb, charttime) AS b, arg_max(li, charttime) - arg_min(li, charttime) AS i,
        arg_max(lc, charttime) - arg_min(lc, charttime) AS c
      FROM (SELECT *, 3.78 * ln(least(greatest(bilirubin_value, 1), 50)) AS lb, 11.2 * ln(least(greatest(inr_value, 1), 10)) AS li,
              9.57 * ln(least(greatest(creatinine_value, 1), 10)) AS lc FROM meld_history)
      GROUP BY subject_id HAVING count(*) > 1)
""", "meld_history")
