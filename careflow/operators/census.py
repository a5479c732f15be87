"""Daily occupancy of the intensive care units.

A sweep over events: a stay adds one patient when it starts and takes one away when it ends, and a new score
replaces the one before. Summing up these changes in date order gives every day's figures, so no stay is
repeated for each of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.functions.times import date_literal

MILLIONTHS = 1_000_000  # scores have six decimals, so their sums are exact in whole numbers
CHANGES = ("present", "scored", "score", "high")


def _score_spans(scores: DataFrame) -> DataFrame:
    """The last score of each patient and date (score, high) and the dates [since, until) on which it is the latest."""
    daily = scores.groupBy("subject_id", F.to_date("charttime").alias("since")).agg(
        F.max_by(F.struct("meld_score", "risk_category"), "charttime").alias("s"))
    following = F.lead("since").over(Window.partitionBy("subject_id").orderBy("since"))
    return daily.select("subject_id", "since", following.alias("until"),
                        F.round(F.col("s.meld_score") * MILLIONTHS).cast("bigint").alias("score"),
                        F.col("s.risk_category").isin("High", "Critical").cast("int").alias("high"))


def icu_census(admissions: DataFrame, scores: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per hospital and date from `first` to `last`: admissions, discharges, patients present at the end of the
    day, and the latest MELD scores of those.

    Repeated rows of a stay count once, and stays that end before they start are left out. Patients without a
    discharge are still present.
    """
    start, end = date_literal(first), date_literal(last)
    stays = (admissions.dropDuplicates(["hadm_id"])
             .where("discharge_date IS NULL OR discharge_date >= admission_date")
             .select("hospital_id", "subject_id", F.to_date("admission_date").alias("admitted"),
                     F.to_date("discharge_date").alias("discharged")))
    never = F.lit(0).cast("bigint")

    def change(date, sign, scored=never, score=never, high=never, present=never):
        return F.struct(F.greatest(date, start).alias("date"), *[
            (F.lit(sign) * c).cast("bigint").alias(n) for n, c in zip(CHANGES, (present, scored, score, high))])

    one = F.lit(1)
    moves = stays.select("hospital_id", F.inline(F.array(
        change(F.col("admitted"), 1, present=one),
        change(F.coalesce("discharged", F.date_add(end, 1)), -1, present=one))))
    since = F.greatest("admitted", "since")
    until = F.least("discharged", "until")
    scored = stays.join(_score_spans(scores), "subject_id").where(until.isNull() | (since < until))
    figures = dict(scored=one, score=F.col("score"), high=F.col("high"))
    scored = scored.select("hospital_id", F.inline(F.array(
        change(since, 1, **figures), change(F.coalesce(until, F.date_add(end, 1)), -1, **figures))))
    days = admissions.select("hospital_id").distinct().select(
        "hospital_id", F.explode(F.sequence(start, end)).alias("date"))
    counted = lambda date, came, went: F.struct(F.col(date).alias("date"), F.lit(came).alias("n_admissions"),
                                                F.lit(went).alias("n_discharges"))
    counts = stays.select("hospital_id", F.inline(F.array(counted("admitted", 1, 0), counted("discharged", 0, 1))))
    events = days.unionByName(moves.unionByName(scored), allowMissingColumns=True).unionByName(
        counts.where(F.col("date") >= start), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    daily = events.where(F.col("date") <= end).groupBy("hospital_id", "date").agg(
        *[total(c).alias(c) for c in ("n_admissions", "n_discharges", *CHANGES)])
    so_far = Window.partitionBy("hospital_id").orderBy("date")  # one row a day
    summed = daily.select("hospital_id", "date", "n_admissions", "n_discharges",
                          *[F.sum(c).over(so_far).alias(c) for c in CHANGES])
    return summed.select("hospital_id", "date", "n_admissions", "n_discharges", F.col("present").alias("n_present"),
                         F.col("scored").alias("n_scored"),
                         F.try_divide(F.col("score") / MILLIONTHS, F.col("scored")).alias("avg_meld_score"),
                         F.col("high").alias("n_high_risk"))


# Equivalent SQL (DuckDB): every stay on every day.
ICU_CENSUS_SQL = sqltext.statement("""
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2025-05-01', INTERVAL 1 DAY) r(d)),
stays AS (SELECT DISTINCT * FROM admissions WHERE discharge_date IS NULL OR discharge_date >= admission_date),
present AS (
  SELECT hospital_id, date, (SELECT arg_max({'s': meld_score, 'c': risk_category}, charttime) FROM meld_history m
                             WHERE m.subject_id = a.subject_id AND m.charttime < date + 1) AS score
  FROM stays a JOIN days ON admission_date < date + 1 AND (discharge_date IS NULL OR discharge_date >= date + 1))
SELECT hospital_id, date,
  (SELECT count(*) FROM stays s WHERE s.hospital_id = h.hospital_id AND CAST(admission_date AS DATE) = date) AS n_admissions,
  (SELECT count(*) FROM stays s WHERE s.hospital_id = h.hospital_id AND CAST(discharge_date AS DATE) = date) AS n_discharges,
  count(p.hospital_id) AS n_present, count(p.score) AS n_scored, avg(p.score.s) AS avg_meld_score,
  count(*) FILTER (WHERE p.score.c IN ('High', 'Critical')) AS n_high_risk
FROM (SELECT DISTINCT hospital_id FROM admissions) h CROSS JOIN days LEFT JOIN present p USING (hospital_id, date)
GROUP BY ALL
""", "meld_history")
