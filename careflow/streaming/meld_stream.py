"""Current MELD score per patient, kept up to date as lab results stream in.

State is one row per patient: for each MELD item, the (charttime, value) pair that is largest in
event time and, at equal times, in value.  A `max` over that pair is commutative, so arrival
order never matters and an older result never replaces a newer one.  The state never expires;
it grows with the number of patients, not with the number of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas, sqltext
from careflow.config import DEFAULT_RUN_TS, MeldItems
from careflow.functions import meld as meld_fn
from careflow.functions import rules
from careflow.operators import bronze
from careflow.streaming.monitoring import event_stream
from careflow.streaming.sink import fold_batches, latest_versions, run_to_completion, start_stream

SCORE_COLUMNS = ("patient_id", "bilirubin", "inr", "creatinine", "sodium", "last_charttime",
                 "meld_score", "risk_category")


def current_meld_scores(lab_stream: DataFrame, items: MeldItems = MeldItems()) -> DataFrame:
    """Streaming per-patient latest MELD inputs with the linear score (update mode)."""
    ids = items.as_dict()
    labs = (bronze.bronze_labevents(lab_stream, DEFAULT_RUN_TS)
            .filter(F.col("charttime_parsed").isNotNull() & F.col("itemid").isin(*ids.values())))
    latest = labs.groupBy("patient_id").agg(*[
        F.max(F.when(F.col("itemid") == item_id,
                     F.struct(F.col("charttime_parsed").alias("t"), F.col("valuenum").alias("v"))))
        .alias(name) for name, item_id in ids.items()])
    b, i, c = (F.col(f"{n}.v") for n in ("bilirubin", "inr", "creatinine"))
    score = meld_fn.meld_linear(b, i, c)
    category, _ = rules.meld_risk_pipeline(score)
    return latest.select(
        "patient_id", b.alias("bilirubin"), i.alias("inr"), c.alias("creatinine"),
        F.col("sodium.v").alias("sodium"),
        F.greatest(F.col("bilirubin.t"), F.col("inr.t"), F.col("creatinine.t")).alias("last_charttime"),
        score.alias("meld_score"), category.alias("risk_category"))


def start_meld_scores(spark: SparkSession, source_dir: str, work: str,
                      processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Start the score stream as a continuously running query; read it with `score_state(work)`."""
    lab = event_stream(spark, source_dir, "labevents*.parquet", schemas.LABEVENTS,
                       max_files_per_trigger)
    return start_stream(current_meld_scores(lab), f"{work}/sink", f"{work}/checkpoint", "update",
                        processing_time=processing_time)


def score_state(spark: SparkSession, work: str) -> DataFrame:
    """Current score of every fully scored patient written so far by a score stream using `work`."""
    latest = latest_versions(spark, f"{work}/sink", ("patient_id",), SCORE_COLUMNS)
    return latest.filter(F.col("bilirubin").isNotNull() & F.col("inr").isNotNull()
                         & F.col("creatinine").isNotNull())


def run_meld_scores(spark: SparkSession, source_dir: str, work: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the score stream over the lab files available now; one row per fully scored patient."""
    lab = event_stream(spark, source_dir, "labevents*.parquet", schemas.LABEVENTS,
                       max_files_per_trigger)
    run_to_completion(current_meld_scores(lab), f"{work}/sink", f"{work}/checkpoint", "update")
    fold_batches(spark, f"{work}/sink", ("patient_id",))
    return score_state(spark, work)


# Equivalent SQL (DuckDB): each patient's latest value per item (ties: higher value), then the score.
STREAM_MELD_SCORES_SQL = sqltext.statement("""
SELECT patient_id, b AS bilirubin, i AS inr, c AS creatinine, s AS sodium,
  greatest(bt, it, ct) AS last_charttime, 3.78 * b + 11.2 * i + 9.57 * c + 6.43 AS meld_score,
  CASE WHEN 3.78 * b + 11.2 * i + 9.57 * c + 6.43 <= 10 THEN 'Low'
       WHEN 3.78 * b + 11.2 * i + 9.57 * c + 6.43 <= 20 THEN 'Medium' ELSE 'High' END AS risk_category
FROM (
  SELECT patient_id,
    max(valuenum) FILTER (WHERE itemid = 810001) AS b, max(charttime_parsed) FILTER (WHERE itemid = 810001) AS bt,
    max(valuenum) FILTER (WHERE itemid = 810002) AS i, max(charttime_parsed) FILTER (WHERE itemid = 810002) AS it,
    max(valuenum) FILTER (WHERE itemid = 810003) AS c, max(charttime_parsed) FILTER (WHERE itemid = 810003) AS ct,
    max(valuenum) FILTER (WHERE itemid = 810004) AS s
  FROM (SELECT * FROM bronze_lab
        WHERE charttime_parsed IS NOT NULL AND itemid IN (810001, 810002, 810003, 810004)
        QUALIFY row_number() OVER (PARTITION BY patient_id, itemid
                                   ORDER BY charttime_parsed DESC, valuenum DESC) = 1)
  GROUP BY patient_id)
WHERE b IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL""", "bronze_lab")
