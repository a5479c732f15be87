"""MELD inputs and scores from lab events.

`meld_inputs_asof` is an as-of join of four lab series, done without a range join: collapse to one
row per patient and instant, then carry each series forward in time.  The carry-forward is a
two-level scan so that no single task holds a whole patient's history:

1. rows are grouped by (patient, time bucket) and each value is carried forward inside the bucket
   (a bucket with very many rows is split into finer sub-buckets first);
2. each bucket's last value per series (an aggregate over the bucket) is carried forward across
   the patient's buckets, a frame of one row per bucket;
3. every row takes its in-bucket value, or else the value carried into its bucket.

A patient with a large share of the lab rows is thus spread over many buckets and tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import DEFAULT_RUN_TS, MeldBounds, MeldItems
from careflow.functions import meld as meld_fn
from careflow.functions import rules
from careflow.functions.times import subject_id_of, timestamp_literal

SCORED_INPUTS = ("bilirubin", "inr", "creatinine")
ALL_INPUTS = ("bilirubin", "inr", "creatinine", "sodium")


def lab_values_by_instant(bronze_lab: DataFrame, items: MeldItems = MeldItems()) -> DataFrame:
    """One row per patient and parsed charttime with the highest value of each MELD item there."""
    ids = items.as_dict()
    rows = bronze_lab.filter(F.col("charttime_parsed").isNotNull()
                             & F.col("patient_id").isNotNull()
                             & F.col("itemid").isin(*ids.values()))
    return (rows.groupBy("patient_id", F.col("charttime_parsed").alias("charttime"))
            .agg(*[F.max(F.when(F.col("itemid") == item_id, F.col("valuenum"))).alias(name)
                   for name, item_id in ids.items()]))


def carry_forward(df: DataFrame, key: str, time_col: str, value_cols: tuple[str, ...],
                  bucket: str = "day") -> DataFrame:
    """Replace each value by the latest non-null value at or before the row's time, per key.

    `bucket` is a `date_trunc` unit that bounds the rows one task sorts for one key: with one row per key and
    second, a day holds at most 86,400.
    """
    bucketed = df.withColumn("_bucket", F.date_trunc(bucket, F.col(time_col)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(
        *[F.col(c) for c in df.columns],
        "_bucket",
        *[F.last(c, ignorenulls=True).over(in_bucket).alias(f"_local_{c}") for c in value_cols],
    )
    bucket_last = bucketed.groupBy(key, "_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time_col))).alias(f"_last_{c}")
          for c in value_cols])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = bucket_last.select(
        key, "_bucket",
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in value_cols])
    joined = local.join(carried_in, [key, "_bucket"], "left")
    return joined.select(
        *[F.coalesce(F.col(f"_local_{c}"), F.col(f"_in_{c}")).alias(c) if c in value_cols
          else F.col(c) for c in df.columns])


def meld_inputs_asof(bronze_lab: DataFrame, items: MeldItems = MeldItems(),
                     bucket: str = "day", max_age: dt.timedelta | None = None) -> DataFrame:
    """At each bilirubin, INR or creatinine instant, each patient's latest value of all four inputs.

    Rows need bilirubin, INR and creatinine; sodium may be null.  With `max_age` a carried value
    older than that at the row's instant counts as missing; by default values never age out.
    """
    by_instant = lab_values_by_instant(bronze_lab, items).withColumn(
        "_scored_here", F.coalesce(*[F.col(c) for c in SCORED_INPUTS]).isNotNull())
    if max_age is None:
        carried = carry_forward(by_instant, "patient_id", "charttime", ALL_INPUTS, bucket)
    else:
        timed = by_instant.withColumns({
            c: F.when(F.col(c).isNotNull(), F.struct(F.col("charttime").alias("t"), F.col(c).alias("v")))
            for c in ALL_INPUTS})
        carried = carry_forward(timed, "patient_id", "charttime", ALL_INPUTS, bucket)
        limit_us = int(max_age.total_seconds() * 1_000_000)
        age = {c: F.unix_micros("charttime") - F.unix_micros(F.col(f"{c}.t")) for c in ALL_INPUTS}
        carried = carried.withColumns({
            c: F.when(age[c] <= limit_us, F.col(f"{c}.v")) for c in ALL_INPUTS})
    complete = F.col("_scored_here")
    for c in SCORED_INPUTS:
        complete = complete & F.col(c).isNotNull()
    return carried.filter(complete).select("patient_id", "charttime", *ALL_INPUTS)


def latest_meld_inputs(bronze_lab: DataFrame, items: MeldItems = MeldItems()) -> DataFrame:
    """Each patient's last row of `meld_inputs_asof`, from aggregates alone.

    At the last bilirubin, INR or creatinine instant the latest value of each is known; sodium is
    the latest one up to that instant, or null.
    """
    ids = items.as_dict()
    value = F.struct(F.col("charttime_parsed").alias("t"), F.col("valuenum").alias("v"))
    rows = bronze_lab.filter(F.col("charttime_parsed").isNotNull() & F.col("patient_id").isNotNull()
                             & F.col("valuenum").isNotNull()).select(
        "patient_id", "itemid", "charttime_parsed", "valuenum")
    last = (rows.filter(F.col("itemid").isin(*[ids[c] for c in SCORED_INPUTS])).groupBy("patient_id")
            .agg(*[F.max(F.when(F.col("itemid") == ids[c], value)).alias(c) for c in SCORED_INPUTS])
            .dropna(subset=list(SCORED_INPUTS))
            .select("patient_id", F.greatest(*[F.col(f"{c}.t") for c in SCORED_INPUTS]).alias("charttime"),
                    *[F.col(f"{c}.v").alias(c) for c in SCORED_INPUTS]))
    sodium = (rows.filter(F.col("itemid") == ids["sodium"])
              .join(last.select("patient_id", "charttime"), "patient_id")
              .filter(F.col("charttime_parsed") <= F.col("charttime"))
              .groupBy("patient_id").agg(F.max(value).alias("sodium")))
    return last.join(sodium, "patient_id", "left").select(
        "patient_id", "charttime", *SCORED_INPUTS, F.col("sodium.v").alias("sodium"))


def gold_meld_scores(latest: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One linear-formula score per patient from their `latest_meld_inputs`, banded Low to High.

    Columns named in `keep` come first, unchanged.
    """
    score = meld_fn.meld_linear(F.col("bilirubin"), F.col("inr"), F.col("creatinine"))
    category, number = rules.meld_risk_pipeline(score)
    return latest.select(
        *keep,
        "patient_id",
        score.alias("meld_score"),
        *ALL_INPUTS,
        category.alias("risk_category"),
        number.alias("risk_score"),
        F.to_date("charttime").alias("score_date"),
        timestamp_literal(run_ts).alias("etl_timestamp"),
    )


def meld_score_history(inputs: DataFrame, bounds: MeldBounds = MeldBounds()) -> DataFrame:
    """The reporting model's meld_scores: a log-form score with four bands at every input time."""
    score = meld_fn.meld_log(F.col("bilirubin"), F.col("inr"), F.col("creatinine"), bounds)
    return inputs.select(
        subject_id_of(F.col("patient_id")).alias("subject_id"),
        "charttime",
        score.alias("meld_score"),
        F.col("bilirubin").alias("bilirubin_value"),
        F.col("inr").alias("inr_value"),
        F.col("creatinine").alias("creatinine_value"),
        rules.meld_risk_four_band(score).alias("risk_category"),
    )


# Equivalent SQL (DuckDB): carry-forward with one window per patient, then the two score forms.
sqltext.define("meld_inputs", """
SELECT patient_id, charttime, bilirubin, inr, creatinine, sodium FROM (
  SELECT patient_id, charttime, here,
    last_value(b IGNORE NULLS) OVER w AS bilirubin, last_value(i IGNORE NULLS) OVER w AS inr,
    last_value(c IGNORE NULLS) OVER w AS creatinine, last_value(s IGNORE NULLS) OVER w AS sodium
  FROM (
    SELECT patient_id, charttime_parsed AS charttime,
      max(CASE WHEN itemid = 810001 THEN valuenum END) AS b,
      max(CASE WHEN itemid = 810002 THEN valuenum END) AS i,
      max(CASE WHEN itemid = 810003 THEN valuenum END) AS c,
      max(CASE WHEN itemid = 810004 THEN valuenum END) AS s,
      bool_or(itemid IN (810001, 810002, 810003)) AS here
    FROM bronze_lab
    WHERE charttime_parsed IS NOT NULL AND itemid IN (810001, 810002, 810003, 810004)
    GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY patient_id ORDER BY charttime
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE here AND bilirubin IS NOT NULL AND inr IS NOT NULL AND creatinine IS NOT NULL
""", ("bronze_lab",))
sqltext.define("gold_meld", """
SELECT patient_id, s AS meld_score, bilirubin, inr, creatinine, sodium,
  CASE WHEN s <= 10 THEN 'Low' WHEN s <= 20 THEN 'Medium' ELSE 'High' END AS risk_category,
  CAST(CASE WHEN s <= 10 THEN 1 WHEN s <= 20 THEN 2 ELSE 3 END AS INTEGER) AS risk_score,
  CAST(charttime AS DATE) AS score_date, TIMESTAMP '2025-05-01 00:00:00' AS etl_timestamp
FROM (SELECT *, 3.78 * bilirubin + 11.2 * inr + 9.57 * creatinine + 6.43 AS s
      FROM meld_inputs QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY charttime DESC) = 1)
""", ("meld_inputs",))
sqltext.define("meld_history", """
SELECT CAST(substr(patient_id, 2) AS BIGINT) AS subject_id, charttime, s AS meld_score,
  bilirubin AS bilirubin_value, inr AS inr_value, creatinine AS creatinine_value,
  CASE WHEN s <= 10 THEN 'Low' WHEN s <= 20 THEN 'Medium' WHEN s <= 30 THEN 'High'
       ELSE 'Critical' END AS risk_category
FROM (SELECT *, round(3.78 * ln(least(greatest(bilirubin, 1), 50)) + 11.2 * ln(least(greatest(inr, 1), 10))
                      + 9.57 * ln(least(greatest(creatinine, 1), 10)) + 6.43, 6) AS s
      FROM meld_inputs)
""", ("meld_inputs",))

MELD_INPUTS_ASOF_SQL = sqltext.statement("SELECT * FROM meld_inputs", "meld_inputs")
GOLD_MELD_SCORES_SQL = sqltext.statement("SELECT * FROM gold_meld", "gold_meld")
MELD_SCORE_HISTORY_SQL = sqltext.statement("SELECT * FROM meld_history", "meld_history")
