"""Invariants: hourly counts add up to bronze rows, left joins keep their rows, and results do not
depend on the number of shuffle partitions."""

from pyspark.sql import functions as F

from careflow import api
from tests.frames import close, normalise_rows


def test_hourly_counts_add_up(spark, odd_dir):
    hourly = api.hourly_measurements(spark, odd_dir)
    sums = {r.data_type: r.n for r in hourly.groupBy("data_type").agg(
        F.sum("measurement_count").alias("n")).collect()}
    assert sums["chart"] == api.bronze_chartevents(spark, odd_dir).count()
    assert sums["lab"] == api.bronze_labevents(spark, odd_dir).count()


def test_left_joins_keep_rows(spark, odd_dir):
    assert api.risk_stratification(spark, odd_dir).count() == api.patient_summary(spark, odd_dir).count()
    assert (api.clinical_decision_support(spark, odd_dir).count()
            == api.combined_measurements(spark, odd_dir).count())
    tiers = api.tier_monitoring_counts(spark, odd_dir).agg(F.sum("n_patients")).first()[0]
    assert tiers == api.patient_summary(spark, odd_dir).count()
    assert (set(r[0] for r in api.distinct_patients(spark, odd_dir).collect())
            == set(r[0] for r in api.patient_summary(spark, odd_dir).select("patient_id").collect()))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    names = ["meld_inputs_asof", "patient_summary", "risk_assessment", "recent_questions",
             "meld_rolling_trend", "gold_measures"]
    before = {n: normalise_rows(getattr(api, n)(spark, odd_dir).collect()) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = {n: normalise_rows(getattr(api, n)(spark, odd_dir).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for n in names:
        assert len(before[n]) == len(after[n]) and all(
            close(a, b) for a, b in zip(before[n], after[n])), n
