"""Boundary cases of every banding ladder: below, at and above each threshold, and null."""

import math

from pyspark.sql import functions as F

from careflow.functions import meld as meld_fn
from careflow.functions import rules
from careflow.functions.times import parse_event_time, subject_id_of


def _apply(spark, values, build, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(build(F.col("x"))).collect()]


def test_value_category_edges(spark):
    got = _apply(spark, [0.49, 0.5, 0.79, 0.8, 0.99, 1.0, 5.0],
                 rules.value_category)
    assert got == ["Critical", "High", "High", "Medium", "Medium", "Low", "Low"]


def test_quality_scores(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (None, 1), (0, 0), (None, None)], "e int, w int")
    got = [r[0] for r in df.select(rules.chart_quality_score(F.col("e"), F.col("w"))).collect()]
    assert got == [0.5, 0.8, 0.8, 1.0, 1.0]
    flags = _apply(spark, ["A", "B", "C", "D", "a", " A", "N", None], rules.lab_quality_score, "string")
    assert flags == [0.7] * 4 + [1.0] * 4


def test_quality_risk_edges(spark):
    assert _apply(spark, [0.69, 0.7, 0.89, 0.9], rules.quality_risk_label) == [
        "High Risk", "Medium Risk", "Medium Risk", "Low Risk"]
    assert _apply(spark, [0.69, 0.7, 0.89, 0.9], rules.quality_risk_score) == [3, 2, 2, 1]


def test_volatility_trend(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (1.0, 1.6, 1.0), (1.0, 1.3, 1.0), (1.0, 1.2, 1.0)],
                               "lo double, hi double, avg double")
    got = [r[0] for r in df.select(rules.volatility_trend(F.col("lo"), F.col("hi"), F.col("avg"))).collect()]
    assert got == ["Very Stable", "Volatile", "Stable", "Very Stable"]


def test_meld_bands(spark):
    cat = _apply(spark, [10.0, 10.01, 20.0, 20.01, None], lambda c: rules.meld_risk_pipeline(c)[0])
    assert cat == ["Low", "Medium", "Medium", "High", None]
    clin = _apply(spark, [14.99, 15.0, 24.99, 25.0, None], rules.meld_risk_clinical)
    assert clin == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", None]
    four = _apply(spark, [10.0, 20.0, 30.0, 30.5], rules.meld_risk_four_band)
    assert four == ["Low", "Medium", "High", "Critical"]


def test_tiers_and_profiles(spark):
    tiers = _apply(spark, [2, 3, 4, 5, None], lambda c: rules.risk_tier(c)[0], "int")
    assert tiers == ["Tier 1 - Low Risk", "Tier 2 - Medium Risk", "Tier 2 - Medium Risk",
                     "Tier 3 - High Risk", "Tier 3 - High Risk"]
    assert _apply(spark, [0, 7, 8, 30, 31], rules.observation_group, "bigint") == [
        "Acute", "Acute", "Subacute", "Subacute", "Chronic"]
    assert _apply(spark, [3, 4, 6, 7], rules.care_complexity, "bigint") == [
        "Simple", "Moderate", "Moderate", "Complex"]
    assert _apply(spark, [1.0, 1.5, 3.0, 3.5, None], rules.stability_score) == [1, 2, 2, 3, 3]
    assert _apply(spark, [3.0, 3.1, 7.0, 7.5, None], rules.icu_severity) == [
        "Mild", "Moderate", "Moderate", "Severe", None]


def test_alert_rules_order(spark):
    df = spark.createDataFrame([("Critical", "Volatile"), ("High", "Volatile"), ("Low", "Volatile"),
                                ("Medium", "Stable")], "r string, t string")
    level, action, prio = rules.alert_rules(F.col("r"), F.col("t"))
    got = [tuple(r) for r in df.select(level, action, prio).collect()]
    assert got == [("High Alert", "Immediate Intervention", 3), ("Medium Alert", "Close Monitoring", 2),
                   ("Low Alert", "Regular Check", 1), ("Normal", "Routine Care", 1)]


def test_event_time_forms(spark):
    got = _apply(spark, ["2025-01-08 03:34:03", "2025-01-08T03:34:03", "2025-01-10 05:35:31.000",
                         "2025-02-30 08:00:00", "n/a", None], parse_event_time, "string")
    assert got[0] is not None and all(v is None for v in got[1:])


def test_subject_id(spark):
    assert _apply(spark, ["P10000042", "X1", None], subject_id_of, "string") == [10000042, None, None]


def test_meld_formulas(spark):
    df = spark.createDataFrame([(0.5, 0.9, 0.8), (60.0, 12.0, 11.0), (2.0, 1.5, None)],
                               "b double, i double, c double")
    lin = [r[0] for r in df.select(meld_fn.meld_linear(F.col("b"), F.col("i"), F.col("c"))).collect()]
    assert math.isclose(lin[0], 3.78 * 0.5 + 11.2 * 0.9 + 9.57 * 0.8 + 6.43)
    logf = [r[0] for r in df.select(meld_fn.meld_log(F.col("b"), F.col("i"), F.col("c"))).collect()]
    assert logf[0] == 6.43
    assert math.isclose(logf[1], round(3.78 * math.log(50) + 11.2 * math.log(10) + 9.57 * math.log(10) + 6.43, 6))
    assert logf[2] is None


def test_displayed_score_range(spark):
    assert _apply(spark, [5.9, 6.0, 40.0, 40.1, None], meld_fn.clip_meld_score) == [6.0, 6.0, 40.0, 40.0, None]
