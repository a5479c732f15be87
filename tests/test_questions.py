"""Question routing, audit parsing, the question file reader and the answer texts."""

import math
import statistics

import duckdb
from pyspark.sql import functions as F

from careflow.functions.text import intent_by_keyword, intent_by_regex, measure_by_keyword
from careflow.operators import cohort as cohort_ops
from careflow.operators.questions import audit_query_log, cohort_answers


def _one(spark, texts, build):
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    return [r[0] for r in df.select(build(F.col("q"))).collect()]


def test_regex_intents(spark):
    texts = ["What is the average MELD score?", "  \tHOW MANY HIGH RISK patients \n",
             "How are the scores trending?", "risk breakdown please", "Give me statistics",
             "Show score distribution", "trend analysis", None, "", "﻿mean meld score"]
    assert _one(spark, texts, intent_by_regex) == [
        "average_score", "high_risk_patients", "general", "risk_breakdown", "statistics",
        "score_distribution", "trend_analysis", "general", "general", "average_score"]


def test_regex_dot_stops_at_line_feed(spark):
    assert _one(spark, ["average\nmeld score", "average\rmeld score"], intent_by_regex) == [
        "general", "average_score"]


def test_keyword_intents(spark):
    texts = ["Find high-risk patients", "How is MELD score trending", "what is the meaning",
             "patients changed", "patients changing", "highest", None, "CALCULATE it"]
    # 'changing' holds no listed substring ('change' ends in e), so it falls through.
    assert _one(spark, texts, intent_by_keyword) == [
        "patient_search", "trend_analysis", "data_query", "trend_analysis", "data_query",
        "risk_assessment", "data_query", "meld_score"]


def test_measure_routing(spark):
    texts = ["Average score", "count patients", "count rows", "high risk rows", "high-risk rows",
             "trend please", None]
    assert _one(spark, texts, measure_by_keyword) == [
        "mean_score", "patient_rows", "score_rows", "high_rows", "score_rows", "trailing_30",
        "score_rows"]


def test_audit_parsing(spark):
    # Made-up formulas exercising quotes, arguments, brackets and case.
    rows = [
        (1, 'CALCULATE(COUNTROWS(meld_scores), meld_scores[risk_category] = "High(x)")'),
        (2, "EVALUATE TOPN(10, patients, patients[subject_id])"),
        (3, "calculate(average(meld_scores[inr]))"),
        (4, "DATEADD(LASTDATE(Vitals[score_date]), -1, MONTH)"),
        (5, "SUM(a(b(c(d(e(f(x)))))))"),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "question_id long, formula string")
    got = {r.question_id: r for r in audit_query_log(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].bad_functions == [] and got[1].complexity == 2 and got[1].allowed
    assert got[2].bad_functions == ["topn"] and got[2].bad_columns == ["subject_id"]
    assert got[2].bad_tables == [] and not got[2].allowed
    assert got[3].allowed and got[3].complexity == 2
    assert got[4].bad_tables == ["vitals"] and got[4].bad_columns == ["score_date"]
    assert got[5].bad_functions == ["a", "b", "c", "d", "e", "f"] and got[5].complexity == 7
    assert got[5].bad_tables == ["x"]


def test_answer_texts_match_plain_computation(spark, small_dir):
    cohort = spark.read.parquet(f"{small_dir}/meld_cohort.parquet")
    answers = {r.intent: r.answer for r in cohort_answers(cohort).collect()}
    rows = duckdb.sql(f"SELECT meld_score, score_date FROM '{small_dir}/meld_cohort.parquet'").fetchall()
    scores = [s for s, _ in rows if s is not None]
    n = len(rows)
    assert answers["average_score"] == f"Average MELD Score: {statistics.fmean(scores):.2f}"
    high = sum(s >= 25 for s in scores)
    assert answers["high_risk_patients"] == f"High Risk Patients: {high} out of {n} ({high / n * 100:.1f}%)"
    med = statistics.median(scores)
    assert answers["score_distribution"] == (
        f"Score Range: {min(scores):.1f} - {max(scores):.1f}, Median: {med:.1f}")
    assert answers["statistics"].splitlines()[1] == f"• Total Patients: {n}"
    assert answers["statistics"].splitlines()[4] == f"• Standard Deviation: {statistics.stdev(scores):.2f}"
    daily = {}
    for s, d in rows:
        if s is not None and d is not None:
            daily.setdefault(d, []).append(s)
    first, last = min(daily), max(daily)
    change = statistics.fmean(daily[last]) - statistics.fmean(daily[first])
    word = "Increasing" if change > 0 else "Decreasing"
    assert answers["trend_analysis"] == f"Score Trend: {word} (Change: {change:+.2f})"
    lines = answers["risk_breakdown"].split("\n")
    assert lines[0] == "Risk Category Breakdown:" and len(lines) >= 2
    assert answers["general"] == (f"Dataset contains {n} patients with MELD scores ranging from "
                                  f"{min(scores):.1f} to {max(scores):.1f}")


def test_histogram_law_and_quantiles(spark, small_dir):
    cohort = spark.read.parquet(f"{small_dir}/meld_cohort.parquet")
    hist = cohort_ops.score_histogram(cohort).collect()
    n_scores = cohort.filter(F.col("meld_score").isNotNull()).count()
    assert len(hist) == 20 and sum(r.n for r in hist) == n_scores
    scores = sorted(r[0] for r in cohort.filter(F.col("meld_score").isNotNull()).select("meld_score").collect())
    for r in cohort_ops.approx_score_quantiles(cohort).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert ranks and any(abs(k - r.quantile * len(scores)) <= 0.01 * len(scores) + 1 for k in ranks)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (None,)], "meld_score double")
    hist = cohort_ops.score_histogram(df).orderBy("bin").collect()
    assert math.isclose(hist[0].bin_lo, 6.5) and math.isclose(hist[-1].bin_hi, 7.5)
    assert sum(r.n for r in hist) == 2
    empty = spark.createDataFrame([(None,)], "meld_score double")
    assert cohort_ops.score_histogram(empty).count() == 0


def test_measure_values_equal_the_measures(spark, small_dir):
    from careflow import api
    from careflow.operators import measures
    t = api._t(spark, small_dir)
    got = {r.measure: r.value for r in api.measure_values(t).collect()}
    h = t.meld_history
    counts = measures.risk_category_counts(h).first()
    trailing = {(r.anchor, r.days): r.avg_meld_score for r in measures.meld_trailing_average(h).collect()}
    assert math.isclose(got["mean_score"], measures.avg_meld_score(h).first()[0])
    assert got["patient_rows"] == measures.total_patients(t.patients).first()[0]
    assert got["score_rows"] == counts.total_rows and got["high_rows"] == counts.high_risk_rows
    assert math.isclose(got["trailing_30"], trailing[("as_of", 30)])
