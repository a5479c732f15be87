"""Queries without equivalent SQL, checked against plain-Python versions."""

import datetime as dt
import math
import re

import duckdb
from pyspark.sql import functions as F

from careflow import api
from careflow.config import FormulaPolicy
from careflow.operators import measures


def test_layer_profile_counts(spark, odd_dir):
    got = {r.table_name: r for r in api.layer_profile(spark, odd_dir).collect()}
    sources = {"bronze_chartevent": api.bronze_chartevents, "silver_patient_summary": api.patient_summary,
               "silver_daily_summary": api.daily_summary, "gold_meld_scores": api.gold_meld_scores,
               "gold_clinical_decision_support": api.clinical_decision_support}
    for name, fn in sources.items():
        df = fn(spark, odd_dir)
        rows = df.collect()
        assert got[name].n_rows == len(rows) and got[name].n_columns == len(df.columns)
        if "patient_id" in df.columns:
            assert got[name].n_patients == len({r.patient_id for r in rows})
        else:
            assert got[name].n_patients is None


def test_month_over_month_rules(spark):
    cases = [(10.0, 8.0, 0.25), (5.0, None, 0.0), (5.0, 0.0, 0.0), (None, 8.0, None), (None, None, 0.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "this_month double, last_month double")
    got = [r[0] for r in measures.meld_month_over_month(df).collect()]
    for g, (_, _, want) in zip(got, cases):
        assert (g is None and want is None) or math.isclose(g, want)


def test_period_averages_cross_the_year(spark):
    rows = [(1, dt.datetime(2024, 12, 5), 10.0), (1, dt.datetime(2025, 1, 3), 20.0),
            (1, dt.datetime(2025, 1, 20), 30.0)]
    df = spark.createDataFrame(rows, "subject_id long, charttime timestamp, meld_score double")
    crossing = measures.meld_period_averages(df, dt.date(2025, 1, 31)).first()
    assert (crossing.this_month, crossing.last_month, crossing.ytd) == (25.0, 10.0, 25.0)
    literal = measures.meld_period_averages(df, dt.date(2025, 1, 31), cross_year=False).first()
    assert literal.last_month is None


NAME = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_]*"


def _audit(formula: str, policy: FormulaPolicy):
    text = re.sub(r'"[^"]*("|$)', "", formula)
    functions = re.findall(f"({NAME})\\(", text)
    columns = re.findall(r"\[([^\]]*)\]", text)
    tables = re.findall(f"({NAME})\\[", text)
    tables += [n for n in re.findall(f"(?<=[(,])\\s*({NAME})\\s*(?=[,)])", text) if re.search("[a-z]", n)]

    def bad(found, allowed):
        return sorted({x.lower() for x in found} - {a.lower() for a in allowed})

    bf, bt, bc = bad(functions, policy.functions), bad(tables, policy.tables), bad(columns, policy.columns)
    return bf, bt, bc, len(functions), not bf and not bt and not bc and len(functions) <= policy.max_complexity


def test_audit_matches_python_parser(spark, small_dir):
    got = {r.question_id: (r.bad_functions, r.bad_tables, r.bad_columns, r.complexity, r.allowed)
           for r in api.audit_query_log(spark, small_dir).collect()}
    rows = duckdb.sql(f"SELECT question_id, formula FROM '{small_dir}/question_log.parquet' "
                      "WHERE formula IS NOT NULL").fetchall()
    assert len(got) == len(rows)
    for qid, formula in rows:
        assert got[qid] == _audit(formula, FormulaPolicy()), formula


def test_recent_questions_match_python(spark, odd_dir):
    got = sorted((r.session_id, r.rank_no, r.question_id) for r in api.recent_questions(spark, odd_dir).collect())
    rows = duckdb.sql(f"SELECT session_id, asked_at, question_id FROM '{odd_dir}/question_log.parquet'").fetchall()
    by_session = {}
    for s, t, q in rows:
        by_session.setdefault(s, []).append((t, q))
    want = []
    for s, items in by_session.items():
        items.sort(key=lambda x: (-x[0].timestamp(), x[1]))
        want += [(s, i + 1, q) for i, (_, q) in enumerate(items[:5])]
    assert got == sorted(want)


def test_quantiles_within_rank_error(spark, odd_dir):
    cohort = spark.read.parquet(f"{odd_dir}/meld_cohort.parquet")
    scores = sorted(r[0] for r in cohort.filter(F.col("meld_score").isNotNull()).select("meld_score").collect())
    n = len(scores)
    for r in api.approx_score_quantiles(spark, odd_dir).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert any(abs(k - r.quantile * n) <= 0.01 * n for k in ranks)
