"""Plan shape: no Python evaluation, no cartesian products, filters and column pruning at the scan."""

import contextlib
import io

import pytest

from careflow import api

PLAN_QUERIES = [
    "bronze_chartevents", "hourly_measurements", "patient_summary", "meld_inputs_asof",
    "risk_stratification", "clinical_decision_support", "summary_statistics", "layer_profile",
    "quality_gates", "patient_stays", "lab_results", "clinical_indicators", "risk_assessment",
    "meld_trailing_average", "risk_trend_summary", "gold_measures", "risk_severity_matrix",
    "lab_risk_heatmap", "admission_calendar", "risk_distribution_percent", "meld_rolling_trend",
    "risk_waterfall", "patient_drill_through", "patient_search", "highest_risk_patients",
    "rls_department", "rls_role", "rls_region", "secured_risk_counts", "score_histogram",
    "risk_breakdown", "biochemistry_summary", "question_measures", "answer_questions",
    "audit_query_log", "recent_questions", "meld_score_prediction",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_has_no_python_or_cartesian_nodes(spark, small_dir, name):
    plan = _plan(getattr(api, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_bronze_scan_pushes_filters_and_prunes(spark, small_dir):
    df = api.tier_monitoring_counts(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(valuenum), GreaterThan(valuenum,0.0)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    chart = [line for line in schemas if "warning" in line]
    assert chart, "the chart table is scanned"
    for line in schemas:
        assert "caregiver_id" not in line and "resultstatus" not in line and "storetime" not in line
