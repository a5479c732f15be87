"""Each query against its independently written equivalent SQL, run in DuckDB on the same files.

Runs on the smallest scale and on the odd copy (nulls, repeated rows, repeated keys).
"""

import pytest

from careflow import api
from careflow.operators import (backfill, board, bronze, census, cohort, dashboard, flowsheet, gold, measures,
                                meld, model, quality, questions, security, silver, timeline)
from careflow.plans import jobs
from careflow.streaming import meld_stream, monitoring
from tests.frames import diff, duck_connection

CASES = {
    "bronze_chartevents": bronze.BRONZE_CHARTEVENTS_SQL,
    "bronze_labevents": bronze.BRONZE_LABEVENTS_SQL,
    "hourly_measurements": silver.HOURLY_MEASUREMENTS_SQL,
    "combined_measurements": silver.COMBINED_MEASUREMENTS_SQL,
    "patient_summary": silver.PATIENT_SUMMARY_SQL,
    "daily_summary": silver.DAILY_SUMMARY_SQL,
    "meld_inputs_asof": meld.MELD_INPUTS_ASOF_SQL,
    "gold_meld_scores": meld.GOLD_MELD_SCORES_SQL,
    "meld_score_history": meld.MELD_SCORE_HISTORY_SQL,
    "risk_stratification": gold.RISK_STRATIFICATION_SQL,
    "patient_profiles": gold.PATIENT_PROFILES_SQL,
    "clinical_decision_support": gold.CLINICAL_DECISION_SUPPORT_SQL,
    "summary_statistics": gold.SUMMARY_STATISTICS_SQL,
    "tier_monitoring_counts": gold.TIER_MONITORING_COUNTS_SQL,
    "patient_overview": gold.PATIENT_OVERVIEW_SQL,
    "preview_rows": gold.PREVIEW_ROWS_SQL,
    "patient_stays": model.PATIENT_STAYS_SQL,
    "lab_results": model.LAB_RESULTS_SQL,
    "clinical_indicators": model.CLINICAL_INDICATORS_SQL,
    "risk_assessment": model.RISK_ASSESSMENT_SQL,
    "filter_cohort": cohort.FILTER_COHORT_SQL,
    "average_score": cohort.AVERAGE_SCORE_SQL,
    "high_risk_share": cohort.HIGH_RISK_SHARE_SQL,
    "score_range": cohort.SCORE_RANGE_SQL,
    "score_statistics": cohort.SCORE_STATISTICS_SQL,
    "dataset_overview": cohort.DATASET_OVERVIEW_SQL,
    "daily_average_score": cohort.DAILY_AVERAGE_SCORE_SQL,
    "score_trend": cohort.SCORE_TREND_SQL,
    "cohort_kpis": cohort.COHORT_KPIS_SQL,
    "biochemistry_summary": cohort.BIOCHEMISTRY_SUMMARY_SQL,
    "score_histogram": cohort.SCORE_HISTOGRAM_SQL,
    "risk_breakdown": cohort.RISK_BREAKDOWN_SQL,
    "total_patients": measures.TOTAL_PATIENTS_SQL,
    "avg_meld_score": measures.AVG_MELD_SCORE_SQL,
    "risk_category_counts": measures.RISK_CATEGORY_COUNTS_SQL,
    "meld_trailing_average": measures.MELD_TRAILING_AVERAGE_SQL,
    "meld_period_averages": measures.MELD_PERIOD_AVERAGES_SQL,
    "risk_trend_summary": measures.RISK_TREND_SUMMARY_SQL,
    "avg_icu_length": measures.AVG_ICU_LENGTH_SQL,
    "high_complexity_patients": measures.HIGH_COMPLEXITY_PATIENTS_SQL,
    "gold_measures": measures.GOLD_MEASURES_SQL,
    "component_trends": measures.COMPONENT_TRENDS_SQL,
    "risk_severity_matrix": measures.RISK_SEVERITY_MATRIX_SQL,
    "lab_risk_heatmap": measures.LAB_RISK_HEATMAP_SQL,
    "admission_calendar": measures.ADMISSION_CALENDAR_SQL,
    "risk_distribution_percent": measures.RISK_DISTRIBUTION_PERCENT_SQL,
    "meld_rolling_trend": measures.MELD_ROLLING_TREND_SQL,
    "risk_waterfall": measures.RISK_WATERFALL_SQL,
    "score_scatter": measures.SCORE_SCATTER_SQL,
    "relative_date_slice": measures.RELATIVE_DATE_SLICE_SQL,
    "dashboard_slice": measures.DASHBOARD_SLICE_SQL,
    "model_filter_propagation": measures.MODEL_FILTER_PROPAGATION_SQL,
    "meld_alerts": measures.MELD_ALERTS_SQL,
    "patient_drill_through": measures.PATIENT_DRILL_THROUGH_SQL,
    "patient_search": measures.PATIENT_SEARCH_SQL,
    "highest_risk_patients": measures.HIGHEST_RISK_PATIENTS_SQL,
    "rls_own_rows": security.RLS_OWN_ROWS_SQL,
    "rls_department": security.RLS_DEPARTMENT_SQL,
    "rls_role": security.RLS_ROLE_SQL,
    "rls_region": security.RLS_REGION_SQL,
    "secured_risk_counts": security.SECURED_RISK_COUNTS_SQL,
    "bronze_quality_report": quality.BRONZE_QUALITY_REPORT_SQL,
    "silver_quality_report": quality.SILVER_QUALITY_REPORT_SQL,
    "gold_quality_report": quality.GOLD_QUALITY_REPORT_SQL,
    "distinct_patients": quality.DISTINCT_PATIENTS_SQL,
    "quality_gates": quality.QUALITY_GATES_SQL,
    "question_intent_regex": questions.QUESTION_INTENT_REGEX_SQL,
    "question_intent_keyword": questions.QUESTION_INTENT_KEYWORD_SQL,
    "recent_questions": questions.RECENT_QUESTIONS_SQL,
    "lab_abnormal_rates": measures.LAB_ABNORMAL_RATES_SQL,
    "bronze_etl": jobs.BRONZE_ETL_SQL,
    "silver_etl": jobs.SILVER_ETL_SQL,
    "gold_etl": jobs.GOLD_ETL_SQL,
    "gold_export": jobs.GOLD_EXPORT_SQL,
    "layer_manifest": jobs.LAYER_MANIFEST_SQL,
    "semantic_model_refresh": jobs.SEMANTIC_MODEL_REFRESH_SQL,
    "daily_refresh": jobs.DAILY_REFRESH_SQL,
    "publish_tables": jobs.PUBLISH_TABLES_SQL,
    "stream_patient_monitoring": monitoring.STREAM_PATIENT_MONITORING_SQL,
    "stream_meld_scores": meld_stream.STREAM_MELD_SCORES_SQL,
    "meld_month_over_month": measures.MELD_MONTH_OVER_MONTH_SQL,
    "layer_profile": quality.LAYER_PROFILE_SQL,
    "question_measures": questions.QUESTION_MEASURES_SQL,
    "answer_questions": questions.ANSWER_QUESTIONS_SQL,
    "stream_alerts": monitoring.STREAM_ALERTS_SQL,
    "filtered_dashboard": dashboard.FILTERED_DASHBOARD_SQL,
    "icu_census": census.ICU_CENSUS_SQL,
    "patient_flowsheet": flowsheet.PATIENT_FLOWSHEET_SQL,
    "meld_score_backfill": backfill.MELD_SCORE_BACKFILL_SQL,
    "patient_risk_timeline": timeline.PATIENT_RISK_TIMELINE_SQL,
    "meld_score_drivers": timeline.MELD_SCORE_DRIVERS_SQL,
    "patient_monitoring_board": board.PATIENT_MONITORING_BOARD_SQL,
    "model_extract": jobs.MODEL_EXTRACT_SQL,
    "quarantine_events": quality.QUARANTINE_EVENTS_SQL,
    "failed_questions": questions.FAILED_QUESTIONS_SQL,
    "score_risk_points": measures.SCORE_RISK_POINTS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, small_dir, odd_dir):
    d = small_dir if request.param == "sf0.001" else odd_dir
    return d, duck_connection(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, source, name):
    d, con = source
    df = getattr(api, name)(spark, d)
    problems = diff(df, con, CASES[name])
    assert not problems, "\n".join(problems)
