"""Output schemas of every query: column names, order and types."""

import pytest

from careflow import api

SCHEMAS = {
    "patient_flowsheet": (
        "patient_id string, date date, n_readings bigint, heart_rate double, "
        "systolic_blood_pressure double, mean_arterial_pressure double, respiratory_rate double, "
        "spo2 double, temperature double, central_venous_pressure double, bilirubin double, "
        "inr double, creatinine double, sodium double, hemoglobin double, platelet_count double, "
        "white_blood_cells double, albumin double, potassium double, meld_score double"
    ),
    "access_violations": (
        "user_name string, table_name string, n_questions bigint, n_answered bigint, "
        "first_asked_at timestamp, last_asked_at timestamp"
    ),
    "failed_questions": (
        "question_text string, n_asked bigint, n_failed bigint, n_sessions bigint, "
        "last_failed_at timestamp, intent string"
    ),
    "filtered_dashboard": (
        "period string, risk_categories string, icu_severities string, score_rows bigint, "
        "avg_meld_score double, share double, high_risk_rows bigint, critical_risk_rows bigint, "
        "trend_30_days double, total_patients bigint, avg_icu_length_days double, "
        "patients_improving bigint, patients_deteriorating bigint, "
        "high_complexity_patients bigint"
    ),
    "icu_census": (
        "hospital_id bigint, date date, n_admissions bigint, n_discharges bigint, "
        "n_present bigint, n_scored bigint, avg_meld_score double, n_high_risk bigint"
    ),
    "meld_score_backfill": (
        "run_date date, patient_id string, meld_score double, bilirubin double, inr double, "
        "creatinine double, sodium double, risk_category string, risk_score int, score_date date"
    ),
    "meld_score_drivers": (
        "subject_id bigint, score_change double, bilirubin_change double, inr_change double, "
        "creatinine_change double, main_driver string"
    ),
    "model_extract": "table_name string, n_rows bigint, n_subjects bigint",
    "patient_monitoring_board": (
        "subject_id bigint, hospital_id bigint, admission_date timestamp, meld_score double, "
        "risk_category string, scored_at timestamp, risk_trend string, "
        "monitoring_frequency string, last_measurement_date date, high_alerts bigint, "
        "medium_alerts bigint, low_alerts bigint"
    ),
    "patient_risk_timeline": (
        "subject_id bigint, spell_no bigint, risk_category string, started_at timestamp, "
        "ended_at timestamp, n_scores bigint, max_meld_score double"
    ),
    "quarantine_events": (
        "source string, patient_id string, itemid bigint, item_name string, value string, "
        "valuenum double, charttime string, storetime string, broken_rules array<string>"
    ),
    "score_risk_points": "patient_id string, meld_score double, risk_score int",
    "admission_calendar": (
        "grouping_level string, admission_year bigint, admission_quarter string, "
        "admission_month int, n_patients bigint"
    ),
    "answer_questions": "question_id bigint, intent string, chart_kind string, answer string",
    "approx_score_quantiles": "quantile double, score double",
    "audit_query_log": (
        "question_id bigint, bad_functions array<string>, bad_tables array<string>, "
        "bad_columns array<string>, complexity int, allowed boolean"
    ),
    "average_score": "avg_score double",
    "avg_icu_length": "icu_severity string, n_patients bigint, avg_icu_length_days double",
    "avg_meld_score": "avg_meld_score double, target double, gap double",
    "biochemistry_summary": "marker string, n_values bigint, mean_value double, std_value double",
    "bronze_chartevents": (
        "patient_id string, itemid bigint, item_name string, value string, valuenum double, "
        "charttime string, storetime string, caregiver_id string, warning int, error int, "
        "resultstatus string, data_type string, etl_timestamp timestamp, "
        "data_quality_score double, charttime_parsed timestamp, storetime_parsed timestamp, "
        "value_category string, measurement_date date, measurement_hour int, "
        "patient_risk_level string"
    ),
    "bronze_etl": "table_name string, n_rows bigint",
    "bronze_labevents": (
        "patient_id string, itemid bigint, item_name string, value string, valuenum double, "
        "charttime string, storetime string, specimen_id string, flag string, priority string, "
        "data_type string, etl_timestamp timestamp, data_quality_score double, "
        "charttime_parsed timestamp, storetime_parsed timestamp, value_category string, "
        "measurement_date date, measurement_hour int, patient_risk_level string"
    ),
    "bronze_quality_report": "data_type string, data_quality_score double, n bigint",
    "clinical_decision_support": (
        "patient_id string, itemid bigint, item_name string, date date, hour int, "
        "avg_value double, max_value double, min_value double, measurement_count bigint, "
        "avg_quality_score double, data_type string, risk_level string, trend string, "
        "etl_timestamp timestamp, meld_score double, risk_category string, risk_score int, "
        "score_date date, alert_level string, recommended_action string, priority_score int"
    ),
    "clinical_indicators": (
        "subject_id bigint, total_measurements bigint, unique_parameters bigint, "
        "measurement_frequency double, warning_rate double, clinical_complexity string"
    ),
    "cohort_kpis": "n_rows bigint, avg_score double, high_risk_rows bigint, max_score double",
    "combined_measurements": (
        "patient_id string, itemid bigint, item_name string, date date, hour int, "
        "avg_value double, max_value double, min_value double, measurement_count bigint, "
        "avg_quality_score double, data_type string, risk_level string, trend string, "
        "etl_timestamp timestamp"
    ),
    "component_trends": (
        "date date, n_rows bigint, avg_bilirubin double, avg_inr double, "
        "avg_creatinine double"
    ),
    "daily_average_score": "score_date date, avg_score double, n_scores bigint",
    "daily_refresh": "layer string, table_name string, n_rows bigint",
    "daily_summary": (
        "date date, itemid bigint, item_name string, patient_count bigint, avg_value double, "
        "std_value double, risk_count bigint, etl_timestamp timestamp"
    ),
    "dashboard_slice": (
        "subject_id bigint, charttime timestamp, meld_score double, bilirubin_value double, "
        "inr_value double, creatinine_value double, risk_category string"
    ),
    "dataset_overview": (
        "n_rows bigint, min_score double, max_score double, first_date date, last_date date, "
        "categories string"
    ),
    "distinct_patients": "patient_id string",
    "filter_cohort": (
        "patient_id string, score_date date, meld_score double, bilirubin double, inr double, "
        "creatinine double, sodium double, risk_category string"
    ),
    "gold_etl": "table_name string, n_rows bigint",
    "gold_export": "table_name string, n_rows bigint, header string",
    "gold_measures": (
        "group_by_column string, group_value string, meld_rows bigint, high_risk_rows bigint, "
        "critical_risk_rows bigint, avg_meld_score double, n_categories bigint, "
        "stratification_rows bigint, complex_profiles bigint"
    ),
    "gold_meld_scores": (
        "patient_id string, meld_score double, bilirubin double, inr double, "
        "creatinine double, sodium double, risk_category string, risk_score int, "
        "score_date date, etl_timestamp timestamp"
    ),
    "gold_quality_report": "dimension string, dimension_value string, n bigint",
    "high_complexity_patients": (
        "clinical_complexity string, n_patients bigint, high_complexity_patients bigint"
    ),
    "high_risk_share": "high_risk_rows bigint, total_rows bigint, percentage double",
    "highest_risk_patients": (
        "rank_no int, subject_id bigint, meld_score double, charttime timestamp, "
        "risk_category string"
    ),
    "hourly_measurements": (
        "patient_id string, itemid bigint, item_name string, date date, hour int, "
        "avg_value double, max_value double, min_value double, measurement_count bigint, "
        "avg_quality_score double, data_type string"
    ),
    "lab_abnormal_rates": (
        "concept_name string, date date, n_results bigint, n_checked bigint, "
        "n_abnormal bigint, abnormal_rate double"
    ),
    "lab_results": (
        "subject_id bigint, charttime timestamp, concept_name string, valuenum double, "
        "valueuom string, is_abnormal boolean"
    ),
    "lab_risk_heatmap": (
        "concept_name string, current_risk_category string, n_rows bigint, "
        "avg_valuenum double"
    ),
    "layer_manifest": "table_name string, n_lines bigint, header string",
    "layer_profile": "table_name string, n_rows bigint, n_columns bigint, n_patients bigint",
    "meld_alerts": (
        "subject_id bigint, charttime timestamp, meld_score double, risk_category string, "
        "days_since_last_calc bigint"
    ),
    "meld_inputs_asof": (
        "patient_id string, charttime timestamp, bilirubin double, inr double, "
        "creatinine double, sodium double"
    ),
    "meld_month_over_month": "mom_change double",
    "meld_period_averages": "this_month double, last_month double, ytd double",
    "meld_rolling_trend": "score_date date, n_rows bigint, avg_day double, avg_7 double, avg_30 double",
    "meld_score_history": (
        "subject_id bigint, charttime timestamp, meld_score double, bilirubin_value double, "
        "inr_value double, creatinine_value double, risk_category string"
    ),
    "meld_score_prediction": (
        "subject_id bigint, charttime timestamp, bilirubin_value double, inr_value double, "
        "creatinine_value double, meld_score double, predicted_meld_score double, "
        "residual double"
    ),
    "meld_trailing_average": (
        "anchor string, days int, anchor_date date, n_rows bigint, avg_meld_score double"
    ),
    "model_filter_propagation": (
        "subject_id bigint, charttime timestamp, meld_score double, bilirubin_value double, "
        "inr_value double, creatinine_value double, risk_category string"
    ),
    "patient_drill_through": (
        "subject_id bigint, charttime timestamp, meld_score double, risk_category string, "
        "admission_date timestamp, discharge_date timestamp, icu_severity string, "
        "meld_calculations bigint, avg_meld_score double, risk_trend string, "
        "current_risk_category string"
    ),
    "patient_overview": (
        "patient_id string, meld_score double, risk_category string, age_group string, "
        "care_complexity string"
    ),
    "patient_profiles": (
        "patient_id string, unique_measurements bigint, total_measurements bigint, "
        "avg_quality_score double, first_measurement_date date, last_measurement_date date, "
        "measurement_days bigint, measurement_frequency double, patient_risk_score int, "
        "meld_score double, bilirubin double, inr double, creatinine double, sodium double, "
        "risk_category string, risk_score int, score_date date, overall_risk_score int, "
        "risk_tier string, monitoring_frequency string, etl_timestamp timestamp, "
        "age_group string, care_complexity string, stability_score int"
    ),
    "patient_search": (
        "subject_id bigint, charttime timestamp, meld_score double, risk_category string, "
        "admission_date timestamp"
    ),
    "patient_stays": (
        "subject_id bigint, hadm_id bigint, hospital_id bigint, admission_date timestamp, "
        "discharge_date timestamp, age bigint, gender string, icu_length_days double, "
        "icu_severity string, admission_year bigint, admission_quarter string"
    ),
    "patient_summary": (
        "patient_id string, unique_measurements bigint, total_measurements bigint, "
        "avg_quality_score double, first_measurement_date date, last_measurement_date date, "
        "measurement_days bigint, measurement_frequency double, patient_risk_score int, "
        "etl_timestamp timestamp"
    ),
    "preview_rows": (
        "patient_id string, meld_score double, risk_category string, overall_risk_score int, "
        "risk_tier string, monitoring_frequency string"
    ),
    "publish_tables": "namespace string, table_name string, n_rows bigint",
    "quality_gates": "source string, rule string, ratio double, threshold double, passed boolean",
    "question_intent_keyword": "question_id bigint, intent string",
    "question_intent_regex": "question_id bigint, intent string",
    "question_measures": "question_id bigint, measure string, value double",
    "recent_questions": (
        "session_id string, rank_no int, question_id bigint, asked_at timestamp, "
        "question string, success boolean"
    ),
    "relative_date_slice": (
        "subject_id bigint, charttime timestamp, meld_score double, bilirubin_value double, "
        "inr_value double, creatinine_value double, risk_category string"
    ),
    "risk_assessment": (
        "subject_id bigint, meld_calculations bigint, avg_meld_score double, "
        "max_meld_score double, min_meld_score double, meld_variability double, "
        "risk_trend string, current_risk_category string, days_since_last_calc bigint"
    ),
    "risk_breakdown": "risk_category string, n bigint, percentage double",
    "risk_category_counts": "high_risk_rows bigint, critical_risk_rows bigint, total_rows bigint",
    "risk_distribution_percent": "risk_category string, n_rows bigint, share double",
    "risk_severity_matrix": (
        "risk_category string, icu_severity string, n_patients bigint, n_rows bigint, "
        "avg_meld_score double"
    ),
    "risk_stratification": (
        "patient_id string, unique_measurements bigint, total_measurements bigint, "
        "avg_quality_score double, first_measurement_date date, last_measurement_date date, "
        "measurement_days bigint, measurement_frequency double, patient_risk_score int, "
        "meld_score double, bilirubin double, inr double, creatinine double, sodium double, "
        "risk_category string, risk_score int, score_date date, overall_risk_score int, "
        "risk_tier string, monitoring_frequency string, etl_timestamp timestamp"
    ),
    "risk_trend_summary": (
        "risk_trend string, n_patients bigint, patients_improving bigint, "
        "patients_deteriorating bigint, avg_meld_score double"
    ),
    "risk_waterfall": "risk_trend string, total double, running double",
    "rls_department": "user_name string, n_departments bigint, visible boolean, n_visible_patients bigint",
    "rls_own_rows": (
        "patient_id string, meld_score double, risk_category string, overall_risk_score int, "
        "risk_tier string, monitoring_frequency string"
    ),
    "rls_region": "user_name string, n_regions bigint, n_visible_assessments bigint",
    "rls_role": "user_name string, n_roles bigint, visible boolean, n_visible_scores bigint",
    "score_histogram": "bin int, bin_lo double, bin_hi double, n bigint",
    "score_range": "min_score double, max_score double, median_score double",
    "score_scatter": (
        "subject_id bigint, charttime timestamp, bilirubin_value double, meld_score double, "
        "creatinine_value double, risk_category string"
    ),
    "score_statistics": (
        "n_rows bigint, avg_score double, median_score double, std_score double, "
        "min_score double, max_score double"
    ),
    "score_trend": "n_days bigint, first_avg double, last_avg double, score_change double, trend string",
    "secured_risk_counts": (
        "user_name string, high_risk_rows bigint, critical_risk_rows bigint, "
        "total_rows bigint"
    ),
    "semantic_model_refresh": "table_name string, n_rows bigint, n_subjects bigint",
    "silver_etl": "table_name string, n_rows bigint",
    "silver_quality_report": "dimension string, dimension_value string, n bigint",
    "stream_meld_scores": (
        "patient_id string, bilirubin double, inr double, creatinine double, sodium double, "
        "last_charttime timestamp, meld_score double, risk_category string"
    ),
    "stream_patient_monitoring": (
        "data_type string, patient_id string, itemid bigint, item_name string, "
        "window_start timestamp, avg_value double, max_value double, min_value double, "
        "measurement_count bigint, avg_quality_score double, risk_level string, trend string, "
        "alert_level string, recommended_action string, priority_score int"
    ),
    "summary_statistics": (
        "date date, unique_measurements bigint, total_patients bigint, avg_value double, "
        "std_value double, etl_timestamp timestamp"
    ),
    "tier_monitoring_counts": "risk_tier string, monitoring_frequency string, n_patients bigint",
    "total_patients": "n_patients bigint",
}


# Jobs and streams run whole chains of writes; their few columns are fixed by the equivalent SQL tests.
SLOW = {"bronze_etl", "silver_etl", "gold_etl", "gold_export", "layer_manifest", "semantic_model_refresh",
        "daily_refresh", "publish_tables", "stream_patient_monitoring", "stream_meld_scores",
        "stream_alerts"}


@pytest.mark.parametrize("name", sorted(set(SCHEMAS) - SLOW))
def test_output_schema(spark, small_dir, name):
    df = getattr(api, name)(spark, small_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
