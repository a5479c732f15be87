"""One function per query: `(spark, source_dir) -> DataFrame` over the raw tables in `source_dir`.

These are the entry points a scheduler or notebook calls.  Each composes the operators over
`ClinicalTables` with the default run parameters (run_ts 2025-05-01 00:00:00, as_of 2025-04-30).
Jobs that write tables keep them under the session's shared folder (`careflow.lake.root`, else
`spark.checkpoint.dir`), one folder per source and job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.config import RunParams
from careflow.operators import cohort as cohort_ops
from careflow.operators import gold as gold_ops
from careflow.operators import board, census, dashboard, flowsheet, measures, quality, questions, security, timeline
from careflow.operators.prediction import meld_score_prediction as predict_meld_scores
from careflow.plans import jobs
from careflow.session import ensure_settings, work_dir
from careflow.sources.text import layer_manifest as read_manifest
from careflow.streaming.meld_stream import run_meld_scores
from careflow.streaming.monitoring import run_alert_monitoring, run_patient_monitoring
from careflow.tables import ClinicalTables

MARCH_2025 = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
FIRST_DAY = dt.date(2025, 1, 1)
OWN_ROWS_USER = "P10000042"


def _t(spark: SparkSession, source_dir: str) -> ClinicalTables:
    return ClinicalTables(spark, source_dir, RunParams())


# Bronze, silver and gold tables.
def bronze_chartevents(spark, source_dir):
    """Valid bedside readings with lineage, quality score, parsed times and bands."""
    return _t(spark, source_dir).bronze_chart


def bronze_labevents(spark, source_dir):
    """Valid lab results with the lab quality rule, parsed times and bands."""
    return _t(spark, source_dir).bronze_lab


def hourly_measurements(spark, source_dir):
    """Chart and lab readings rolled up per patient, item, date and hour."""
    return _t(spark, source_dir).hourly


def combined_measurements(spark, source_dir):
    """Hourly rows of chart and lab with value band and volatility trend."""
    return _t(spark, source_dir).combined


def patient_summary(spark, source_dir):
    """Per patient: items, hourly rows, mean quality, observed days and risk score."""
    return _t(spark, source_dir).patient_summary


def daily_summary(spark, source_dir):
    """Per date and item: hourly rows, mean and spread of hourly means."""
    return _t(spark, source_dir).daily_summary


def meld_inputs_asof(spark, source_dir):
    """Latest bilirubin, INR, creatinine and sodium at every MELD input instant."""
    return _t(spark, source_dir).meld_inputs


def gold_meld_scores(spark, source_dir):
    """One linear-formula MELD score per patient from the latest complete inputs."""
    return _t(spark, source_dir).gold_meld


def risk_stratification(spark, source_dir):
    """Patient summaries with MELD score, overall risk tier and monitoring frequency."""
    return _t(spark, source_dir).stratification


def patient_profiles(spark, source_dir):
    """Stratified patients with observation group, care complexity and stability."""
    return _t(spark, source_dir).profiles


def clinical_decision_support(spark, source_dir):
    """Every hourly row with the patient's MELD row and an alert level."""
    return _t(spark, source_dir).decision_support


def summary_statistics(spark, source_dir):
    """Per date: items, hourly rows, and mean and spread of per-item daily means."""
    return _t(spark, source_dir).summary_statistics


def tier_monitoring_counts(spark, source_dir):
    """Patients per risk tier and monitoring frequency."""
    return gold_ops.tier_monitoring_counts(_t(spark, source_dir).stratification)


def patient_overview(spark, source_dir):
    """Score, category, observation group and complexity of each scored patient."""
    t = _t(spark, source_dir)
    return gold_ops.patient_overview(t.profiles)


def preview_rows(spark, source_dir):
    """Ten stratified patients with the smallest ids, in id order."""
    s = _t(spark, source_dir).stratification
    return gold_ops.preview_rows(s, "patient_id", 10).select(
        "patient_id", "meld_score", "risk_category", "overall_risk_score", "risk_tier",
        "monitoring_frequency")


def distinct_patients(spark, source_dir):
    """Patients with at least one valid bedside or lab reading."""
    t = _t(spark, source_dir)
    return quality.distinct_patients(t.bronze_chart, t.bronze_lab)


# Layer checks and gates.
def bronze_quality_report(spark, source_dir):
    """Bronze rows per data type and data quality score."""
    t = _t(spark, source_dir)
    return quality.bronze_quality_report(t.bronze_chart, t.bronze_lab)


def silver_quality_report(spark, source_dir):
    """Silver rows per value band, trend and patient risk score."""
    t = _t(spark, source_dir)
    return quality.silver_quality_report(t.combined, t.patient_summary)


def gold_quality_report(spark, source_dir):
    """Gold rows per risk category, risk tier and profile pair."""
    t = _t(spark, source_dir)
    return quality.gold_quality_report(t.gold_meld, t.stratification, t.profiles)


def layer_profile(spark, source_dir):
    """Rows, columns and distinct patients of every layer table."""
    t = _t(spark, source_dir)
    return quality.layer_profile({
        "bronze_chartevent": t.bronze_chart,
        "bronze_labevent": t.bronze_lab,
        "silver_combined_measurements": t.combined,
        "silver_patient_summary": t.patient_summary,
        "silver_daily_summary": t.daily_summary,
        "gold_meld_scores": t.gold_meld,
        "gold_risk_stratification": t.stratification,
        "gold_patient_profiles": t.profiles,
        "gold_clinical_decision_support": t.decision_support,
        "gold_summary_statistics": t.summary_statistics,
    }, same_rows={"gold_risk_stratification": "silver_patient_summary", "gold_patient_profiles": "silver_patient_summary",
                  "gold_clinical_decision_support": "silver_combined_measurements"})


def quality_gates(spark, source_dir):
    """Completeness, accuracy and consistency of the raw event tables, pass or fail."""
    t = _t(spark, source_dir)
    return quality.quality_gates({"chartevents": t.raw("chartevents"),
                                  "labevents": t.raw("labevents")},
                                 t.raw("itemid_to_variable_map"))


# Reporting model.
def patient_stays(spark, source_dir):
    """The reporting patients table: each subject's latest stay with length and band."""
    return _t(spark, source_dir).patients


def meld_score_history(spark, source_dir):
    """The reporting meld_scores table: log-form scores with four bands."""
    return _t(spark, source_dir).meld_history


def lab_results(spark, source_dir):
    """The reporting lab_results table: named lab rows with an abnormal flag."""
    return _t(spark, source_dir).lab_results


def clinical_indicators(spark, source_dir):
    """The reporting clinical_indicators table: volume, parameters and warnings."""
    return _t(spark, source_dir).clinical_indicators


def risk_assessment(spark, source_dir):
    """The reporting risk_assessment table: score statistics, trend and recency."""
    return _t(spark, source_dir).risk_assessment


# Measures and tiles.
def total_patients(spark, source_dir):
    """Rows of the patients table."""
    return measures.total_patients(_t(spark, source_dir).patients)


def avg_meld_score(spark, source_dir):
    """Mean MELD score over score rows and its gap to the target of 15."""
    return measures.avg_meld_score(_t(spark, source_dir).meld_history)


def risk_category_counts(spark, source_dir):
    """High, Critical and all score rows."""
    return measures.risk_category_counts(_t(spark, source_dir).meld_history)


def meld_trailing_average(spark, source_dir):
    """Mean score over 7 and 30 days ending at the last score date and at as_of."""
    t = _t(spark, source_dir)
    return measures.meld_trailing_average(t.meld_history, t.params.as_of)


def meld_period_averages(spark, source_dir):
    """Mean score this month, last month and in the year of as_of."""
    t = _t(spark, source_dir)
    return measures.meld_period_averages(t.meld_history, t.params.as_of)


def meld_month_over_month(spark, source_dir):
    """Relative change of the mean score from last month to this month."""
    return measures.meld_month_over_month(meld_period_averages(spark, source_dir))


def risk_trend_summary(spark, source_dir):
    """Patients and mean score per risk trend."""
    t = _t(spark, source_dir)
    return measures.risk_trend_summary(t.risk_assessment)


def avg_icu_length(spark, source_dir):
    """Mean stay length per severity band."""
    return measures.avg_icu_length(_t(spark, source_dir).patients)


def high_complexity_patients(spark, source_dir):
    """Patients per clinical complexity band, with the High count."""
    return measures.high_complexity_patients(_t(spark, source_dir).clinical_indicators)


def gold_measures(spark, source_dir):
    """The notebook dashboard measures overall, by risk category and by risk tier."""
    return measures.gold_measures(_t(spark, source_dir).profiles)


def component_trends(spark, source_dir):
    """Daily mean bilirubin, INR and creatinine behind the scores."""
    return measures.component_trends(_t(spark, source_dir).meld_history)


def risk_severity_matrix(spark, source_dir):
    """Risk category against stay severity: patients, rows and mean score."""
    t = _t(spark, source_dir)
    return measures.risk_severity_matrix(t.meld_history, t.patients)


def lab_risk_heatmap(spark, source_dir):
    """Mean lab value per concept and current risk category."""
    t = _t(spark, source_dir)
    return measures.lab_risk_heatmap(t.lab_results, t.risk_assessment)


def admission_calendar(spark, source_dir):
    """Patients by admission year, quarter and month with subtotals."""
    return measures.admission_calendar(_t(spark, source_dir).patients)


def risk_distribution_percent(spark, source_dir):
    """Share of score rows per risk category."""
    return measures.risk_distribution_percent(_t(spark, source_dir).meld_history)


def meld_rolling_trend(spark, source_dir):
    """Same-day, 7-day and 30-day mean score per score date."""
    return measures.meld_rolling_trend(_t(spark, source_dir).meld_history)


def risk_waterfall(spark, source_dir):
    """Sum of scores per risk trend with a running total."""
    t = _t(spark, source_dir)
    return measures.risk_waterfall(t.risk_assessment)


def score_scatter(spark, source_dir):
    """Bilirubin against score points, sized by creatinine, coloured by category."""
    return measures.score_scatter(_t(spark, source_dir).meld_history)


def relative_date_slice(spark, source_dir):
    """Score rows of the 30 days up to as_of."""
    t = _t(spark, source_dir)
    return measures.relative_date_slice(t.meld_history, 30, t.params.as_of)


def dashboard_slice(spark, source_dir):
    """Score rows of the High Risk Focus preset."""
    return measures.dashboard_slice(_t(spark, source_dir).meld_history, "High Risk Focus")


def model_filter_propagation(spark, source_dir):
    """Score rows of patients whose stay is Severe, each once."""
    t = _t(spark, source_dir)
    return measures.model_filter_propagation(t.meld_history, t.patients, F.col("icu_severity") == "Severe")


def meld_alerts(spark, source_dir):
    """Scores of at least 25 of patients scored within the last day."""
    t = _t(spark, source_dir)
    return measures.meld_alerts(t.meld_history, t.risk_assessment)


def patient_drill_through(spark, source_dir):
    """Score, stay and assessment detail of each alert point."""
    t = _t(spark, source_dir)
    points = measures.meld_alerts(t.meld_history, t.risk_assessment)
    return measures.patient_drill_through(points, t.patients, t.risk_assessment)


def patient_search(spark, source_dir):
    """Patients whose latest score exceeds 25, admitted in the last 30 days."""
    t = _t(spark, source_dir)
    return measures.patient_search(t.meld_history, t.patients, t.params.as_of, 25.0, 30)


def highest_risk_patients(spark, source_dir):
    """The ten patients with the highest latest score."""
    return measures.highest_risk_patients(_t(spark, source_dir).meld_history, 10)


# Row security.
def rls_own_rows(spark, source_dir):
    """The stratification row a patient-named user may see."""
    s = _t(spark, source_dir).stratification
    return security.rls_own_rows(s, OWN_ROWS_USER).select(
        "patient_id", "meld_score", "risk_category", "overall_risk_score", "risk_tier",
        "monitoring_frequency")


def rls_department(spark, source_dir):
    """Per known user: whether the department rule shows the patients table."""
    t = _t(spark, source_dir)
    return security.rls_department(t.raw("users"), t.question_log, t.patients)


def rls_role(spark, source_dir):
    """Per known user: whether the role rule shows the score rows."""
    t = _t(spark, source_dir)
    return security.rls_role(t.raw("users"), t.question_log, t.meld_history)


def rls_region(spark, source_dir):
    """Per known user: assessments visible under the region rule."""
    t = _t(spark, source_dir)
    return security.rls_region(t.raw("users"), t.question_log, t.risk_assessment, t.patients,
                               t.raw("hospitals"))


def secured_risk_counts(spark, source_dir):
    """Per known user: risk counts after row security and the preset slice."""
    t = _t(spark, source_dir)
    return security.secured_risk_counts(t.raw("users"), t.question_log, t.meld_history)


# Cohort analytics.
def filter_cohort(spark, source_dir):
    """Medium Risk cohort rows scored in March 2025."""
    return cohort_ops.filter_cohort(_t(spark, source_dir).cohort, "Medium Risk", MARCH_2025)


def average_score(spark, source_dir):
    """Mean cohort score."""
    return cohort_ops.average_score(_t(spark, source_dir).cohort)


def high_risk_share(spark, source_dir):
    """High-risk cohort rows, all rows and their percentage."""
    return cohort_ops.high_risk_share(_t(spark, source_dir).cohort)


def score_range(spark, source_dir):
    """Minimum, maximum and median cohort score."""
    return cohort_ops.score_range(_t(spark, source_dir).cohort)


def score_statistics(spark, source_dir):
    """Rows, mean, median, spread, minimum and maximum of the cohort scores."""
    return cohort_ops.score_statistics(_t(spark, source_dir).cohort)


def dataset_overview(spark, source_dir):
    """Cohort rows, score range, date bounds and categories present."""
    return cohort_ops.dataset_overview(_t(spark, source_dir).cohort)


def daily_average_score(spark, source_dir):
    """Mean cohort score per score date."""
    return cohort_ops.daily_average_score(_t(spark, source_dir).cohort)


def score_trend(spark, source_dir):
    """Change of the daily mean score from the first date to the last."""
    return cohort_ops.score_trend(daily_average_score(spark, source_dir))


def cohort_kpis(spark, source_dir):
    """Headline figures of the cohort scored in March 2025."""
    filtered = cohort_ops.filter_cohort(_t(spark, source_dir).cohort, "All", MARCH_2025)
    return cohort_ops.cohort_kpis(filtered)


def biochemistry_summary(spark, source_dir):
    """Count, mean and spread of each MELD lab input in the cohort."""
    return cohort_ops.biochemistry_summary(_t(spark, source_dir).cohort)


def score_histogram(spark, source_dir):
    """Twenty equal-width bins of cohort scores."""
    return cohort_ops.score_histogram(_t(spark, source_dir).cohort, 20)


def risk_breakdown(spark, source_dir):
    """Cohort rows and percentage per clinical category, largest first."""
    return cohort_ops.risk_breakdown(_t(spark, source_dir).cohort)


def approx_score_quantiles(spark, source_dir):
    """Approximate quartiles and upper percentiles of cohort scores."""
    return cohort_ops.approx_score_quantiles(_t(spark, source_dir).cohort)


# Questions.
def question_intent_regex(spark, source_dir):
    """The analytics app's intent of every logged question."""
    return questions.question_intent_regex(_t(spark, source_dir).question_log)


def question_intent_keyword(spark, source_dir):
    """The assistant's keyword intent of every logged question."""
    return questions.question_intent_keyword(_t(spark, source_dir).question_log)


def measure_values(t: ClinicalTables) -> DataFrame:
    """Current value of each measure a question can be routed to, one row per measure.

    One aggregate over the score rows gives four values; the patient count enters as a scalar
    subquery.  The result has five rows by construction, so joining it by broadcast is safe.
    """
    h = t.meld_history
    d = F.to_date("charttime")
    as_of = F.lit(t.params.as_of)
    in_30 = d.between(F.date_sub(as_of, 29), as_of)
    n_patients = measures.total_patients(t.patients).scalar()

    def value(measure, column):
        return F.struct(F.lit(measure).alias("measure"), column.cast("double").alias("value"))

    values = F.array(
        value("mean_score", F.avg("meld_score")),
        value("patient_rows", n_patients),
        value("score_rows", F.count(F.lit(1))),
        value("high_rows", F.count_if(F.col("risk_category") == "High")),
        value("trailing_30", F.avg(F.when(in_30, F.col("meld_score")))),
    )
    return h.agg(values.alias("_v")).select(F.inline("_v"))


def question_measures(spark, source_dir):
    """The measure each logged question routes to, with its current value."""
    t = _t(spark, source_dir)
    return questions.question_measures(t.question_log, measure_values(t))


def answer_questions(spark, source_dir):
    """Intent, answer text and chart kind of every logged question."""
    t = _t(spark, source_dir)
    return questions.answer_questions(t.question_log, t.cohort)


def audit_query_log(spark, source_dir):
    """Logged formulas checked against the allow-lists and complexity limit."""
    return questions.audit_query_log(_t(spark, source_dir).question_log)


def recent_questions(spark, source_dir):
    """The five newest questions of every session."""
    return questions.recent_questions(_t(spark, source_dir).question_log, 5)


# Jobs over the shared folder.
def _lake(spark, source_dir, job):
    ensure_settings(spark)
    return work_dir(spark, source_dir, job)


def _run_id(spark) -> str:
    """One run folder per Spark application: a repeated call resumes that run, a new one starts clean."""
    return spark.conf.get("spark.app.id", None) or uuid.uuid4().hex


def bronze_etl(spark, source_dir):
    """Run the bronze job; rows of each written bronze table."""
    return jobs.bronze_etl(spark, source_dir, _lake(spark, source_dir, "bronze_etl"))


def silver_etl(spark, source_dir):
    """Run bronze then silver; rows of each written silver table."""
    lake = _lake(spark, source_dir, "silver_etl")
    jobs.bronze_etl(spark, source_dir, lake)
    return jobs.silver_etl(spark, lake)


def _through_gold(spark, source_dir, job):
    lake = _lake(spark, source_dir, job)
    jobs.bronze_etl(spark, source_dir, lake)
    jobs.silver_etl(spark, lake)
    return lake, jobs.gold_etl(spark, lake)


def gold_etl(spark, source_dir):
    """Run bronze, silver and gold; rows of each written gold table."""
    return _through_gold(spark, source_dir, "gold_etl")[1]


def gold_export(spark, source_dir):
    """Run through gold and export one CSV per gold table; rows and header of each."""
    lake, _ = _through_gold(spark, source_dir, "gold_export")
    return jobs.gold_export(spark, lake)


def layer_manifest(spark, source_dir):
    """Run through the export; line count and header of every exported file."""
    lake, _ = _through_gold(spark, source_dir, "layer_manifest")
    jobs.gold_export(spark, lake)
    return read_manifest(spark, f"{lake}/export")


def semantic_model_refresh(spark, source_dir):
    """Run bronze and the model refresh; rows and subjects per model table."""
    lake = _lake(spark, source_dir, "semantic_model_refresh")
    jobs.bronze_etl(spark, source_dir, lake)
    return jobs.semantic_model_refresh(spark, source_dir, lake)


def daily_refresh(spark, source_dir):
    """Run the whole nightly sequence in this application's run folder; rows per written table.

    Calling it again in the same application finishes a stopped run or returns the finished one.
    """
    lake = _lake(spark, source_dir, f"daily_refresh/{_run_id(spark)}")
    return jobs.daily_refresh(spark, source_dir, lake)


def publish_tables(spark, source_dir):
    """Register every table of this application's daily run by name (running the day first if needed)."""
    lake = _lake(spark, source_dir, f"daily_refresh/{_run_id(spark)}")
    jobs.daily_refresh(spark, source_dir, lake)
    return jobs.publish_tables(spark, lake)


def model_extract(spark, source_dir):
    """Write the model tables of severe, complex and deteriorating patients alone; rows and subjects of each."""
    return jobs.model_extract(spark, source_dir, _lake(spark, source_dir, "model_extract"), {
        "patients": "icu_severity = 'Severe'", "clinical_indicators": "clinical_complexity = 'High'",
        "risk_assessment": "risk_trend = 'Deteriorating'"}, name="severe-complex-deteriorating")


def quarantine_events(spark, source_dir):
    """Set raw events that break a quality rule aside, with the rules they break."""
    return jobs.quarantine_events(spark, source_dir, _lake(spark, source_dir, "quarantine_events"))


def meld_score_backfill(spark, source_dir):
    """Score every past night from the results stored by then, into a table that keeps all nights."""
    return jobs.meld_score_backfill(spark, source_dir, _lake(spark, source_dir, "meld_score_backfill"),
                                    FIRST_DAY + dt.timedelta(days=1), RunParams().run_ts.date())


# Dashboards and patient courses.
def filtered_dashboard(spark, source_dir):
    """The dashboards' tile measures for every choice of period, risk categories and ICU severities."""
    t = _t(spark, source_dir)
    return dashboard.filtered_dashboard(t.patients, t.meld_history, t.risk_assessment, t.clinical_indicators, t.params.as_of)


def icu_census(spark, source_dir):
    """Patients present per hospital and day, with admissions, discharges and their MELD risk."""
    t = _t(spark, source_dir)
    return census.icu_census(t.raw("admissions"), t.meld_history, FIRST_DAY, t.params.as_of)


def patient_risk_timeline(spark, source_dir):
    """The successive spells that each patient spent in one risk category."""
    return timeline.patient_risk_timeline(_t(spark, source_dir).meld_history)


def meld_score_drivers(spark, source_dir):
    """How much bilirubin, INR and creatinine added to the change of each patient's score."""
    return timeline.meld_score_drivers(_t(spark, source_dir).meld_history)


def patient_flowsheet(spark, source_dir):
    """Every patient's course by date: the latest vital signs and labs, and the MELD score."""
    t = _t(spark, source_dir)
    return flowsheet.patient_flowsheet(t.bronze_chart, t.bronze_lab)


def patient_monitoring_board(spark, source_dir):
    """Every patient now in the unit with current score, trend, monitoring frequency and the day's alerts."""
    t = _t(spark, source_dir)
    present = t.patients.where("discharge_date IS NULL")
    their = t.for_patients(present)
    return board.patient_monitoring_board(present, their.meld_history, their.risk_assessment, their.stratification,
                                          their.combined, t.params.as_of)


def score_risk_points(spark, source_dir):
    """MELD score against risk score, a point per scored patient."""
    return measures.score_risk_points(_t(spark, source_dir).gold_meld)


def failed_questions(spark, source_dir):
    """Questions that the app failed to answer, however they were typed."""
    return questions.failed_questions(_t(spark, source_dir).question_log)


def access_violations(spark, source_dir):
    """Users who asked for tables that row security hides from them."""
    t = _t(spark, source_dir)
    return questions.access_violations(t.question_log, security.hidden_tables(t.raw("users"), t.question_log))


# Streams.
def stream_patient_monitoring(spark, source_dir):
    """Stream the event files into hourly windows; latest version of each.

    Each source has one folder for its stream, so a restarted application resumes where the last stopped.
    Run one application at a time over it.
    """
    ensure_settings(spark)
    work = work_dir(spark, source_dir, "stream_patient_monitoring")
    return run_patient_monitoring(spark, source_dir, work)


def stream_meld_scores(spark, source_dir):
    """Stream the lab files into current scores; one row per scored patient. Resumes after a restart."""
    ensure_settings(spark)
    work = work_dir(spark, source_dir, "stream_meld_scores")
    return run_meld_scores(spark, source_dir, work)


# Prediction tile.
def meld_score_prediction(spark, source_dir):
    """Least-squares prediction of the score from raw lab values."""
    return predict_meld_scores(_t(spark, source_dir).meld_history)


def lab_abnormal_rates(spark, source_dir):
    """Abnormal lab results per concept and date, with the rate."""
    return measures.lab_abnormal_rates(_t(spark, source_dir).lab_results)


def stream_alerts(spark, source_dir):
    """The monitored windows whose latest version raises an alert.

    Continues the stream of `stream_patient_monitoring` instead of running one of its own.
    """
    ensure_settings(spark)
    work = work_dir(spark, source_dir, "stream_patient_monitoring")
    return run_alert_monitoring(spark, source_dir, work)
