"""Question routing, batch answers, measure routing, formula audit and session history.

Questions are rows of a log table.  Answers and measure values are computed once, as small
frames of one row per intent or measure, and joined to the questions; per-question work is
column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import FormulaPolicy
from careflow.functions.text import (CHART_KINDS, intent_by_keyword, intent_by_regex,
                                     measure_by_keyword, question_key)
from careflow.operators import cohort as cohort_ops
from careflow.operators.median import exact_median


def question_intent_regex(log: DataFrame) -> DataFrame:
    return log.select("question_id", intent_by_regex(F.col("question")).alias("intent"))


def question_intent_keyword(log: DataFrame) -> DataFrame:
    return log.select("question_id", intent_by_keyword(F.col("question")).alias("intent"))


def question_measures(log: DataFrame, measure_values: DataFrame) -> DataFrame:
    """Each question's measure and that measure's value; `measure_values` is (measure, value)."""
    routed = log.select("question_id", measure_by_keyword(F.col("question")).alias("measure"))
    return routed.join(F.broadcast(measure_values), "measure", "left").select(
        "question_id", "measure", "value")


def _fmt(pattern: str, *cols: Column) -> Column:
    return F.format_string(pattern, *cols)


def _answer(intent: str, text: Column) -> Column:
    return F.struct(F.lit(intent).alias("intent"), text.alias("answer"))


def cohort_answers(cohort: DataFrame) -> DataFrame:
    """The seven answer texts of the cohort app, from whole-cohort figures, one row per intent.

    One aggregate gives the statistics and the high-risk share; the trend and the breakdown
    lines enter as scalar subqueries over their own small aggregates.
    """
    score = F.col("meld_score")
    base = cohort.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("avg_score"),
        F.lit(exact_median(cohort, "meld_score")).cast("double").alias("median_score"), F.stddev_samp(score).alias("std_score"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        F.count_if(score >= 25).alias("high_risk_rows"))
    percentage = F.try_divide(F.col("high_risk_rows").cast("double"),
                              F.col("n_rows").cast("double")) * 100.0
    trend = cohort_ops.score_trend(cohort_ops.daily_average_score(cohort)).select(
        F.struct("trend", "score_change").alias("t")).scalar()
    breakdown = cohort_ops.risk_breakdown(cohort)
    lines = breakdown.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
        (-F.col("n")).alias("k"), F.col("risk_category").alias("c"),
        _fmt("%s: %d (%.1f%%)", F.col("risk_category"), F.col("n"), F.col("percentage")).alias("line")
    ))), lambda x: x["line"]), "\n")).scalar()
    answers = F.array(
        _answer("average_score", _fmt("Average MELD Score: %.2f", F.col("avg_score"))),
        _answer("high_risk_patients",
                 _fmt("High Risk Patients: %d out of %d (%.1f%%)", F.col("high_risk_rows"),
                      F.col("n_rows"), percentage)),
        _answer("score_distribution",
                 _fmt("Score Range: %.1f - %.1f, Median: %.1f", F.col("min_score"),
                      F.col("max_score"), F.col("median_score"))),
        _answer("risk_breakdown",
                 F.concat(F.lit("Risk Category Breakdown:\n"), F.coalesce(lines, F.lit("")))),
        _answer("statistics",
                 _fmt("MELD Score Statistics:\n• Total Patients: %d\n• Average Score: %.2f\n"
                      "• Median Score: %.2f\n• Standard Deviation: %.2f\n• Score Range: %.1f - %.1f",
                      F.col("n_rows"), F.col("avg_score"), F.col("median_score"), F.col("std_score"),
                      F.col("min_score"), F.col("max_score"))),
        _answer("trend_analysis",
                 _fmt("Score Trend: %s (Change: %+.2f)", F.initcap(trend.getField("trend")),
                      trend.getField("score_change"))),
        _answer("general",
                 _fmt("Dataset contains %d patients with MELD scores ranging from %.1f to %.1f",
                      F.col("n_rows"), F.col("min_score"), F.col("max_score"))),
    )
    return base.select(F.inline(answers))


def answer_questions(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each question's regex intent, the answer text for that intent and its chart kind."""
    kinds = F.create_map(*[F.lit(x) for kv in CHART_KINDS.items() for x in kv])
    routed = question_intent_regex(log)
    return (routed.join(F.broadcast(cohort_answers(cohort)), "intent", "left")
            .select("question_id", "intent", kinds[F.col("intent")].alias("chart_kind"), "answer"))


# A name: letters, digits and underscores, starting with a letter, not inside a longer run.
_NAME = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_]*"


def _lower_distinct(arr: Column) -> Column:
    return F.array_distinct(F.transform(arr, lambda x: F.lower(x)))


def _bad(found: Column, allowed: tuple[str, ...]) -> Column:
    allow = F.array(*[F.lit(a.lower()) for a in allowed])
    return F.array_sort(F.array_except(_lower_distinct(found), allow))


def _unquoted(formula: Column) -> Column:
    return F.regexp_replace(formula, r'"[^"]*("|$)', "")


def _tables_in(text: Column) -> Column:
    """Table names in a formula: followed by '[', or standing alone as an argument with a lower-case letter."""
    bracket_tables = F.regexp_extract_all(text, F.lit(f"({_NAME})\\["), 1)
    argument_names = F.regexp_extract_all(text, F.lit(f"(?<=[(,])\\s*({_NAME})\\s*(?=[,)])"), 1)
    return F.concat(bracket_tables, F.filter(argument_names, lambda x: x.rlike("[a-z]")))


def failed_questions(log: DataFrame) -> DataFrame:
    """Questions that failed at least once: how often they were asked and failed, in how many sessions, and the intent.

    However a question was typed, letter case and white space do not tell it apart. Null and blank ones are left out.
    """
    failed = ~F.col("success")
    asked = log.select(question_key(F.col("question")).alias("question_text"), "session_id", "asked_at", "success")
    return (asked.where("question_text <> ''").groupBy("question_text")
            .agg(F.count("*").alias("n_asked"), F.count_if(failed).alias("n_failed"),
                 F.count_distinct(F.when(failed, F.col("session_id"))).alias("n_sessions"),
                 F.max(F.when(failed, F.col("asked_at"))).alias("last_failed_at"))
            .where("n_failed > 0").withColumn("intent", intent_by_regex(F.col("question_text"))))


def access_violations(log: DataFrame, hidden: DataFrame) -> DataFrame:
    """Who asked for tables that row security hides from them, how often, and how often they got an answer.

    `hidden` lists (user_name, table_name). A formula that names several hidden tables counts for each of them, and
    once however often it names one. Questions are counted per user and table before the tables are compared.
    """
    named = F.explode(_lower_distinct(_tables_in(_unquoted(F.col("formula")))))
    asked = log.where("formula IS NOT NULL").select("user_name", named.alias("table_name"), "success", "asked_at")
    return (asked.groupBy("user_name", "table_name")
            .agg(F.count("*").alias("n_questions"), F.count_if("success").alias("n_answered"),
                 F.min("asked_at").alias("first_asked_at"), F.max("asked_at").alias("last_asked_at"))
            .join(hidden, ["user_name", "table_name"], "left_semi"))


def audit_query_log(log: DataFrame, policy: FormulaPolicy = FormulaPolicy()) -> DataFrame:
    """Names in logged formulas outside the allow-lists, call count, and the verdict.

    Text in double quotes is ignored.  Functions are names followed by '('; columns the text in
    '[...]'; tables as `_tables_in` finds them.
    """
    text = _unquoted(F.col("formula"))
    functions = F.regexp_extract_all(text, F.lit(f"({_NAME})\\("), 1)
    columns = F.regexp_extract_all(text, F.lit(r"\[([^\]]*)\]"), 1)
    tables = _tables_in(text)
    out = log.filter(F.col("formula").isNotNull()).select(
        "question_id",
        _bad(functions, policy.functions).alias("bad_functions"),
        _bad(tables, policy.tables).alias("bad_tables"),
        _bad(columns, policy.columns).alias("bad_columns"),
        F.size(functions).cast("int").alias("complexity"),
    )
    ok = ((F.size("bad_functions") == 0) & (F.size("bad_tables") == 0)
          & (F.size("bad_columns") == 0) & (F.col("complexity") <= policy.max_complexity))
    return out.withColumn("allowed", ok)


def recent_questions(log: DataFrame, k: int = 5, salt_buckets: int = 16) -> DataFrame:
    """The k newest questions of every session (ties by question_id), ranked 1 to k.

    Two-stage top-k: rank within (session, salt) groups first, so a very long session is cut
    down in parallel; the final ranking sees at most k × salt_buckets rows per session.
    """
    order = [F.col("asked_at").desc(), F.col("question_id").asc()]
    salted = log.withColumn("_salt", F.pmod(F.xxhash64("question_id"), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("session_id", "_salt").orderBy(*order))).filter(F.col("_r") <= k)
    ranked = first.withColumn("rank_no", F.row_number().over(
        Window.partitionBy("session_id").orderBy(*order)))
    return ranked.filter(F.col("rank_no") <= k).select(
        "session_id", F.col("rank_no").cast("int").alias("rank_no"), "question_id", "asked_at",
        "question", "success")


# Equivalent SQL (DuckDB) of the question routers and history.
RECENT_QUESTIONS_SQL = """
SELECT session_id, CAST(rank_no AS INTEGER) AS rank_no, question_id, asked_at, question, success FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY asked_at DESC, question_id) AS rank_no
  FROM question_log) WHERE rank_no <= 5"""
QUESTION_INTENT_KEYWORD_SQL = """
SELECT question_id, CASE
  WHEN contains(lower(question), 'average') OR contains(lower(question), 'mean') THEN 'data_query'
  WHEN contains(lower(question), 'trend') OR contains(lower(question), 'change') THEN 'trend_analysis'
  WHEN contains(lower(question), 'find') OR contains(lower(question), 'search') THEN 'patient_search'
  WHEN contains(lower(question), 'calculate') OR contains(lower(question), 'meld') THEN 'meld_score'
  WHEN contains(lower(question), 'risk') OR contains(lower(question), 'highest') THEN 'risk_assessment'
  ELSE 'data_query' END AS intent
FROM question_log"""
sqltext.define("question_intents", """
SELECT question_id, CASE
  WHEN regexp_matches(q, 'average.*meld.*score|mean.*meld.*score|calculate.*average.*meld') THEN 'average_score'
  WHEN regexp_matches(q, 'high.*risk.*patients|patients.*with.*high.*risk|how.*many.*high.*risk|count.*high.*risk')
    THEN 'high_risk_patients'
  WHEN regexp_matches(q, 'score.*distribution|meld.*score.*range|what.*is.*the.*range.*of.*scores')
    THEN 'score_distribution'
  WHEN regexp_matches(q, 'risk.*breakdown|risk.*categories|how.*many.*in.*each.*risk|breakdown.*by.*risk')
    THEN 'risk_breakdown'
  WHEN regexp_matches(q, 'statistics|statistical.*summary') THEN 'statistics'
  WHEN regexp_matches(q, 'trend.*analysis|score.*trends|how.*are.*scores.*changing|time.*series.*analysis')
    THEN 'trend_analysis'
  ELSE 'general' END AS intent
FROM (SELECT question_id, coalesce(lower(question), '') AS q FROM question_log)
""")
QUESTION_INTENT_REGEX_SQL = sqltext.statement("SELECT question_id, intent FROM question_intents",
                                              "question_intents")

FAILED_QUESTIONS_SQL = """
SELECT q AS question_text, count(*) AS n_asked, count(*) FILTER (WHERE NOT success) AS n_failed,
  count(DISTINCT session_id) FILTER (WHERE NOT success) AS n_sessions,
  max(asked_at) FILTER (WHERE NOT success) AS last_failed_at, any_value(intent) AS intent
FROM (SELECT *, trim(regexp_replace(lower(question),
        '[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+',
        ' ', 'g')) AS q FROM question_log)
  JOIN question_intents USING (question_id)
WHERE q <> '' GROUP BY q HAVING count(*) FILTER (WHERE NOT success) > 0"""
FAILED_QUESTIONS_SQL = sqltext.statement(FAILED_QUESTIONS_SQL, "question_intents")

QUESTION_MEASURES_SQL = sqltext.statement("""
WITH routed AS (
  SELECT question_id, CASE
    WHEN contains(lower(question), 'average') THEN 'mean_score'
    WHEN contains(lower(question), 'count') AND contains(lower(question), 'patient') THEN 'patient_rows'
    WHEN contains(lower(question), 'count') THEN 'score_rows'
    WHEN contains(lower(question), 'high risk') THEN 'high_rows'
    WHEN contains(lower(question), 'trend') THEN 'trailing_30'
    ELSE 'score_rows' END AS measure
  FROM question_log),
vals AS (
  SELECT 'mean_score' AS measure, avg(meld_score) AS value FROM meld_history
  UNION ALL SELECT 'patient_rows', CAST(count(*) AS DOUBLE) FROM patients
  UNION ALL SELECT 'score_rows', CAST(count(*) AS DOUBLE) FROM meld_history
  UNION ALL SELECT 'high_rows', CAST(count(*) FILTER (WHERE risk_category = 'High') AS DOUBLE) FROM meld_history
  UNION ALL SELECT 'trailing_30', avg(meld_score) FILTER (
    WHERE CAST(charttime AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30') FROM meld_history)
SELECT question_id, measure, value FROM routed JOIN vals USING (measure)""", "meld_history", "patients")

ANSWER_QUESTIONS_SQL = sqltext.statement("""
WITH s AS (SELECT count(*) AS n, avg(meld_score) AS a, median(meld_score) AS m, stddev_samp(meld_score) AS sd,
             min(meld_score) AS lo, max(meld_score) AS hi, count(*) FILTER (WHERE meld_score >= 25) AS h
           FROM meld_cohort),
d AS (SELECT score_date, avg(meld_score) AS v FROM meld_cohort
      WHERE score_date IS NOT NULL AND meld_score IS NOT NULL GROUP BY 1),
t AS (SELECT CASE WHEN count(*) < 2 THEN 'Stable'
                  WHEN arg_max(v, score_date) - arg_min(v, score_date) > 0 THEN 'Increasing'
                  ELSE 'Decreasing' END AS word,
             CASE WHEN count(*) < 2 THEN 0.0 ELSE arg_max(v, score_date) - arg_min(v, score_date) END AS ch FROM d),
b AS (SELECT string_agg(risk_category || ': ' || n || ' (' || printf('%.1f', 100.0 * n / (SELECT n FROM s)) || '%)',
                        chr(10) ORDER BY n DESC, risk_category) AS lines
      FROM (SELECT risk_category, count(*) AS n FROM cohort WHERE risk_category IS NOT NULL GROUP BY 1)),
answers AS (
  SELECT 'average_score' AS intent, 'metric' AS chart_kind, printf('Average MELD Score: %.2f', a) AS answer FROM s
  UNION ALL SELECT 'high_risk_patients', 'metric',
    printf('High Risk Patients: %d out of %d (%.1f%%)', h, n, 100.0 * h / n) FROM s
  UNION ALL SELECT 'score_distribution', 'histogram', printf('Score Range: %.1f - %.1f, Median: %.1f', lo, hi, m) FROM s
  UNION ALL SELECT 'risk_breakdown', 'pie_chart', 'Risk Category Breakdown:' || chr(10) || coalesce(lines, '') FROM b
  UNION ALL SELECT 'statistics', 'table', 'MELD Score Statistics:' || chr(10) || '• Total Patients: ' || n || chr(10)
    || printf('• Average Score: %.2f', a) || chr(10) || printf('• Median Score: %.2f', m) || chr(10)
    || printf('• Standard Deviation: %.2f', sd) || chr(10) || printf('• Score Range: %.1f - %.1f', lo, hi) FROM s
  UNION ALL SELECT 'trend_analysis', 'line_chart', printf('Score Trend: %s (Change: %+.2f)', word, ch) FROM t
  UNION ALL SELECT 'general', 'info',
    printf('Dataset contains %d patients with MELD scores ranging from %.1f to %.1f', n, lo, hi) FROM s)
SELECT q.question_id, q.intent, a.chart_kind, a.answer
FROM question_intents q JOIN answers a USING (intent)""", "question_intents", "cohort")
