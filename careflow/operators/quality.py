"""Layer checks and data-quality gates, as tables rather than printed counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.config import QualityThresholds
from careflow.functions.times import parse_event_time
from careflow.operators.bronze import is_valid_measurement

EVENT_COLUMNS = ("patient_id", "itemid", "item_name", "value", "valuenum", "charttime", "storetime")


def bronze_quality_report(bronze_chart: DataFrame, bronze_lab: DataFrame) -> DataFrame:
    """Rows per data_type and data quality score."""
    cols = ["data_type", "data_quality_score"]
    return (bronze_chart.select(*cols).unionByName(bronze_lab.select(*cols))
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))


def _dimension_counts(df: DataFrame, dimension: str, value: Column) -> DataFrame:
    return (df.groupBy(value.cast("string").alias("dimension_value")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(dimension).alias("dimension"), "dimension_value", "n"))


def silver_quality_report(combined: DataFrame, summary: DataFrame) -> DataFrame:
    """Combined rows per risk_level and per trend; patient summaries per patient_risk_score.

    Both combined dimensions come from one grouping-sets pass over the combined rows.
    """
    bands = combined.groupingSets([["risk_level"], ["trend"]], "risk_level", "trend").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"))
    bands = bands.select(
        F.when(F.col("_g") == 1, "risk_level").otherwise("trend").alias("dimension"),
        F.when(F.col("_g") == 1, F.col("risk_level")).otherwise(F.col("trend")).alias("dimension_value"),
        "n")
    return bands.unionByName(_dimension_counts(summary, "patient_risk_score",
                                               F.col("patient_risk_score")))


def gold_quality_report(gold_meld: DataFrame, stratification: DataFrame,
                        profiles: DataFrame) -> DataFrame:
    """MELD rows per category, stratified rows per tier, profiles per (age_group, care_complexity)."""
    return (_dimension_counts(gold_meld, "risk_category", F.col("risk_category"))
            .unionByName(_dimension_counts(stratification, "risk_tier", F.col("risk_tier")))
            .unionByName(_dimension_counts(
                profiles, "age_group,care_complexity",
                F.concat_ws(",", F.col("age_group"), F.col("care_complexity")))))


def layer_profile(tables: dict[str, DataFrame], same_rows: dict[str, str] | None = None) -> DataFrame:
    """Rows, columns and distinct patient ids (a null counting as one) of each table.

    `same_rows` names tables that only add columns to the rows of another one; both are counted in one go.
    """
    same_rows, parts = same_rows or {}, []
    for name, df in tables.items():
        if name in same_rows:
            continue
        if "patient_id" in df.columns:
            pid = F.col("patient_id")
            patients = (F.count_distinct(pid) + F.coalesce(F.max(F.when(pid.isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint")
        else:
            patients = F.lit(None).cast("bigint")
        named = F.array(*[F.struct(F.lit(n).alias("table_name"), F.lit(len(tables[n].columns)).cast("bigint").alias("n_columns"))
                          for n in tables if name in (n, same_rows.get(n))])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), patients.alias("n_patients"))
                     .select("*", F.inline(named)).select("table_name", "n_rows", "n_columns", "n_patients"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _mapped_items(item_map: DataFrame) -> DataFrame:
    return item_map.select("itemid").distinct().withColumn("_mapped", F.lit(True))


def _rule_checks() -> tuple[Column, Column, Column]:
    """Whether a raw event joined to the mapped items is complete, accurate and consistent. An event without a
    value is not accurate; who counts accuracy leaves those out."""
    ct, st = parse_event_time(F.col("charttime")), parse_event_time(F.col("storetime"))
    complete = (F.col("patient_id").isNotNull() & F.col("itemid").isNotNull()
                & F.col("valuenum").isNotNull() & F.col("charttime").isNotNull())
    consistent = ct.isNotNull() & st.isNotNull() & (st >= ct) & F.coalesce(F.col("_mapped"), F.lit(False))
    return complete, is_valid_measurement(F.col("valuenum")), F.coalesce(consistent, F.lit(False))


def broken_events(sources: dict[str, DataFrame], item_map: DataFrame) -> DataFrame:
    """The raw events that break a rule of `quality_gates`, with the names of the rules (broken_rules).

    Each input row is read once and kept as it is, repeated rows too. A value that is not above 0 breaks accuracy,
    a missing one only completeness.
    """
    complete, accurate, consistent = _rule_checks()
    broken = F.array_compact(F.array(F.when(F.col("valuenum").isNotNull() & ~accurate, "accuracy"),
                                     F.when(~complete, "completeness"), F.when(~consistent, "consistency")))
    parts = [raw.join(_mapped_items(item_map), "itemid", "left").select(
        F.lit(name).alias("source"), *EVENT_COLUMNS, broken.alias("broken_rules")) for name, raw in sources.items()]
    return reduce(DataFrame.unionByName, parts).where(F.size("broken_rules") > 0)


def quality_gates(sources: dict[str, DataFrame], item_map: DataFrame,
                  thresholds: QualityThresholds = QualityThresholds()) -> DataFrame:
    """Completeness, accuracy and consistency of each raw event table against fixed thresholds."""
    complete, accurate, consistent = _rule_checks()
    parts = []
    for name, raw in sources.items():
        agg = raw.join(_mapped_items(item_map), "itemid", "left").agg(
            F.try_divide(F.count_if(complete).cast("double"), F.count(F.lit(1)).cast("double"))
            .alias("completeness"),
            F.try_divide(F.count_if(accurate).cast("double"), F.count("valuenum").cast("double")).alias("accuracy"),
            F.try_divide(F.count_if(consistent).cast("double"), F.count(F.lit(1)).cast("double"))
            .alias("consistency"))
        rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("ratio"),
                                   F.lit(float(getattr(thresholds, r))).alias("threshold"))
                          for r in ("completeness", "accuracy", "consistency")])
        parts.append(agg.select(F.lit(name).alias("source"), F.inline(rules)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.coalesce(F.col("ratio") >= F.col("threshold"), F.lit(False)))


def distinct_patients(bronze_chart: DataFrame, bronze_lab: DataFrame) -> DataFrame:
    return bronze_chart.select("patient_id").unionByName(bronze_lab.select("patient_id")).distinct()


# Equivalent SQL (DuckDB).
BRONZE_QUALITY_REPORT_SQL = sqltext.statement("""
SELECT data_type, data_quality_score, CAST(count(*) AS BIGINT) AS n
FROM (SELECT data_type, data_quality_score FROM bronze_chart
      UNION ALL SELECT data_type, data_quality_score FROM bronze_lab) GROUP BY ALL""",
    "bronze_chart", "bronze_lab")
SILVER_QUALITY_REPORT_SQL = sqltext.statement("""
SELECT 'risk_level' AS dimension, risk_level AS dimension_value, CAST(count(*) AS BIGINT) AS n
FROM combined GROUP BY 2
UNION ALL SELECT 'trend', trend, count(*) FROM combined GROUP BY 2
UNION ALL SELECT 'patient_risk_score', CAST(patient_risk_score AS VARCHAR), count(*)
FROM patient_summary GROUP BY 2""", "combined", "patient_summary")
GOLD_QUALITY_REPORT_SQL = sqltext.statement("""
SELECT 'risk_category' AS dimension, risk_category AS dimension_value, CAST(count(*) AS BIGINT) AS n
FROM gold_meld GROUP BY 2
UNION ALL SELECT 'risk_tier', risk_tier, count(*) FROM stratification GROUP BY 2
UNION ALL SELECT 'age_group,care_complexity', age_group || ',' || care_complexity, count(*)
FROM profiles GROUP BY 2""", "gold_meld", "stratification", "profiles")
DISTINCT_PATIENTS_SQL = sqltext.statement("""
SELECT DISTINCT patient_id FROM (SELECT patient_id FROM bronze_chart UNION ALL
                                 SELECT patient_id FROM bronze_lab)""", "bronze_chart", "bronze_lab")
_GATE = """
SELECT '{t}' AS source, rule, ratio, threshold, coalesce(ratio >= threshold, false) AS passed FROM (
  SELECT 'completeness' AS rule, CAST(0.95 AS DOUBLE) AS threshold,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE patient_id IS NOT NULL AND itemid IS NOT NULL
      AND valuenum IS NOT NULL AND charttime IS NOT NULL)) / count(*) END AS ratio FROM {t}
  UNION ALL
  SELECT 'accuracy', CAST(0.98 AS DOUBLE), CASE WHEN count(valuenum) > 0 THEN (count(*) FILTER (WHERE valuenum > 0
    AND NOT isnan(valuenum))) / count(valuenum) END FROM {t}
  UNION ALL
  SELECT 'consistency', CAST(0.99 AS DOUBLE), CASE WHEN count(*) > 0 THEN (count(*) FILTER (
    WHERE regexp_full_match(charttime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      AND regexp_full_match(storetime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      AND try_strptime(storetime, '%Y-%m-%d %H:%M:%S') >= try_strptime(charttime, '%Y-%m-%d %H:%M:%S')
      AND itemid IN (SELECT itemid FROM itemid_to_variable_map))) / count(*) END FROM {t})
"""
_BROKEN = """
SELECT '{t}' AS source, patient_id, itemid, item_name, value, valuenum, charttime, storetime,
  list_filter([CASE WHEN valuenum IS NOT NULL AND (isnan(valuenum) OR valuenum <= 0) THEN 'accuracy' END,
    CASE WHEN patient_id IS NULL OR itemid IS NULL OR valuenum IS NULL OR charttime IS NULL THEN 'completeness' END,
    CASE WHEN regexp_full_match(charttime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND regexp_full_match(storetime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND try_strptime(storetime, '%Y-%m-%d %H:%M:%S') >= try_strptime(charttime, '%Y-%m-%d %H:%M:%S')
           AND itemid IN (SELECT itemid FROM itemid_to_variable_map) THEN NULL ELSE 'consistency' END],
    lambda r: r IS NOT NULL) AS broken_rules
FROM {t}"""
QUARANTINE_EVENTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _BROKEN.format(t=t) for t in ("chartevents", "labevents")) + ") WHERE len(broken_rules) > 0"
QUALITY_GATES_SQL = _GATE.format(t="chartevents") + " UNION ALL " + _GATE.format(t="labevents")

_PROFILED = (("bronze_chartevent", "bronze_chart", 20), ("bronze_labevent", "bronze_lab", 19),
             ("silver_combined_measurements", "combined", 14), ("silver_patient_summary", "patient_summary", 10),
             ("silver_daily_summary", "daily_summary", 8), ("gold_meld_scores", "gold_meld", 10),
             ("gold_risk_stratification", "stratification", 21), ("gold_patient_profiles", "profiles", 24),
             ("gold_clinical_decision_support", "decision_support", 21),
             ("gold_summary_statistics", "summary_statistics", 6))
LAYER_PROFILE_SQL = sqltext.statement("\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST({n} AS BIGINT) AS n_columns, "
    + ("CAST(NULL AS BIGINT)" if cte in ("daily_summary", "summary_statistics")
       else "CAST(count(DISTINCT patient_id) + coalesce(max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)")
    + f" AS n_patients FROM {cte}" for name, cte, n in _PROFILED),
    *[cte for _, cte, _ in _PROFILED])
