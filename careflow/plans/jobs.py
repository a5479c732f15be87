"""The nightly jobs over a shared lake folder.

Every job reads its inputs from storage, writes whole tables with overwrite semantics and returns
the row counts of what it wrote, read back.  Writing each layer and reading it back cuts the
lineage between jobs, so a lost executor recomputes at most the current job's stages, and a
rerun with the same parameters leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas, sqltext
from careflow.config import RunParams
from careflow.functions.times import date_literal
from careflow.operators import backfill, bronze, gold, meld, model, quality, silver
from careflow.session import ensure_settings
from careflow.sources.catalog import publish
from careflow.sources.layers import exists, layer_path, read_layer, row_counts, write_layer
from careflow.sources.raw import read_table
from careflow.sources.single_csv import write_single_csv
from careflow.sources.text import layer_manifest
from careflow.tables import ClinicalTables

BRONZE_TABLES = ("bronze_chartevent", "bronze_labevent", "bronze_itemid_mapping")
SILVER_TABLES = ("silver_combined_measurements", "silver_patient_summary", "silver_daily_summary")
GOLD_TABLES = ("gold_meld_scores", "gold_risk_stratification", "gold_patient_profiles",
               "gold_clinical_decision_support", "gold_summary_statistics")
MODEL_TABLES = ("patients", "meld_scores", "lab_results", "clinical_indicators", "risk_assessment")
ONE_PER_SUBJECT = ("patients", "clinical_indicators", "risk_assessment")


def _schema_of(spark: SparkSession, build, *raw_schemas):
    """The output schema of an operator, derived from code over empty inputs (never inferred)."""
    empties = [spark.createDataFrame([], s) for s in raw_schemas]
    return build(*empties).schema


def bronze_etl(spark: SparkSession, source_dir: str, lake: str,
               params: RunParams = RunParams(), fmt: str = "parquet") -> DataFrame:
    """Raw chart, lab and mapping → bronze_chartevent, bronze_labevent, bronze_itemid_mapping."""
    ensure_settings(spark)
    chart = read_table(spark, source_dir, "chartevents", fmt)
    lab = read_table(spark, source_dir, "labevents", fmt)
    item_map = read_table(spark, source_dir, "itemid_to_variable_map", fmt)
    outputs = {
        "bronze_chartevent": bronze.bronze_chartevents(chart, params.run_ts),
        "bronze_labevent": bronze.bronze_labevents(lab, params.run_ts),
        "bronze_itemid_mapping": item_map,
    }
    for name, df in outputs.items():
        write_layer(df, layer_path(lake, "bronze", name))
    return row_counts(spark, [(n, layer_path(lake, "bronze", n)) for n in BRONZE_TABLES])


def _read_bronze(spark: SparkSession, lake: str, params: RunParams) -> tuple[DataFrame, DataFrame]:
    chart_schema = _schema_of(spark, lambda c: bronze.bronze_chartevents(c, params.run_ts),
                              schemas.CHARTEVENTS)
    lab_schema = _schema_of(spark, lambda c: bronze.bronze_labevents(c, params.run_ts),
                            schemas.LABEVENTS)
    return (read_layer(spark, layer_path(lake, "bronze", "bronze_chartevent"), chart_schema),
            read_layer(spark, layer_path(lake, "bronze", "bronze_labevent"), lab_schema))


def silver_etl(spark: SparkSession, lake: str, params: RunParams = RunParams()) -> DataFrame:
    """Bronze → silver_combined_measurements, silver_patient_summary, silver_daily_summary.

    The combined table is written first and read back, so both summaries read stored hourly rows
    instead of recomputing them from bronze.
    """
    ensure_settings(spark)
    chart, lab = _read_bronze(spark, lake, params)
    chart_hourly, lab_hourly = silver.hourly_rollup(chart), silver.hourly_rollup(lab)
    silver.check_same_columns(chart_hourly, lab_hourly)
    combined = silver.combined_measurements(chart_hourly.unionByName(lab_hourly), params.run_ts)
    combined_path = layer_path(lake, "silver", "silver_combined_measurements")
    write_layer(combined, combined_path)
    stored = read_layer(spark, combined_path, combined.schema)
    write_layer(silver.patient_summary(stored, params.run_ts),
                layer_path(lake, "silver", "silver_patient_summary"))
    write_layer(silver.daily_summary(stored, params.run_ts),
                layer_path(lake, "silver", "silver_daily_summary"))
    return row_counts(spark, [(n, layer_path(lake, "silver", n)) for n in SILVER_TABLES])


def gold_etl(spark: SparkSession, lake: str, params: RunParams = RunParams()) -> DataFrame:
    """Silver and bronze labs → the five gold tables, plus the gold quality report."""
    ensure_settings(spark)
    _, lab = _read_bronze(spark, lake, params)
    silver_of = {n: read_layer(spark, layer_path(lake, "silver", n)) for n in SILVER_TABLES}
    g = {n: layer_path(lake, "gold", n) for n in GOLD_TABLES}

    write_layer(meld.gold_meld_scores(meld.latest_meld_inputs(lab, params.items), params.run_ts),
                g["gold_meld_scores"])
    gold_meld = read_layer(spark, g["gold_meld_scores"])
    write_layer(gold.risk_stratification(silver_of["silver_patient_summary"], gold_meld, params.run_ts),
                g["gold_risk_stratification"])
    strat = read_layer(spark, g["gold_risk_stratification"])
    write_layer(gold.patient_profiles(strat), g["gold_patient_profiles"])
    write_layer(gold.clinical_decision_support(silver_of["silver_combined_measurements"], gold_meld),
                g["gold_clinical_decision_support"])
    write_layer(gold.summary_statistics(silver_of["silver_daily_summary"], params.run_ts),
                g["gold_summary_statistics"])
    profiles = read_layer(spark, g["gold_patient_profiles"])
    write_layer(quality.gold_quality_report(gold_meld, strat, profiles),
                layer_path(lake, "reports", "gold_quality_report"))
    return row_counts(spark, [(n, g[n]) for n in GOLD_TABLES])


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def gold_export(spark: SparkSession, lake: str) -> DataFrame:
    """Each gold table as exactly one headed CSV data file in a folder named after the table.

    Many tasks write each file together (see `write_single_csv`), from the stored gold table.
    """
    ensure_settings(spark)
    export_dir = f"{lake.rstrip('/')}/export"
    for name in GOLD_TABLES:
        df = read_layer(spark, layer_path(lake, "gold", name))
        write_single_csv(df, f"{export_dir}/{name}", layer_path(lake, "export_parts", name), CSV_OPTIONS)
    manifest = layer_manifest(spark, export_dir)
    return manifest.filter(F.col("table_name").isin(*GOLD_TABLES)).select(
        "table_name", (F.col("n_lines") - 1).cast("bigint").alias("n_rows"), "header")


def _check_one_per_subject(spark: SparkSession, path: str, name: str) -> None:
    row = read_layer(spark, path).agg(F.count("subject_id").alias("n"),
                                      F.count_distinct("subject_id").alias("d"),
                                      F.count_if(F.col("subject_id").isNull()).alias("z")).first()
    if row["n"] != row["d"] or row["z"]:
        raise ValueError(f"{name} repeats a subject_id or lacks one: {row.asDict()}")


def semantic_model_refresh(spark: SparkSession, source_dir: str, lake: str,
                           params: RunParams = RunParams(), fmt: str = "parquet") -> DataFrame:
    """Bronze tables and raw admissions → the five reporting-model tables keyed by subject_id.

    The new tables are written aside and checked before they replace the ones in use.
    """
    ensure_settings(spark)
    chart, lab = _read_bronze(spark, lake, params)
    item_map = read_layer(spark, layer_path(lake, "bronze", "bronze_itemid_mapping"),
                          schemas.ITEM_MAP)
    admissions = read_table(spark, source_dir, "admissions", fmt)
    in_use = {n: layer_path(lake, "model", n) for n in MODEL_TABLES}
    m = {n: layer_path(lake, "model_unchecked", n) for n in MODEL_TABLES}
    write_layer(model.patient_stays(admissions), m["patients"])
    write_layer(meld.meld_score_history(meld.meld_inputs_asof(lab, params.items)), m["meld_scores"])
    write_layer(model.lab_results(lab, item_map), m["lab_results"])
    write_layer(model.clinical_indicators(chart, lab), m["clinical_indicators"])
    write_layer(model.risk_assessment(read_layer(spark, m["meld_scores"]), params.as_of),
                m["risk_assessment"])
    for name in ONE_PER_SUBJECT:
        _check_one_per_subject(spark, m[name], name)
    for name in MODEL_TABLES:
        write_layer(read_layer(spark, m[name]), in_use[name])
    return _count_subjects(spark, in_use)


def _count_subjects(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_layer(spark, path).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("subject_id").alias("n_subjects")) for name, path in paths.items()])


def model_extract(spark: SparkSession, source_dir: str, lake: str, filters: dict[str, Column | str],
                  name: str = "extract", params: RunParams = RunParams()) -> DataFrame:
    """The five model tables for the patients that pass all `filters` (see `ClinicalTables.patient_group`).

    The group is stored first; every table is then derived from its patients' rows alone. The extract `name`
    replaces the one before and leaves the full model tables as they are.
    """
    folder = layer_path(lake, "extracts", name)
    tables = ClinicalTables(spark, source_dir, params)
    write_layer(tables.patient_group(filters), f"{folder}/_group")
    group = tables.for_patients(read_layer(spark, f"{folder}/_group"))
    outputs = {"patients": group.patients, "meld_scores": group.meld_history, "lab_results": group.lab_results,
               "clinical_indicators": group.clinical_indicators, "risk_assessment": group.risk_assessment}
    for table, df in outputs.items():
        write_layer(df, f"{folder}/{table}")
    return _count_subjects(spark, {table: f"{folder}/{table}" for table in MODEL_TABLES})


def quarantine_events(spark: SparkSession, source_dir: str, lake: str) -> DataFrame:
    """Set raw events that break a quality rule aside in a table of their own, in place of the one before."""
    ensure_settings(spark)
    path = layer_path(lake, "quarantine", "events")
    sources = {name: read_table(spark, source_dir, name) for name in ("chartevents", "labevents")}
    write_layer(quality.broken_events(sources, read_table(spark, source_dir, "itemid_to_variable_map")), path)
    return read_layer(spark, path)


def meld_score_backfill(spark: SparkSession, source_dir: str, lake: str, first: dt.date, last: dt.date,
                        params: RunParams = RunParams()) -> DataFrame:
    """Score every night from `first` to `last` as its run would have, in a table that keeps all nights.

    Nights that are in the table already are replaced and all others stay. Each night also has one row without a
    patient, so that a night on which nobody is scored any more is replaced as well.
    """
    tables = ClinicalTables(spark, source_dir, params)
    scores = backfill.scores_by_night(tables.bronze_lab, first, last, params.items)
    nights = spark.range(1).select(F.explode(F.sequence(date_literal(first), date_literal(last))).alias("run_date"))
    path = layer_path(lake, "history", "meld_scores_by_night")
    (scores.unionByName(nights, allowMissingColumns=True).hint("rebalance", "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    return read_layer(spark, path, scores.schema).where("patient_id IS NOT NULL").select(*scores.columns)


def published_entries(lake: str) -> list[tuple[str, str, str]]:
    """(namespace, table, path) of every layer and model table."""
    entries = [("bronze", n.removeprefix("bronze_"), layer_path(lake, "bronze", n)) for n in BRONZE_TABLES]
    entries += [("silver", n.removeprefix("silver_"), layer_path(lake, "silver", n)) for n in SILVER_TABLES]
    entries += [("gold", n.removeprefix("gold_"), layer_path(lake, "gold", n)) for n in GOLD_TABLES]
    entries += [("model", n, layer_path(lake, "model", n)) for n in MODEL_TABLES]
    return entries


def publish_tables(spark: SparkSession, lake: str) -> DataFrame:
    """Register every written table as namespace.table; counts are taken by querying the names."""
    return publish(spark, published_entries(lake), f"{lake.rstrip('/')}/catalog")


def _run_key(params: RunParams) -> str:
    return f"run_ts={params.run_ts:%Y%m%dT%H%M%S}/as_of={params.as_of:%Y%m%d}"


def _run_inputs(spark: SparkSession, source_dir: str, params: RunParams, fmt: str) -> str:
    """Names a run by its parameters and the files it reads, with their sizes and times."""
    names = ("chartevents", "labevents", "itemid_to_variable_map", "admissions")
    files = (spark.read.format("binaryFile").load([f"{source_dir.rstrip('/')}/{n}.{fmt}" for n in names])
             .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())
    return f"{_run_key(params)} {files[0]} {files[1]}"


def daily_refresh(spark: SparkSession, source_dir: str, lake: str,
                  params: RunParams = RunParams(), fmt: str = "parquet") -> DataFrame:
    """Bronze, silver, gold, export and model refresh in order, restartable after a stop.

    All runs share one set of tables, so one marker says whose they are: the run (its parameters and input
    files) and how many steps it has finished.  A rerun goes on after those; another run, changed input
    or a missing output table starts over from there.  Every step overwrites whole tables, so a redone step
    never duplicates rows.  The quality gates of the raw inputs are stored with the run; a failed gate does not stop it.
    """
    ensure_settings(spark)
    ledger = f"{lake.rstrip('/')}/_runs/{_run_key(params)}"
    export_dir = f"{lake.rstrip('/')}/export"
    steps = [
        ("quality_gates", [f"{ledger}/quality_gates"], lambda: write_layer(
            quality.quality_gates({"chartevents": read_table(spark, source_dir, "chartevents", fmt),
                                   "labevents": read_table(spark, source_dir, "labevents", fmt)},
                                  read_table(spark, source_dir, "itemid_to_variable_map", fmt)),
            f"{ledger}/quality_gates")),
        ("bronze", [layer_path(lake, "bronze", n) for n in BRONZE_TABLES],
         lambda: bronze_etl(spark, source_dir, lake, params, fmt)),
        ("silver", [layer_path(lake, "silver", n) for n in SILVER_TABLES],
         lambda: silver_etl(spark, lake, params)),
        ("gold", [layer_path(lake, "gold", n) for n in GOLD_TABLES],
         lambda: gold_etl(spark, lake, params)),
        ("export", [], lambda: gold_export(spark, lake)),
        ("model", [layer_path(lake, "model", n) for n in MODEL_TABLES],
         lambda: semantic_model_refresh(spark, source_dir, lake, params, fmt)),
    ]
    marker, own = f"{lake.rstrip('/')}/_runs/progress", _run_inputs(spark, source_dir, params, fmt)
    last = read_layer(spark, marker).first() if exists(spark, marker) else None
    done = last["steps"] if last and last["run"] == own else 0

    def note(steps_done: int) -> None:
        write_layer(spark.range(1).select(F.lit(own).alias("run"), F.lit(steps_done).alias("steps")), marker)

    for i, (name, outputs, run) in enumerate(steps):
        stored = all(exists(spark, p) for p in outputs) and (
            name != "export" or all(exists(spark, f"{export_dir}/{n}", "text") for n in GOLD_TABLES))
        if i < done and stored:
            continue
        done = i
        note(i)
        run()
        note(i + 1)

    parts = [row_counts(spark, [(n, layer_path(lake, "bronze", n)) for n in BRONZE_TABLES],
                        extra={"layer": "bronze"}),
             row_counts(spark, [(n, layer_path(lake, "silver", n)) for n in SILVER_TABLES],
                        extra={"layer": "silver"}),
             row_counts(spark, [(n, layer_path(lake, "gold", n)) for n in GOLD_TABLES],
                        extra={"layer": "gold"}),
             layer_manifest(spark, f"{lake.rstrip('/')}/export")
             .filter(F.col("table_name").isin(*GOLD_TABLES))
             .select(F.lit("export").alias("layer"), "table_name",
                     (F.col("n_lines") - 1).cast("bigint").alias("n_rows")),
             row_counts(spark, [(n, layer_path(lake, "model", n)) for n in MODEL_TABLES],
                        extra={"layer": "model"})]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", "n_rows")


def stored_quality_gates(spark: SparkSession, lake: str, params: RunParams = RunParams()) -> DataFrame:
    """The quality gate rows kept with a daily run."""
    return read_layer(spark, f"{lake.rstrip('/')}/_runs/{_run_key(params)}/quality_gates")


# Equivalent SQL (DuckDB) of what the jobs report: the row counts of the tables they write.
def _count_rows(pairs: tuple[tuple[str, str], ...], extra: str = "") -> str:
    return "\nUNION ALL ".join(
        f"SELECT {extra}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {cte}"
        for name, cte in pairs)


_BRONZE_SQL_PAIRS = (("bronze_chartevent", "bronze_chart"), ("bronze_labevent", "bronze_lab"),
                     ("bronze_itemid_mapping", "itemid_to_variable_map"))
_SILVER_SQL_PAIRS = (("silver_combined_measurements", "combined"), ("silver_patient_summary", "patient_summary"),
                     ("silver_daily_summary", "daily_summary"))
_GOLD_SQL_PAIRS = (("gold_meld_scores", "gold_meld"), ("gold_risk_stratification", "stratification"),
                   ("gold_patient_profiles", "profiles"), ("gold_clinical_decision_support", "decision_support"),
                   ("gold_summary_statistics", "summary_statistics"))
_MODEL_SQL_PAIRS = (("patients", "patients"), ("meld_scores", "meld_history"), ("lab_results", "lab_results"),
                    ("clinical_indicators", "clinical_indicators"), ("risk_assessment", "risk_assessment"))
_ALL_CTES = ("bronze_chart", "bronze_lab", "combined", "patient_summary", "daily_summary", "gold_meld",
             "stratification", "profiles", "decision_support", "summary_statistics", "patients",
             "meld_history", "lab_results", "clinical_indicators", "risk_assessment")

BRONZE_ETL_SQL = sqltext.statement(_count_rows(_BRONZE_SQL_PAIRS), "bronze_chart", "bronze_lab")
SILVER_ETL_SQL = sqltext.statement(_count_rows(_SILVER_SQL_PAIRS), "combined", "patient_summary", "daily_summary")
GOLD_ETL_SQL = sqltext.statement(_count_rows(_GOLD_SQL_PAIRS), "gold_meld", "stratification", "profiles",
                                 "decision_support", "summary_statistics")
SEMANTIC_MODEL_REFRESH_SQL = sqltext.statement("\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(DISTINCT subject_id) AS BIGINT) AS n_subjects FROM {cte}"
    for name, cte in _MODEL_SQL_PAIRS), *_ALL_CTES)
DAILY_REFRESH_SQL = sqltext.statement("\nUNION ALL ".join([
    _count_rows(_BRONZE_SQL_PAIRS, "'bronze' AS layer, "), _count_rows(_SILVER_SQL_PAIRS, "'silver' AS layer, "),
    _count_rows(_GOLD_SQL_PAIRS, "'gold' AS layer, "), _count_rows(_GOLD_SQL_PAIRS, "'export' AS layer, "),
    _count_rows(_MODEL_SQL_PAIRS, "'model' AS layer, ")]), *_ALL_CTES)
MODEL_EXTRACT_SQL = sqltext.statement("""
WITH chosen AS (
  SELECT subject_id FROM patients WHERE icu_severity = 'Severe'
  INTERSECT SELECT subject_id FROM clinical_indicators WHERE clinical_complexity = 'High'
  INTERSECT SELECT subject_id FROM risk_assessment WHERE risk_trend = 'Deteriorating')
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT subject_id) AS BIGINT) "
    f"AS n_subjects FROM {cte} WHERE subject_id IN (SELECT subject_id FROM chosen)"
    for name, cte in _MODEL_SQL_PAIRS), *_ALL_CTES)
PUBLISH_TABLES_SQL = sqltext.statement("\nUNION ALL ".join(
    f"SELECT '{ns}' AS namespace, '{table}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {cte}"
    for ns, pairs in (("bronze", _BRONZE_SQL_PAIRS), ("silver", _SILVER_SQL_PAIRS), ("gold", _GOLD_SQL_PAIRS),
                      ("model", _MODEL_SQL_PAIRS))
    for name, cte in pairs
    for table in [name if ns == "model" else name.split("_", 1)[1]]), *_ALL_CTES)

# Header lines of the exported gold tables, the columns in order.
EXPORT_HEADERS = {
    "gold_meld_scores": "patient_id,meld_score,bilirubin,inr,creatinine,sodium,risk_category,risk_score,"
                        "score_date,etl_timestamp",
    "gold_risk_stratification": "patient_id,unique_measurements,total_measurements,avg_quality_score,"
                                "first_measurement_date,last_measurement_date,measurement_days,"
                                "measurement_frequency,patient_risk_score,meld_score,bilirubin,inr,"
                                "creatinine,sodium,risk_category,risk_score,score_date,overall_risk_score,"
                                "risk_tier,monitoring_frequency,etl_timestamp",
    "gold_summary_statistics": "date,unique_measurements,total_patients,avg_value,std_value,etl_timestamp",
    "gold_clinical_decision_support": "patient_id,itemid,item_name,date,hour,avg_value,max_value,min_value,"
                                      "measurement_count,avg_quality_score,data_type,risk_level,trend,"
                                      "etl_timestamp,meld_score,risk_category,risk_score,score_date,"
                                      "alert_level,recommended_action,priority_score",
}
EXPORT_HEADERS["gold_patient_profiles"] = (EXPORT_HEADERS["gold_risk_stratification"]
                                           + ",age_group,care_complexity,stability_score")
GOLD_EXPORT_SQL = sqltext.statement("\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, '{EXPORT_HEADERS[name]}' AS header "
    f"FROM {cte}" for name, cte in _GOLD_SQL_PAIRS), *_ALL_CTES[:10])
LAYER_MANIFEST_SQL = sqltext.statement("\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) + 1 AS BIGINT) AS n_lines, '{EXPORT_HEADERS[name]}' AS header "
    f"FROM {cte}" for name, cte in _GOLD_SQL_PAIRS), *_ALL_CTES[:10])
