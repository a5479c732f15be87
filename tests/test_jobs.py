"""The nightly jobs: reruns, read-back counts, export laws, model checks, catalog and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow import api
from careflow.config import RunParams
from careflow.plans import jobs
from careflow.sources.layers import layer_path, read_layer, write_layer
from careflow.sources.raw import read_raw_csv


def _counts(df):
    return {r.table_name: r.n_rows for r in df.collect()}


@pytest.fixture(scope="module")
def lake(scratch, spark, small_dir):
    root = f"{scratch}/lake"
    jobs.bronze_etl(spark, small_dir, root).collect()
    jobs.silver_etl(spark, root).collect()
    jobs.gold_etl(spark, root).collect()
    return root


def test_bronze_rerun_is_identical(spark, small_dir, scratch):
    root = f"{scratch}/bronze_twice"
    first = _counts(jobs.bronze_etl(spark, small_dir, root))
    second = _counts(jobs.bronze_etl(spark, small_dir, root))
    assert first == second
    assert first["bronze_chartevent"] == api.bronze_chartevents(spark, small_dir).count()
    assert first["bronze_itemid_mapping"] == 16


def test_layer_laws(spark, small_dir, lake):
    gold = {n: read_layer(spark, layer_path(lake, "gold", n)).count() for n in jobs.GOLD_TABLES}
    silver = {n: read_layer(spark, layer_path(lake, "silver", n)).count() for n in jobs.SILVER_TABLES}
    assert gold["gold_risk_stratification"] == silver["silver_patient_summary"]
    assert gold["gold_patient_profiles"] == silver["silver_patient_summary"]
    assert gold["gold_clinical_decision_support"] == silver["silver_combined_measurements"]
    for n in jobs.GOLD_TABLES:
        cols = read_layer(spark, layer_path(lake, "gold", n)).columns
        assert cols.count("etl_timestamp") <= 1
    assert silver["silver_patient_summary"] == api.patient_summary(spark, small_dir).count()


def test_silver_rejects_mismatched_union(spark):
    from careflow.operators.silver import check_same_columns
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("x", 1)], "b string, a int")
    with pytest.raises(ValueError):
        check_same_columns(a, b)


def test_model_refresh_and_uniqueness(spark, small_dir, lake):
    out = {r.table_name: r for r in jobs.semantic_model_refresh(spark, small_dir, lake).collect()}
    assert set(out) == set(jobs.MODEL_TABLES)
    for name in jobs.ONE_PER_SUBJECT:
        assert out[name].n_rows == out[name].n_subjects
    assert out["patients"].n_rows == api.total_patients(spark, small_dir).first()[0]


def test_model_refresh_fails_on_repeated_subject(spark, scratch):
    path = f"{scratch}/dupes"
    spark.createDataFrame([(1,), (1,)], "subject_id long").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError):
        jobs._check_one_per_subject(spark, path, "patients")


def test_failed_model_refresh_keeps_the_tables_in_use(spark, small_dir, scratch, monkeypatch):
    lake = f"{scratch}/kept_model"
    jobs.bronze_etl(spark, small_dir, lake)
    path = layer_path(lake, "model", "patients")
    spark.createDataFrame([(7,)], "subject_id long").write.parquet(path)

    def refuse(*args):
        raise ValueError("repeated subject")
    monkeypatch.setattr(jobs, "_check_one_per_subject", refuse)
    with pytest.raises(ValueError):
        jobs.semantic_model_refresh(spark, small_dir, lake)
    assert [r.subject_id for r in spark.read.parquet(path).collect()] == [7]


def test_publish_tables(spark, small_dir, lake):
    jobs.semantic_model_refresh(spark, small_dir, lake).collect()
    out = {(r.namespace, r.table_name): r.n_rows for r in jobs.publish_tables(spark, lake).collect()}
    assert len(out) == 16
    assert out[("gold", "meld_scores")] == spark.sql("SELECT count(*) FROM gold.meld_scores").first()[0]
    assert out[("model", "meld_scores")] == read_layer(spark, layer_path(lake, "model", "meld_scores")).count()
    again = {(r.namespace, r.table_name): r.n_rows for r in jobs.publish_tables(spark, lake).collect()}
    assert again == out


def test_daily_refresh_restart(spark, small_dir, scratch, monkeypatch):
    clean = {(r.layer, r.table_name): r.n_rows
             for r in jobs.daily_refresh(spark, small_dir, f"{scratch}/clean").collect()}
    stopped = f"{scratch}/stopped"
    real_gold = jobs.gold_etl

    def stop(*args, **kwargs):
        raise RuntimeError("stopped during gold")

    monkeypatch.setattr(jobs, "gold_etl", stop)
    with pytest.raises(RuntimeError):
        jobs.daily_refresh(spark, small_dir, stopped)
    monkeypatch.setattr(jobs, "gold_etl", real_gold)
    resumed = {(r.layer, r.table_name): r.n_rows
               for r in jobs.daily_refresh(spark, small_dir, stopped).collect()}
    assert resumed == clean and len(clean) == 21
    gates = jobs.stored_quality_gates(spark, stopped)
    assert gates.count() == 6 and gates.filter(F.col("ratio").isNull()).count() == 0


def test_csv_inputs_round_trip(spark, small_dir, scratch):
    from careflow.operators.bronze import bronze_chartevents
    from careflow.sources.raw import read_raw_csv, read_table
    from careflow import schemas
    from tests.frames import normalise_rows

    src = f"{scratch}/csv_source"
    for name in ("chartevents", "labevents", "itemid_to_variable_map"):
        (read_table(spark, small_dir, name).write.mode("overwrite")
         .options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False).csv(f"{src}/{name}.csv"))
    from_csv = read_table(spark, src, "chartevents", "csv")
    assert from_csv.schema == schemas.CHARTEVENTS
    assert normalise_rows(bronze_chartevents(from_csv).collect()) == normalise_rows(
        bronze_chartevents(read_table(spark, small_dir, "chartevents")).collect())
    inferred = read_raw_csv(spark, f"{src}/itemid_to_variable_map.csv")
    assert inferred.count() == 16 and "normal_range" in inferred.columns
    lake = f"{scratch}/csv_lake"
    counts = _counts(jobs.bronze_etl(spark, src, lake, fmt="csv"))
    assert counts == _counts(jobs.bronze_etl(spark, small_dir, f"{scratch}/parquet_lake"))


def test_export_keeps_text_exact(spark, lake):
    jobs.gold_export(spark, lake).collect()
    stored = read_layer(spark, layer_path(lake, "gold", "gold_clinical_decision_support"))
    back = spark.read.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(
        f"{lake}/export/gold_clinical_decision_support")
    def names(df):
        return sorted(r[0] for r in df.select("item_name").distinct().collect() if r[0])

    assert names(back) == names(stored)


def test_export_fills_one_file_from_many_tasks(spark, scratch):
    session, context = spark.newSession(), spark.sparkContext
    lake, rows = f"{scratch}/shared export", session.range(4000).selectExpr(
        "id", "if(id % 7 = 0, null, 'a \"b\", ' || id) AS text", "timestamp'2025-01-02 03:04:05' AS etl_timestamp")
    empty, *filled = jobs.GOLD_TABLES
    rows.where("id < 0").write.parquet(layer_path(lake, "gold", empty))
    for name in filled:
        rows.repartition(8).write.parquet(layer_path(lake, "gold", name))
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.files.openCostInBytes", "4k")
    context.setJobGroup("export", "export")
    try:
        for _ in range(2):
            jobs.gold_export(session, lake)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup("export") for i in tracker.getJobInfo(job).stageIds]
    assert sum(stage.numTasks >= 8 for stage in stages if stage) >= 2 * len(filled)
    for name in jobs.GOLD_TABLES:
        path = f"{lake}/export/{name}"
        session.read.parquet(layer_path(lake, "gold", name)).coalesce(1).write.mode("overwrite").options(
            **jobs.CSV_OPTIONS).csv(f"{lake}/by_one_task")
        [(got, n_files), (expected, _)] = [
            (sorted(r.value for r in session.read.text(p).collect()), len(session.read.text(p).inputFiles()))
            for p in (path, f"{lake}/by_one_task")]
        assert n_files == 1 and got == expected and len(got) == (1 if name == empty else 4001)


def test_daily_refresh_redoes_a_step_whose_output_is_gone(spark, small_dir, scratch):
    lake = f"{scratch}/redo"
    first = {(r.layer, r.table_name): r.n_rows for r in jobs.daily_refresh(spark, small_dir, lake).collect()}
    # Simulate a lost gold table: its folder is renamed aside (it stays on disk, under another name).
    path = layer_path(lake, "gold", "gold_meld_scores")
    os.rename(path, path + "_aside")
    again = {(r.layer, r.table_name): r.n_rows for r in jobs.daily_refresh(spark, small_dir, lake).collect()}
    assert again == first


def test_daily_refresh_of_one_date_after_another(spark, small_dir, scratch, monkeypatch):
    first, second = RunParams(), RunParams(run_ts=dt.datetime(2025, 5, 2))
    lake, ran = f"{scratch}/two_dates", []
    for name in ("bronze_etl", "silver_etl", "gold_etl", "gold_export", "semantic_model_refresh"):
        monkeypatch.setattr(jobs, name, lambda *a, name=name: ran.append(name))
    monkeypatch.setattr(jobs, "exists", lambda spark, path, fmt="parquet": "progress" not in path or bool(ran))
    monkeypatch.setattr(jobs, "row_counts", lambda spark, *a, **k: spark.createDataFrame(
        [], "layer string, table_name string, n_rows long"))
    monkeypatch.setattr(jobs, "layer_manifest", lambda spark, *a: spark.createDataFrame(
        [], "table_name string, n_lines long, header string"))
    for params, steps in ((first, 5), (first, 0), (second, 5), (first, 5)):
        before = len(ran)
        jobs.daily_refresh(spark, small_dir, lake, params)
        assert len(ran) - before == steps


def test_raw_csv_keeps_quotes_and_commas(spark, scratch):
    rows = [(' a "b", c ', 1), ("x,y", 2)]
    write_layer(spark.createDataFrame(rows, "t string, n int"), f"{scratch}/quoted", fmt="csv")
    got = read_raw_csv(spark, f"{scratch}/quoted", T.StructType().add("t", T.StringType()).add("n", T.IntegerType()))
    assert sorted(map(tuple, got.collect())) == sorted(rows)
