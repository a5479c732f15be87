"""The streams: equal to batch after all input, restart from the checkpoint, late files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from careflow import api
from careflow.streaming.meld_stream import run_meld_scores
from careflow.streaming.monitoring import run_patient_monitoring
from tests.frames import normalise_rows, close


def _same(a, b):
    left, right = normalise_rows(a.collect()), normalise_rows(b.collect())
    return len(left) == len(right) and all(close(x, y) for x, y in zip(left, right))


@pytest.fixture(scope="module")
def split_source(spark, small_dir, scratch):
    """A source folder whose event tables arrive as two files each: early and late charttimes.

    The second file of each table is kept aside, to arrive after the first run.
    """
    src, later = f"{scratch}/stream_src", f"{scratch}/stream_later"
    os.makedirs(src)
    os.makedirs(later)
    for t in ("chartevents", "labevents"):
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        late = F.col("charttime") >= "2025-03-01"
        for part, cond, folder in (("a", ~late | F.col("charttime").isNull(), src), ("b", late, later)):
            tmp = f"{scratch}/tmp_{t}_{part}"
            df.filter(cond).coalesce(1).write.mode("overwrite").parquet(tmp)
            f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
            shutil.copy(f"{tmp}/{f}", f"{folder}/{t}_{part}.parquet")
    return src, later


def _batch_monitoring(spark, small_dir):
    cds = api.clinical_decision_support(spark, small_dir).filter(F.col("date").isNotNull())
    return cds.select(
        "data_type", "patient_id", "itemid", "item_name",
        F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"),
                                   F.format_string("%02d:00:00", "hour"))).alias("window_start"),
        "avg_value", "max_value", "min_value", "measurement_count", "avg_quality_score",
        "risk_level", "trend", "alert_level", "recommended_action", "priority_score")


def test_monitoring_restart_and_late_rows(spark, small_dir, split_source, scratch):
    src, later = split_source
    work = f"{scratch}/monitor_work"
    run_patient_monitoring(spark, src, work).count()
    for f in os.listdir(later):
        shutil.copy(f"{later}/{f}", f"{src}/{f}")
    resumed = run_patient_monitoring(spark, src, work)
    assert _same(resumed, _batch_monitoring(spark, small_dir))
    again = run_patient_monitoring(spark, src, work)
    assert _same(again, resumed)


def test_meld_stream_equals_gold(spark, small_dir, split_source, scratch):
    src, _ = split_source
    work = f"{scratch}/meld_work"
    scores = run_meld_scores(spark, src, work)
    gold = api.gold_meld_scores(spark, small_dir)
    cols = ["patient_id", "bilirubin", "inr", "creatinine", "meld_score", "risk_category"]
    assert _same(scores.select(*cols), gold.select(*cols))


def test_registered_streams_run(spark, small_dir):
    assert api.stream_meld_scores(spark, small_dir).count() == api.gold_meld_scores(spark, small_dir).count()


@pytest.fixture(scope="module")
def folder_source(spark, small_dir, scratch):
    """A source whose event tables are folders of several files each."""
    src = f"{scratch}/stream_folders"
    for t in ("chartevents", "labevents"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").repartition(3).write.parquet(f"{src}/{t}.parquet")
    return src


def test_alerts_of_tables_stored_as_folders(spark, small_dir, folder_source):
    expected = _batch_monitoring(spark, small_dir).where("alert_level <> 'Normal'")
    assert _same(api.stream_alerts(spark, folder_source), expected)


def test_scores_of_tables_stored_as_folders(spark, small_dir, folder_source):
    cols = ["patient_id", "bilirubin", "inr", "creatinine", "meld_score", "risk_category"]
    assert _same(api.stream_meld_scores(spark, folder_source).select(*cols),
                 api.gold_meld_scores(spark, small_dir).select(*cols))


def test_windows_of_tables_stored_as_folders(spark, small_dir, folder_source):
    assert _same(api.stream_patient_monitoring(spark, folder_source), _batch_monitoring(spark, small_dir))


def test_many_micro_batches_equal_batch(spark, small_dir, split_source, scratch):
    src, later = split_source
    folder = f"{scratch}/stream_many"
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(src):
        shutil.copy(f"{src}/{f}", f"{folder}/{f}")
    for f in os.listdir(later):
        shutil.copy(f"{later}/{f}", f"{folder}/{f}")
    work = f"{scratch}/many_work"
    out = run_patient_monitoring(spark, folder, work, max_files_per_trigger=1)
    epochs = [d for d in os.listdir(f"{work}/sink") if d.startswith("epoch=")]
    assert len(epochs) >= 2
    assert _same(out, _batch_monitoring(spark, small_dir))


@pytest.fixture(scope="module")
def hashed_source(spark, small_dir, scratch):
    """Event files split by row hash, so both halves hold rows of the same hourly windows."""
    first, second = f"{scratch}/hash_first", f"{scratch}/hash_second"
    os.makedirs(first)
    os.makedirs(second)
    for t in ("chartevents", "labevents"):
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        h = F.pmod(F.xxhash64(*df.columns), F.lit(2))
        for part, folder in ((1, first), (0, second)):
            tmp = f"{scratch}/hash_{t}_{part}"
            df.filter(h == part).coalesce(1).write.mode("overwrite").parquet(tmp)
            f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
            shutil.copy(f"{tmp}/{f}", f"{folder}/{t}_{part}.parquet")
    return first, second


def test_late_rows_update_their_windows(spark, small_dir, hashed_source, scratch):
    first, second = hashed_source
    folder, work = f"{scratch}/hash_stream", f"{scratch}/hash_work"
    os.makedirs(folder)
    for f in os.listdir(first):
        shutil.copy(f"{first}/{f}", f"{folder}/{f}")
    partial = run_patient_monitoring(spark, folder, work)
    assert not _same(partial, _batch_monitoring(spark, small_dir))
    for f in os.listdir(second):
        shutil.copy(f"{second}/{f}", f"{folder}/{f}")
    assert _same(run_patient_monitoring(spark, folder, work), _batch_monitoring(spark, small_dir))


def test_meld_stream_resumes_from_checkpoint(spark, small_dir, hashed_source, scratch):
    first, second = hashed_source
    folder, work = f"{scratch}/hash_meld", f"{scratch}/hash_meld_work"
    os.makedirs(folder)
    for f in os.listdir(first):
        shutil.copy(f"{first}/{f}", f"{folder}/{f}")
    run_meld_scores(spark, folder, work).count()
    for f in os.listdir(second):
        shutil.copy(f"{second}/{f}", f"{folder}/{f}")
    cols = ["patient_id", "bilirubin", "inr", "creatinine", "meld_score", "risk_category"]
    assert _same(run_meld_scores(spark, folder, work).select(*cols),
                 api.gold_meld_scores(spark, small_dir).select(*cols))


def test_continuous_score_stream(spark, small_dir, hashed_source, scratch):
    from careflow.streaming.meld_stream import score_state, start_meld_scores
    first, second = hashed_source
    folder, work = f"{scratch}/live_meld", f"{scratch}/live_meld_work"
    os.makedirs(folder)
    for f in os.listdir(first):
        shutil.copy(f"{first}/{f}", f"{folder}/{f}")
    query = start_meld_scores(spark, folder, work, processing_time="1 second")
    try:
        query.processAllAvailable()
        for f in os.listdir(second):
            shutil.copy(f"{second}/{f}", f"{folder}/{f}")
        query.processAllAvailable()
    finally:
        query.stop()
    cols = ["patient_id", "bilirubin", "inr", "creatinine", "meld_score", "risk_category"]
    assert _same(score_state(spark, work).select(*cols), api.gold_meld_scores(spark, small_dir).select(*cols))
