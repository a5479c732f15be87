"""Queries get more tasks as tables grow, however few parts the session cuts a shuffle into."""

import pytest

from careflow import api, schemas

PARTS = 2


@pytest.fixture(scope="module")
def source(spark, scratch):
    """A source folder with four lab results and a reading of each of 5000 patients, made up for the test."""
    folder = f"{scratch}/task_sizes"
    rows = spark.range(25_000).selectExpr(
        "'P' || (10000000 + id div 5) AS patient_id", "810000 + id % 5 AS itemid", "'item ' || id % 5 AS item_name",
        "'1.5' AS value", "1.5D AS valuenum", "'2025-01-02 03:04:05' AS charttime", "'2025-01-02 03:05:00' AS storetime",
        "'x' AS caregiver_id", "0 AS warning", "0 AS error", "'Final' AS resultstatus", "'x' AS specimen_id",
        "'N' AS flag", "'STAT' AS priority")
    for name, chosen in (("chartevents", "itemid = 810000"), ("labevents", "itemid > 810000")):
        schema = schemas.RAW[name]
        (rows.where(chosen).select(*[rows[f.name].cast(f.dataType) for f in schema]).coalesce(1)
         .write.parquet(f"{folder}/{name}.parquet"))
    stays = spark.range(5000).selectExpr(
        "id AS hadm_id", "10000000 + id AS subject_id", "1 AS hospital_id", "timestamp'2025-01-01' AS admission_date",
        "timestamp'2025-01-05' AS discharge_date", "50 AS age", "'F' AS gender", "'URGENT' AS admission_type")
    stays.select(*[stays[f.name].cast(f.dataType) for f in schemas.RAW["admissions"]]).coalesce(1).write.parquet(
        f"{folder}/admissions.parquet")
    items = spark.createDataFrame([], schemas.RAW["itemid_to_variable_map"])
    items.write.parquet(f"{folder}/itemid_to_variable_map.parquet")
    return folder


@pytest.mark.parametrize("name", ["patient_summary", "risk_stratification", "gold_quality_report", "patient_overview",
                                  "clinical_indicators", "semantic_model_refresh"])
def test_tasks_outnumber_the_parts_of_the_session(spark, source, name):
    session, context = spark.newSession(), spark.sparkContext
    for key, value in {"spark.sql.shuffle.partitions": PARTS,
                       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                       "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                       "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                       "careflow.lake.root": f"{source}/lake"}.items():
        session.conf.set(key, value)
    context.setJobGroup(f"task sizes {name}", name)
    try:
        getattr(api, name)(session, source).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(f"task sizes {name}")
              for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) > 2 * PARTS
