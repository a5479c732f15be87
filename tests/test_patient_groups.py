"""Tables cut down to a group of patients hold the same rows as the full ones."""

from pyspark.sql import functions as F

from careflow.plans import jobs
from careflow.tables import ClinicalTables
from tests.frames import normalise_rows, spark_rows

FILTERS = {"patients": "icu_severity = 'Severe'", "risk_assessment": "risk_trend = 'Deteriorating'"}
TABLES = {"patients": "patients", "meld_scores": "meld_history", "lab_results": "lab_results",
          "clinical_indicators": "clinical_indicators", "risk_assessment": "risk_assessment"}


def test_extract_holds_the_groups_rows_unchanged(spark, small_dir, scratch):
    full = ClinicalTables(spark, small_dir)
    severe = {r[0] for r in full.patients.where(FILTERS["patients"]).select("subject_id").collect()}
    worse = {r[0] for r in full.risk_assessment.where(FILTERS["risk_assessment"]).select("subject_id").collect()}
    lake = f"{scratch}/extract"
    spark.range(3).write.parquet(f"{lake}/model/patients")
    for _ in range(2):  # the second extract replaces the first
        counts = {r.table_name: (r.n_rows, r.n_subjects) for r in jobs.model_extract(spark, small_dir, lake, FILTERS).collect()}
    assert severe & worse and spark.read.parquet(f"{lake}/model/patients").count() == 3
    for name, attribute in TABLES.items():
        expected = getattr(full, attribute).where(F.col("subject_id").isin(*(severe & worse)))
        stored = spark.read.parquet(f"{lake}/extracts/extract/{name}")
        assert normalise_rows(spark_rows(stored)) == normalise_rows(spark_rows(expected))
        assert counts[name][0] == stored.count()


def test_group_without_members(spark, small_dir, scratch):
    nobody = {"patients": "false"}
    counts = jobs.model_extract(spark, small_dir, f"{scratch}/extract-none", nobody).collect()
    assert sorted(map(tuple, counts)) == sorted((name, 0, 0) for name in TABLES)
