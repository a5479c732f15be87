"""Settings that jobs give a session."""

from pyspark.sql import functions as F

from careflow.operators import silver
from careflow.session import TASK_SIZE_CONF, ensure_settings


def _hourly_tasks(session):
    """How many tasks group a million readings of as many patients."""
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    rows = session.range(1_000_000).selectExpr(
        "'chart' AS data_type", "uuid() AS patient_id", "1L AS itemid", "'x' AS item_name", "current_date() AS measurement_date",
        "1 AS measurement_hour", "rand() AS valuenum", "1.0D AS data_quality_score")
    return silver.hourly_rollup(rows).select(F.spark_partition_id()).distinct().count()


def test_a_growing_table_gets_more_tasks_instead_of_larger_ones(spark):
    session = spark.newSession()
    before = _hourly_tasks(session)
    ensure_settings(session)
    assert _hourly_tasks(session) >= 4 * before


def test_a_session_keeps_its_own_task_size(spark):
    session = spark.newSession()
    own = dict.fromkeys(TASK_SIZE_CONF, "3m")
    for key, value in own.items():
        session.conf.set(key, value)
    ensure_settings(session)
    assert {key: session.conf.get(key) for key in own} == own
