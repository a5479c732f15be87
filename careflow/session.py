"""Session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every careflow job expects: UTC for zoneless times, adaptive execution for runtime
# broadcast and skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# How much input a task takes at once. Grouping needs many times a task's compressed input as memory, so smaller
# tasks keep that need level while tables grow. A session's own choice comes first.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Into how many parts a shuffle is cut before small ones are joined up to the size above. A task never gets less than
# one part, so with few parts tasks would grow with the tables after all.
FIRST_PARTS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FIRST_PARTS = 400

LAKE_ROOT_CONF = "careflow.lake.root"


def build_session(master: str = "local[*]", app_name: str = "careflow",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**RECOMMENDED_CONF, "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_settings(spark: SparkSession) -> None:
    """Event times are zoneless and read as UTC; the size of tasks is bounded unless the session sets it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(FIRST_PARTS_CONF, None) in (None, str(FIRST_PARTS)):
        parts = max(FIRST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.conf.set(FIRST_PARTS_CONF, str(parts))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written layers: `careflow.lake.root`, else under `spark.checkpoint.dir`.

    A local-mode session with neither setting gets a fresh temporary folder, remembered in
    `careflow.lake.root`; a cluster session without a shared folder is an error.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/careflow"
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(LAKE_ROOT_CONF, local)
        return local
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or careflow.lake.root) on the session")


def source_tag(source_dir: str) -> str:
    """A stable folder name for the outputs derived from one source folder."""
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def work_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder for the outputs of job `name` over `source_dir`."""
    return f"{shared_root(spark)}/{source_tag(source_dir)}/{name}"
