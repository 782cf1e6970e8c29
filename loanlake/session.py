"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.loanlake.work.dir"


def build_session(master: str | None = None, app_name: str = "loanlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling, and no web UI.
    On a cluster leave ``master`` as None so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The session's own setting is used; only when nothing is set (a bare test
    session) a folder under ``spark.sql.warehouse.dir`` is chosen and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Shared folder for staged tables and job outputs.

    ``spark.loanlake.work.dir`` when set, otherwise a folder beside the checkpoints,
    so every executor sees the same files.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/loanlake"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """A session that cuts files into the same parts on every scan.

    Spark chooses the size of parts by the number of cores at hand, which changes when executors come
    or go. Jobs that scan files twice and count on meeting the same parts read them through this session.
    """
    fixed = spark.newSession()
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.session.timeZone"):
        fixed.conf.set(key, spark.conf.get(key))
    fixed.conf.set("spark.sql.files.minPartitionNum", str(max(1, spark.sparkContext.defaultParallelism)))
    return fixed


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run the jobs inside with these session settings, then put back the earlier ones."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# The JVM never compiles a method of more than 8000 bytes. With this limit Spark splits the code for rows with
# many converted columns into shorter methods.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sql_over(spark: SparkSession, text: str, **frames):
    """Run SQL ``text`` in which ``{name}`` stands for the DataFrame passed as ``name``.

    Other braces in the text (such as regex repetition counts) are kept as written.
    """
    escaped = text.replace("{", "{{").replace("}", "}}")
    for name in frames:
        escaped = escaped.replace("{{" + name + "}}", "{" + name + "}")
    return spark.sql(escaped, **frames)
