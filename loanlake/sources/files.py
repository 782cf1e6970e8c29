"""Parquet sinks and small file-system queries.

Tables are replaced with Spark's overwrite mode: the write job's tasks put
their files in a hidden temporary folder and the job commit moves them into
place, so a stopped write never leaves half-written files among the visible
ones, and running the job again replaces whatever an earlier or stopped run
left. The library never deletes paths itself.

Tables that belong together are written as a set: each run fills a folder of
its own and writes a manifest last. Readers follow the newest manifest, so they
see either the whole old set or the whole new one, wherever a write stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job finished in ``path`` (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the Parquet folder ``path``, replacing earlier content as a whole."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path.rstrip("/"))
    return path


def new_set(spark: SparkSession, root: str) -> str:
    """Folder for the next set of tables under ``root``; readers ignore it until its manifest is written."""
    numbers = [int(name[1:11]) for name in _sets(spark, root)]
    return f"{root.rstrip('/')}/v{max(numbers, default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"


def _sets(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_children(spark, root) if name[:1] == "v" and name[1:11].isdigit() and name[11:12] == "-"]


def complete_set(summary: DataFrame, folder: str) -> DataFrame:
    """Write ``summary`` as the manifest of the set in ``folder``, which makes the set the current one."""
    return stage(summary, f"{folder}/manifest")


def current_set(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete set of tables under ``root``."""
    for name in reversed(_sets(spark, root)):
        folder = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, f"{folder}/manifest"):
            return folder
    raise FileNotFoundError(f"no complete set of tables under {root}")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the rows read back.

    Later reads see exactly the written rows, so values computed once (such as
    generated keys) stay fixed, and the lineage is cut at this point.
    """
    replace_parquet(df, path)
    return df.sparkSession.read.parquet(path)
