"""Keyed upserts into versioned Parquet snapshots.

A keyed table lives in ``<path>/v<NNNNNNNNNN>`` folders, one per applied
batch. Merging a batch reads the latest committed snapshot, unions the
batch, keeps one row per key (the greatest by an ordering struct stored with
the row) and writes the next snapshot. Because the winner is a maximum, a
merge is idempotent and order-independent: replaying a batch (after a crash,
or on purpose) changes nothing, and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.sources.files import is_committed, list_children, replace_parquet

ORDER_COLUMN = "_order"


def _version_name(version: int) -> str:
    return f"v{version:010d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_children(spark, path):
        if name.startswith("v") and name[1:].isdigit() and is_committed(spark, f"{path}/{name}"):
            out.append(int(name[1:]))
    return sorted(out)


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest committed snapshot (below version ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{_version_name(versions[-1])}")


def merge_snapshot(updates: DataFrame, path: str, key: list[str], version: int | None = None,
                   derived: list[Column] | None = None) -> DataFrame:
    """Merge ``updates`` (which carry an ``_order`` struct) into the keyed table at ``path``.

    Each key keeps the row with the greatest ``_order``: matched keys are
    updated only by a greater row, new keys are inserted. The new snapshot is
    written as ``version`` (next free one by default) and returned.

    ``derived`` columns follow from ``_order`` alone. They are made for the winning rows as these are
    written, so no merge has to shuffle them.
    """
    spark = updates.sparkSession
    if version is None:
        existing = committed_versions(spark, path)
        version = (existing[-1] + 1) if existing else 1
    base = read_snapshot(spark, path, before=version)
    if base is not None and derived:
        base = base.select(*updates.columns)
    combined = updates if base is None else base.unionByName(updates)
    values = [c for c in combined.columns if c not in key and c != ORDER_COLUMN]
    best = combined.groupBy(*key).agg(F.max(F.struct(ORDER_COLUMN, *values)).alias("_w"))
    merged = best.select(*key, F.col(f"_w.{ORDER_COLUMN}").alias(ORDER_COLUMN),
                         *[F.col(f"_w.`{c}`").alias(c) for c in values])
    if derived:
        merged = merged.select("*", *derived)
    target = f"{path}/{_version_name(version)}"
    replace_parquet(merged, target)
    return spark.read.parquet(target)


def current_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's rows without the ordering column."""
    snap = read_snapshot(spark, path)
    return None if snap is None else snap.drop(ORDER_COLUMN)
