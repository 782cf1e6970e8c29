"""Warehouse reset and load: declared columns, refused loads, idempotent reloads, CSV state table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.plans import transform
from loanlake.sources import tables


def test_state_csv_round_trip_with_index_and_quotes(spark, sf_dir, work_dir):
    states = transform.state_demographics(spark, sf_dir)
    # Made-up state names with a comma and quotes, to check the CSV quoting.
    odd = states.withColumn("state_name", F.concat(F.col("state_name"), F.lit(', "North"')))
    path = f"{work_dir}/state_demo.csv"
    transform.export_state_csv(odd, path, with_index=True)
    back = transform.read_state_csv(spark, path)
    assert back.exceptAll(odd).count() == 0 and odd.exceptAll(back).count() == 0
    import glob
    parts = glob.glob(path.replace("file:", "") + "/part-*.csv")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0].split(",")[0] == "row_index" and lines[1].startswith("0,")
    keys = [(r["state_code"], r["state_name"]) for r in back.collect()]
    assert keys == sorted(keys)
