"""The command line runs the transform end to end."""

from __future__ import annotations

import subprocess
import sys

from loanlake.plans import transform
from loanlake.sources import tables
from loanlake.sources.files import current_set


def test_transform_command(sf_dir, work_dir):
    out = subprocess.run([sys.executable, "-m", "loanlake", "transform", "--data", sf_dir.replace("sf0.01", "sf0.001"),
                          "--out", f"{work_dir}/staged"], capture_output=True, text=True, timeout=600,
                         cwd=__file__.rsplit("/tests/", 1)[0])
    assert out.returncode == 0, out.stderr[-2000:]
    assert "state_demo" in out.stdout and "hardship" in out.stdout


def test_transform_from_raw_files_equals_the_parquet_input(spark, odd_dir, work_dir):
    raw = f"{work_dir}/raw"
    tables.loan_extract(spark, odd_dir).write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{raw}/loans")
    cities = tables.city_demo(spark, odd_dir).toJSON().collect()
    with open(f"{raw}/cities.json", "w") as document:
        document.write("[" + ",".join(cities) + "]")
    from_files = transform.run_transform_files(spark, f"{raw}/loans", f"{raw}/cities.json", f"{work_dir}/a").collect()
    counts = transform.run_transform(spark, odd_dir, f"{work_dir}/b").collect()
    assert {r["output_name"]: r["row_count"] for r in from_files} == {r["output_name"]: r["row_count"] for r in counts}
    for name in ("loans", "borrowers", "payment", "hardship"):
        a, b = (spark.read.parquet(f"{current_set(spark, f'{work_dir}/{side}')}/{name}").drop("loan_id", "borrower_id") for side in "ab")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
