"""Command line: run the operational jobs with spark-submit or ``python -m loanlake``.

    python -m loanlake transform --data /data/raw --out /data/staged
    python -m loanlake transform --loans-csv /raw/loans.csv --demographics-json /raw/cities.json --out /data/staged
    python -m loanlake reset --database loan_warehouse
    python -m loanlake load --data /data/raw --out /data/staged --database loan_warehouse
    python -m loanlake quality --data /data/raw --out /data/quality

``transform`` splits the loan extract into six Parquet tables and writes the
state CSV; ``reset`` drops and recreates the seven warehouse tables; ``load``
runs the transform and loads all seven tables after validating their keys,
with ``--append`` in addition to what is loaded. Both take either a folder of
Parquet tables or the raw CSV and JSON files;
``quality`` writes the whole-table quality reports as Parquet.
"""

from __future__ import annotations

import argparse

from loanlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanlake")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("transform", help="split the extract and roll up the states")
    r = sub.add_parser("reset", help="drop and recreate the warehouse tables")
    r.add_argument("--database", default="loan_warehouse")
    r.add_argument("--location", default=None)
    ld = sub.add_parser("load", help="transform, then load the warehouse tables")
    ld.add_argument("--database", default="loan_warehouse")
    ld.add_argument("--append", action="store_true", help="keep the rows loaded earlier")
    for command in (t, ld):
        command.add_argument("--data", help="folder with the raw tables as Parquet")
        command.add_argument("--loans-csv", help="header CSV file or folder with the loan extract")
        command.add_argument("--demographics-json", help="JSON file or folder with the city records")
        command.add_argument("--out", required=True)
    q = sub.add_parser("quality", help="write the quality reports")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command in ("transform", "load") and not (args.data or args.loans_csv and args.demographics_json):
        parser.error("give --data, or both --loans-csv and --demographics-json")

    spark = build_session(app_name=f"loanlake-{args.command}")
    from loanlake.plans import quality, transform, warehouse
    from loanlake.sources.files import replace_parquet
    if args.command in ("transform", "load"):
        outputs = transform.run_transform(spark, args.data, args.out) if args.data else \
            transform.run_transform_files(spark, args.loans_csv, args.demographics_json, args.out)
    if args.command == "transform":
        outputs.show(truncate=False)
    elif args.command == "reset":
        warehouse.reset_warehouse(spark, args.database, args.location)
        warehouse.describe_tables(spark, args.database).show(200, truncate=False)
    elif args.command == "load":
        warehouse.load_root(spark, args.out, args.database, args.append).show(truncate=False)
    elif args.command == "quality":
        reports = {
            "check_keys": quality.check_keys, "check_date_formats": quality.check_date_formats,
            "check_term_values": quality.check_term_values, "check_column_group": quality.check_column_group,
            "check_sparse_groups": quality.check_sparse_groups, "column_null_profile": quality.column_null_profile,
            "duplicate_raw_rows": quality.duplicate_raw_rows, "conflicting_ids": quality.conflicting_ids,
            "zip_state_conflicts": quality.zip_state_conflicts,
            "joint_field_consistency": quality.joint_field_consistency,
            "funded_amount_violations": quality.funded_amount_violations,
            "installment_consistency": quality.installment_consistency,
            "url_id_mismatch": quality.url_id_mismatch, "state_code_coverage": quality.state_code_coverage,
        }
        for name, job in reports.items():
            replace_parquet(job(spark, args.data), f"{args.out}/{name}")
            print(f"wrote {args.out}/{name}")
    spark.stop()


if __name__ == "__main__":
    main()
