"""Run one job from the command line.

    python -m bosun <job> <tables_dir> [--out PATH] [--show N]
    spark-submit --py-files bosun.zip bosun/__main__.py <job> <tables_dir> --out PATH

``<job>`` is any public function of ``bosun.jobs`` (``check_trip_overlap``,
``audit_integrity``, ``register_trips``, ...).  With ``--out`` the result is
written as Parquet to a new folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from bosun import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "apply_change"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bosun", description="Run a booking-data job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each booking table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bosun-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
