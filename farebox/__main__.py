"""Run one job from the command line.

    python -m farebox JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is a job name from ``farebox.plans`` (for example ``rush_hour`` or
``build_curated_trips``). The result is shown, or written as Parquet to
``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from farebox.session import build_session

JOB_MODULES = ("curation", "landing", "zones", "reports", "modeling", "monitoring")


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"farebox.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one trip-lake job.")
    parser.add_argument("job", help="job name from farebox.plans, e.g. rush_hour or build_curated_trips")
    parser.add_argument("data_dir", help="folder with trip_records, trip_records_prior, taxi_zones, ingest_requests")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from the environment")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
