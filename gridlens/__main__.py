"""Command-line runner: ``python -m gridlens JOB TABLES_DIR [--out PATH]``.

Runs one job over a data set folder and either shows its first rows or
writes the whole result to a new folder (Parquet or CSV).  ``--list`` names
the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from gridlens import jobs
from gridlens.session import local_session


def available_jobs() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gridlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. yearly_negative_price_event_summary")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--cores", default="*", help="local cores when no cluster session is configured")
    parser.add_argument("--store", help="load_market_store: the lasting store's folder")
    parser.add_argument("--start", help="load_market_store: first local time to load, e.g. 2025-10-01")
    parser.add_argument("--end", help="load_market_store: last local time to load")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return 0
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    if args.job != "load_market_store" and (args.store or args.start or args.end):
        parser.error("--store, --start and --end belong to load_market_store")
    options = {"store_dir": args.store, "start": args.start, "end": args.end} if args.job == "load_market_store" else {}
    spark = local_session(cores=args.cores)
    result = getattr(jobs, f"{args.job}_job")(spark, args.tables_dir, **options)
    if args.out:
        writer = result.write.option("header", True) if args.format == "csv" else result.write
        writer.format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
