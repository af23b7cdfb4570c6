"""Run one job from the command line.

    python -m civicdesk top_complaint_types /data/civicdesk
    python -m civicdesk initial_load /data/civicdesk --output /data/out/initial --format parquet
    python -m civicdesk --list

Without `--output` the first rows are printed. Jobs that write files need
`spark.checkpoint.dir` to name shared storage (pass it with `--conf`).
"""

from __future__ import annotations

import argparse
import inspect

from civicdesk import jobs
from civicdesk.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, value in vars(jobs).items()
        if inspect.isfunction(value) and not name.startswith("_") and value.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run one job."""
    parser = argparse.ArgumentParser(prog="civicdesk", description="Run a service-request job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:30s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0] if getattr(jobs, name).__doc__ else ''}")
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.folder:
        parser.error("the folder of input tables is required")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
