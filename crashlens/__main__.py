"""Run one job from the command line and write its result.

    python -m crashlens --list
    python -m crashlens top_speeding_makes /data/crashes
    spark-submit --py-files crashlens.zip crashlens/__main__.py top_speeding_makes s3://crashes/raw \\
        --output s3://crashes/results/top_speeding_makes

Without ``--output`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import inspect

from crashlens import jobs
from crashlens.session import build_session, sizing_conf


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of ``crashlens.jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="crashlens", description="Run one crash-records job.")
    parser.add_argument("job", nargs="?", choices=sorted(registry), help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each crash table")
    parser.add_argument("--output", help="folder to write the result to (Parquet, replaced if present)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--input-bytes", type=int, help="size of the input, to set partition sizes for a large one")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = build_session(f"crashlens-{args.job}", extra_conf=sizing_conf(args.input_bytes) if args.input_bytes else None)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
