"""Run one job from the command line.

    spark-submit --py-files churnwise.zip -m churnwise executive_dashboard /data/feeds
    python -m churnwise nightly_retention_run /data/feeds --output /data/out/features

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (or CSV with ``--format csv``) to a path that must not
exist yet.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnwise.plans import analytics, changes, generate, ingest, nightly, quality, streams
from churnwise.session import build_session

JOB_MODULES = (nightly, ingest, changes, quality, analytics, streams, generate)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``(spark, feeds_dir) -> DataFrame`` by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and list(getattr(fn, "__annotations__", {}))[:2] == ["spark", "feeds_dir"]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show or write its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="churnwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("feeds_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument(
        "--strict", action="store_true", help="fail when a check fails (jobs that take it)"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"churnwise-{args.job}")
    job = known[args.job]
    if args.strict:
        if "strict" not in job.__annotations__:
            parser.error(f"{args.job} has no strict mode")
        result = job(spark, args.feeds_dir, strict=True)
    else:
        result = job(spark, args.feeds_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
