"""Run one job from the command line.

    python -m salesyard JOB INPUT_DIR [--feed FEED_DIR] [--output PATH] [--show N]

JOB is a batch job of ``salesyard.plans.jobs`` (for example ``build_star_schema``
or ``orders_by_state``) or a streaming job of ``salesyard.streaming.jobs`` (which
also needs ``--feed``). The result is written as Parquet to ``--output`` or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesyard.plans import jobs as batch_jobs
from salesyard.streaming import jobs as stream_jobs


def _job(name: str):
    for module in (batch_jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return module, fn
    raise SystemExit(f"unknown job {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m salesyard", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, for example build_star_schema or orders_by_state")
    parser.add_argument("input_dir", help="folder holding the delivered tables as <name>.parquet")
    parser.add_argument("--feed", help="folder of delivered feed files, for streaming jobs")
    parser.add_argument("--output", help="write the result as Parquet to this path, which must be new")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salesyard {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    module, fn = _job(args.job)
    params = list(inspect.signature(fn).parameters)
    if module is stream_jobs:
        if not args.feed:
            raise SystemExit(f"{args.job} needs --feed")
        result = fn(spark, args.input_dir, args.feed) if "input_dir" in params else fn(spark, args.feed)
    else:
        result = fn(spark, args.input_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
