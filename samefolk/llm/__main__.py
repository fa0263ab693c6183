"""Command-line interface for the built-in corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from samefolk.llm.queries import JOBS
from samefolk.runtime.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m samefolk.llm",
        description="\n".join(
            f"{name:22}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--result", required=True, help="a new Parquet folder for the rows"
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(args.job)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with scratch_scope(spark):
        jobs[args.job](spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
