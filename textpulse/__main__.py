"""Run one job and store its result: ``python -m textpulse JOB DATA_DIR OUTPUT``.

JOB is the name of a job function in ``textpulse.plans`` or ``textpulse.streaming`` (see the
README's job catalogue); DATA_DIR holds the stored tables; OUTPUT is a new Parquet folder.
Merge and stream jobs take ``--folder``, where they keep their tables and progress: given again,
they go on from there. With ``--keep-running`` a stream job starts a micro-batch at every interval
until it is stopped; its tables in the folder are current after each one. Without it the job ends
once all input is read.
Under ``spark-submit`` the cluster's settings apply; set ``spark.checkpoint.dir`` to shared
storage for jobs that write intermediate tables or stream checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textpulse.plans import (alerts, articles, influence, ingest, lexicon, model, news, posts,
                             reactions, totals)
from textpulse.session import build_session
from textpulse.streaming import companies as stream_companies
from textpulse.streaming import news as stream_news
from textpulse.streaming import posts as stream_posts

JOB_MODULES = (posts, news, alerts, reactions, ingest, articles, lexicon, totals, model, influence,
               stream_posts, stream_news, stream_companies)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``, defined in one of the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m textpulse", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--folder", help="where the job keeps its tables and progress")
    parser.add_argument("--keep-running", action="store_true")
    parser.add_argument("--every", default="10 seconds", help="interval of micro-batches")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {"folder": args.folder, "every": args.every if args.keep_running else None}
    options = {name: value for name, value in options.items() if value is not None}
    flags = {"folder": "--folder", "every": "--keep-running"}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {flags[name]}")
    spark = build_session()
    job(spark, args.data_dir, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
