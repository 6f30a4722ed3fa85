"""Command line: ``python -m tunestar <command> --source DIR [options]``.

Commands:

* ``reset``   -- leave the warehouse namespace with five empty star tables
* ``load``    -- rebuild the star from the raw tables in ``--source``, or from
  the JSON trees ``song_data/`` and ``log_data/`` under ``--json-root``
* ``merge``   -- merge the raw tables in ``--source`` into the stored star
* ``report NAME`` -- run one job of :mod:`tunestar.jobs` and print its rows

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, warehouse location) are taken from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunestar", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["reset", "load", "merge", "report"])
    parser.add_argument("name", nargs="?", help="job name for 'report'")
    parser.add_argument("--source", help="folder with song_files and listen_log")
    parser.add_argument("--json-root", help="folder holding song_data/ and log_data/ JSON trees")
    parser.add_argument("--namespace", default="music")
    parser.add_argument("--rows", type=int, default=20, help="rows to print for 'report'")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")
    from pyspark.sql import SparkSession

    from tunestar import jobs
    from tunestar.plans.warehouse import Warehouse

    spark = SparkSession.builder.appName(f"tunestar-{args.command}").getOrCreate()
    if args.command == "reset":
        Warehouse(spark, args.namespace).reset()
        return 0
    if args.command == "load" and args.json_root:
        jobs.run_etl_from_json(spark, args.json_root, args.namespace).show()
        return 0
    if not args.source:
        parser.error("--source is required")
    if args.command == "load":
        jobs.run_etl(spark, args.source, args.namespace).show()
    elif args.command == "merge":
        jobs.incremental_load(spark, args.source, args.namespace).show()
    else:
        job = getattr(jobs, args.name or "", None)
        if job is None or not callable(job):
            parser.error(f"unknown job {args.name!r}")
        job(spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
