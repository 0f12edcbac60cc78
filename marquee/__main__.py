"""Command line: run one job over a source folder.

    python -m marquee marts.top_bottom_five /data/landing [--out /data/out/top_bottom_five] [--show 20]

The job is named by its module in ``marquee.jobs`` and its function. Without
``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from marquee.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under marquee.jobs, e.g. marts.top_bottom_five")
    parser.add_argument("source_dir", help="folder holding the landed tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marquee.jobs.{module_name}"), function_name)
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    result = job(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
