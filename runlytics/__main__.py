"""Command line: run one named job over a data folder.

    python -m runlytics JOB DATA_DIR [--out PATH] [--show N]
    python -m runlytics --list

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from runlytics.context import configure, use_utc
from runlytics.plans import JOBS


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="runlytics")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job and a data folder are needed")
    builder = configure(SparkSession.builder.appName(f"runlytics-{args.job}"))
    spark = use_utc(builder.getOrCreate())
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
