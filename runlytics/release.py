"""Command line: release an expected-heart-rate model from CSV files, and validate it later.

    python -m runlytics.release train PATH [--conf KEY=VALUE ...]
    python -m runlytics.release validate PATH [--conf KEY=VALUE ...]

``PATH`` holds past runs as CSV with a header. Both print one line of JSON. Validation runs in an
application of its own, finds the newest release for the files and trains nothing. Models are
kept where ``spark.runlytics.models`` or ``spark.checkpoint.dir`` says.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from runlytics.context import configure
from runlytics.plans.model import release_from_csv, validate_release

STEPS = {"train": release_from_csv, "validate": validate_release}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="runlytics.release")
    parser.add_argument("step", choices=STEPS)
    parser.add_argument("path")
    parser.add_argument("--conf", action="append", default=[])
    args = parser.parse_args(argv)
    builder = configure(SparkSession.builder.appName(f"runlytics-release-{args.step}"))
    spark = configure(builder, dict(pair.split("=", 1) for pair in args.conf)).getOrCreate()
    try:
        print(json.dumps(STEPS[args.step](spark, args.path)), flush=True)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
