"""Command line: run the live pipeline until one of its queries ends.

    python -m runlytics.streaming ROOT --brokers HOST:PORT [--training DATA_DIR]
    python -m runlytics.streaming ROOT --topics PATH [--training DATA_DIR]

``ROOT`` keeps the checkpoints and tables, so a later start resumes there. Topics come from
Kafka, or from the folder that the intake query writes. The model is the one kept by the last
retraining on ``DATA_DIR``, or else the newest one trained there; without one, the expected heart rate is the observed one and nothing is flagged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from runlytics.context import STREAMING_CONF, configure
from runlytics.plans.model import live_model
from runlytics.streaming import jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="runlytics.streaming")
    parser.add_argument("root")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers")
    source.add_argument("--topics")
    parser.add_argument("--training")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("runlytics-live")
    spark = configure(builder, STREAMING_CONF).getOrCreate()
    if args.brokers:
        sources = jobs.PipelineSources.from_kafka(spark, args.brokers)
    else:
        sources = jobs.PipelineSources.from_intake_output(spark, args.topics)
    fitted = live_model(spark, args.training) if args.training else None
    model, folder = (fitted.model, fitted.path) if fitted else (None, None)
    jobs.run_until_any_ends(jobs.start_pipeline(sources, jobs.StreamPaths(args.root), model, folder))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
