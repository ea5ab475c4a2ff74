"""Running-telemetry analytics on Apache Spark.

The package turns raw GPS and biometric activity data into clean, named sessions, enriches
every point with weather and air quality, learns the expected heart rate with Spark ML, flags
momentary and sustained fatigue, and computes sliding-window efficiency, session summaries and
history trends for many athletes at once, in batch and as Structured Streaming jobs.

Layout:

- ``functions``: column expressions (event-time parsing, colour bands, distances).
- ``sources``: table readers and the sinks that write revision logs, feeds and history.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: the long-running Structured Streaming jobs.
"""

__version__ = "0.1.0"
