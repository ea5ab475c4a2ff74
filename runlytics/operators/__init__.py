"""DataFrame-to-DataFrame building blocks of the telemetry jobs."""
