"""The long-running Structured Streaming queries of the live pipeline."""
