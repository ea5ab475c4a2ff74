"""Table and stream readers, and the sinks that write revision logs, feeds and history."""
