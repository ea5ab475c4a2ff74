"""Reference SQL (DuckDB dialect) that states what a job returns, for tests.

Each ``<job>.sql`` file beside the job's module reads the tables as views under their own
names and returns the job's rows in any order.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final table equals a batch job's result.
SAME_RESULT_AS = {
    "session_summary_stream": "session_summaries",
    "environment_state_stream": "current_environment",
}


def reference_sql() -> dict[str, str]:
    """Map each job name with a reference query to its SQL text."""
    folder = resources.files(__package__)
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    for job, same in SAME_RESULT_AS.items():
        out[job] = out[same]
    return out
