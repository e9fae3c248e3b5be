"""snapsift: Spark jobs that clean, split, profile and index JSON Lines snapshots.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions plus a few end-to-end jobs.  Nothing runs at import time and no
session is created here: every job receives the caller's ``SparkSession``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "jobs"]
