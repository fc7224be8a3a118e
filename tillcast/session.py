"""SparkSession creation and recommended configuration for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For feature tables with 40+ columns, whole-stage codegen emits one huge method that the JVM
# JIT-compiles late or never. These operators run two to three times faster with separate methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "32"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression makes wide tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **WIDE_ROW_SETTINGS,
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName("tillcast")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


_ref_counts = Counter()
_ref_counts_lock = threading.Lock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, for the ``with`` block only.

    Settings are reference-counted across threads and unset when the last block using them exits.
    """
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
