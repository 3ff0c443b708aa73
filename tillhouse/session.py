"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PLAN_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow duplicate JSON keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
SESSION_DEFAULTS = {
    **_PLAN_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query has its own session. A shared class loader and a larger codegen cache
    # let generated code be compiled once and reused across micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep plan descriptions cheap: Spark sends one to its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the plans rely on, without overriding explicitly set values.

    Also defaults the Python workers' PYTHONPATH to this package's location on the driver.
    """
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).parents[1])
    )
    for key, value in _PLAN_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int = 8
) -> None:
    """Run independent Spark actions in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            future.result()
