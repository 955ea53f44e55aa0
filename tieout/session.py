"""Build a Spark session tuned for audits and run concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed lookup joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Datasets and micro-batches repeat the same stages, but there are too many for the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``.

    All jobs also work with an externally created session; the settings only affect speed and memory use.
    """
    conf = (
        SparkConf()
        .setAppName("tieout")
        .setAll([*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()])
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def concurrently(
    spark: SparkSession, *tasks: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent tasks in a thread pool to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(at_once or len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
