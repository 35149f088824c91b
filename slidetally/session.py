"""SparkSession creation and concurrent job submission. The library works with any session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages block sizes in shuffles of over 2,000 partitions and misses skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming and iterative jobs reuse plans; the default of 100 entries forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Compressed JSON and CSV parse slowly, so the relative open cost is below the default 4 MB.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and credentials are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("slidetally")
    return builder.config(map={**_SETTINGS, **(conf or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so the cluster does not idle between their stages.

    Returns the results in input order. Errors are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
