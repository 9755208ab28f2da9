"""SparkSession setup with defaults tuned for this library. Any other session produces the same results."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs run the same plans in every micro-batch. These two settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let AQE coalesce the small partitions of a cached micro-batch, each of which would otherwise become a small file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fenceline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions come from `settings` or `spark-submit`."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
