"""SparkSession builders for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, most of which are reused across layers and reports.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_cluster_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources are configured by spark-submit."""
    return (
        SparkSession.builder.appName("wardflow")
        .config(map=_OPTIONS | dict(options or {}))
        .getOrCreate()
    )


def get_local_session(
    cores: int = 8, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Listing this many directories on local disk is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    }
    return get_cluster_session(local_options | dict(options or {}))
