"""Recommended Spark settings for this library. They affect performance only, not results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A rebuild exceeds the default cache of 100 generated classes, and evicted ones need recompiling and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # The statistics take about four bytes per row in Parquet. With Spark's default minimum sizes, one task would get a
    # million rows while other cores sit idle. Inputs large enough to saturate the cluster are not affected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def session_builder() -> SparkSession.Builder:
    """The master, memory and ``spark.checkpoint.dir`` are left to the cluster's own configuration."""
    return SparkSession.builder.appName("lendmart").config(map=SPARK_CONF)
