"""Build a Spark session with the default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only where neither spark-submit nor the cluster's configuration sets a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streams accept arbitrarily late data, so they need a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    # Disable the web UI because the jobs handle patient data.
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs also work with sessions created elsewhere."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
