"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from staylake.storage import is_single_machine

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built per city and month. Above this many groups per task, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

# Single-machine inputs are small: still parallelise across cores, and list directories without a Spark job.
_SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_START_UP_SETTINGS = {
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "staylake",
    *,
    master: str | None = None,
    warehouse_dir: str | None = None,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The cluster configuration and `settings` override the SQL defaults.

    If `hive` is true, tables are registered in the Hive metastore so that other tools can access them.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_START_UP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()

    defaults = dict(_DEFAULTS)
    if is_single_machine(spark):
        defaults |= {
            **_SINGLE_MACHINE_DEFAULTS,
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        }
    for name in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, defaults[name])
    return spark
