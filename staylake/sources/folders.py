"""Open a data directory as either a warehouse or raw history."""

from pyspark.sql import SparkSession

from staylake import storage
from staylake.sources.market import MarketReader
from staylake.sources.raw_history import RawHistory
from staylake.sources.warehouse import TABLES_FOLDER, Warehouse


def open_market(spark: SparkSession, data_dir: str) -> MarketReader:
    """Return a `Warehouse` if `data_dir` is a warehouse root, otherwise a `RawHistory` reader."""
    if storage.exists(spark, f"{data_dir}/{TABLES_FOLDER}"):
        return Warehouse(spark, data_dir)
    return RawHistory(spark, data_dir)
