"""Helpers for reading corpus tables and building document join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(0))
    return struct(
        non_null_id.alias("id"), xxhash64(isnull("doc_id"), "text").alias("content")
    )


def pack_with_row_key(docs_df: DataFrame) -> DataFrame:
    """Return each document's join `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs_df.select(row_key().alias("key"), struct("*").alias("row"))
