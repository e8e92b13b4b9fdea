"""The city catalog: the source files for each city and snapshot, and their landing paths."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    rtrim,
    sha2,
    when,
)

from staylake import storage
from staylake.datasets import DATASETS
from staylake.operators.small_tables import create_local_table

CATALOG_SCHEMA = "entry_id bigint, snapshot string, name string, base_url string, files array<string>"


def catalog_from_mapping(spark: SparkSession, config: Mapping) -> DataFrame:
    """Build a catalog from `{snapshot, cities: [{name, base_url, files}]}`. A city may override `snapshot`."""
    entries = []
    for entry_id, city in enumerate(config.get("cities") or [], start=1):
        snapshot = city.get("snapshot") or config.get("snapshot")
        if not snapshot:
            raise ValueError(
                f"The catalog gives no snapshot date for {city.get('name')!r}."
            )
        entries.append(
            (
                entry_id,
                str(snapshot),
                city.get("name"),
                city.get("base_url"),
                city.get("files"),
            )
        )
    return create_local_table(spark, entries, CATALOG_SCHEMA)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a YAML file, JSON file or Parquet table on any file system."""
    if not path.endswith((".yaml", ".yml", ".json")):
        return spark.read.parquet(path)
    text = storage.read_text(spark, path)
    if path.endswith(".json"):
        return catalog_from_mapping(spark, json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading a YAML catalog needs PyYAML. Install it, or use JSON."
        ) from error
    return catalog_from_mapping(spark, yaml.safe_load(text) or {})


def landing_path(url: Column, landing_root: str) -> Column:
    """Return the landing path for a downloaded URL. Hashing the URL gives a safe, unique file name."""
    return concat(lit(landing_root.rstrip("/") + "/"), sha2(url, 256), lit(".csv.gz"))


def file_requests(catalog: DataFrame, landing_root: str | None = None) -> DataFrame:
    """Explode the catalog into one row per file, with its `dataset`, `url` and the `path` to read.

    `url` and `path` are null if the entry is missing a city, snapshot or file name. Without a `landing_root`,
    URLs are treated as storage paths and read in place.
    """
    files = catalog.select("*", posexplode("files").alias("index", "file_name"))
    has_required_fields = (
        (col("name") != "") & (col("snapshot") != "") & (col("file_name") != "")
    )
    base_url = rtrim(coalesce("base_url", lit("")), lit("/"))
    url = when(
        has_required_fields,
        concat_ws("/", base_url, "snapshot", lit("data"), "file_name"),
    )
    dataset_name = coalesce(
        *(
            when(col("file_name").contains(dataset.name), dataset.name)
            for dataset in DATASETS
        )
    )
    return files.select(
        "entry_id",
        (col("index") + 1).alias("file_no"),
        col("name").alias("city"),
        col("snapshot").alias("snapshot_date"),
        "file_name",
        dataset_name.alias("dataset"),
        url.alias("url"),
        (landing_path(url, landing_root) if landing_root else url).alias("path"),
    )
