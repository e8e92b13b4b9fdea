"""The database of cleaned tables."""

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from staylake import storage
from staylake.datasets import SNAPSHOT_KEYS, Dataset
from staylake.sources.market import MarketReader
from staylake.sources.replacing import ReplaceableFolder
from staylake.sources.tables import PartitionedTable, quoted

TABLES_FOLDER = "tables"


class Warehouse(MarketReader):
    """The database of cleaned tables under a storage root, created if it does not exist.

    `root` defaults to a new directory in shared storage. `database` defaults to the last explicitly set name,
    or to one derived from a hash of the root, so that two roots never share tables. A metastore is optional.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = storage.qualify_path(
            spark, storage.resolve_output_root(spark, root)
        )
        self.location = storage.qualify_path(spark, f"{self.root}/{TABLES_FOLDER}")
        name_file = f"{self.location}/_database"
        saved_name = (
            storage.read_text(spark, name_file)
            if storage.exists(spark, name_file)
            else None
        )
        self.database = (
            database
            or saved_name
            or f"staylake_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._create_database()
        if database and database != saved_name:
            storage.write_text(spark, name_file, database)

    def table(
        self, name: str, partition_by: Sequence[str] = SNAPSHOT_KEYS
    ) -> PartitionedTable:
        """Return a handle to a table in this database. The table does not need to exist yet."""
        qualified_name = f"{quoted(self.database)}.{quoted(name)}"
        folder = ReplaceableFolder(self.spark, self.root, f"{TABLES_FOLDER}/{name}")
        return PartitionedTable(self.spark, qualified_name, folder, partition_by)

    def history(self, dataset: Dataset) -> DataFrame:
        return self.table(dataset.name).read()

    def snapshots(self, dataset: Dataset) -> DataFrame:
        return self.table(dataset.name).partitions()

    def _create_database(self) -> None:
        name = quoted(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :location",
            args={"location": self.location},
        )
        actual_location = unquote(self.spark.catalog.getDatabase(name).locationUri)
        # Fail fast to avoid overwriting tables that belong to another root or application.
        if actual_location != self.location:
            raise ValueError(
                f"The database {self.database} lies at {actual_location}, not at {self.location}."
            )
