"""Partitioned Parquet tables in the Spark catalog, written with dynamic partition overwrite."""

import hashlib
import re
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, replace, str_to_map, url_decode, xxhash64
from pyspark.sql.types import StructField, StructType

from staylake import storage
from staylake.functions.predicates import is_one_of
from staylake.sources.file_layout import rebalance_partitions, unsorted_writes
from staylake.sources.replacing import ReplaceableFolder

BYTES_PER_COMMIT = 1 << 40

_COLUMNS_FILE = "_columns"
# Characters that Spark and Hive percent-encode in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class PartitionedTable:
    """An external Parquet table with string partition columns.

    Writes are staged and committed only after every task succeeds, so a failed job leaves the existing data
    readable, and a table can be overwritten by a query that reads from it. The schema is also stored in a
    sidecar file, which lets a session without a metastore re-register the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: ReplaceableFolder,
        partition_by: Sequence[str],
    ):
        self._spark = spark
        self._folder = folder
        self._columns_file = f"{folder.path}/{_COLUMNS_FILE}"
        self.name = name
        self.location = folder.path
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        """Return whether the table exists, registering it if it is in storage but not yet in the catalog."""
        if self._spark.catalog.tableExists(self.name):
            return True
        self._folder.recover()
        if not storage.exists(self._spark, self._columns_file):
            return False
        self._register()
        return True

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._spark.table(self._existing_name())

    def read_partitions(self, partitions: Collection[Sequence[str]]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        return self.read().filter(is_one_of(self.partition_by, partitions))

    def refresh(self) -> None:
        """Invalidate the cached file listing to pick up writes from other sessions."""
        self._spark.catalog.refreshTable(self._existing_name())

    def partitions(self) -> DataFrame:
        """Return the partition values from the catalog without opening any data files."""
        spec = str_to_map("partition", lit("/"), lit("="))
        partitions_df = self._spark.sql(f"SHOW PARTITIONS {self._existing_name()}")
        return partitions_df.select(
            *(
                _unescape_partition_value(spec[key]).alias(key)
                for key in self.partition_by
            )
        )

    def overwrite_partitions(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the partitions present in `df` and leave all others unchanged.

        Columns are matched by name: new columns are added to the schema and missing ones are null. Rows are first
        rebalanced to produce evenly sized files, unless they are already `clustered` by partition.
        """
        self._make_room_for(df.schema)
        aligned_df = (
            self._spark.table(self.name)
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )
        if not clustered:
            aligned_df = rebalance_partitions(aligned_df, self.partition_by)
        with unsorted_writes(self._spark):
            aligned_df.write.insertInto(self.name, overwrite=True)

    def rewrite(
        self, df: DataFrame, *, job: str = "", bytes_per_commit: int = BYTES_PER_COMMIT
    ) -> None:
        """Replace the table with a projection of all its rows, which may rename or cast columns.

        Data, schema and markers are staged and committed together, so a crash leaves either the old or the new table.
        Each batch writes whole partitions totalling about `bytes_per_commit`. If a `job` name is given,
        a restart with that name skips completed batches, unless the table has changed in the meantime.
        """
        num_batches = (
            storage.get_folder_size(self._spark, self.location) // bytes_per_commit + 1
        )

        def write_batch(batch: int, path: str) -> None:
            batch_df = df.filter(
                pmod(xxhash64(*self.partition_by), num_batches) == batch
            )
            with unsorted_writes(self._spark):
                batch_df.write.partitionBy(*self.partition_by).parquet(path)

        if job and num_batches > 1:
            hash_inputs = [
                job,
                str(num_batches),
                _to_column_ddl(df.schema),
                *sorted(self.read().inputFiles()),
            ]
            job = hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()
        with self._folder.replacement(
            [partial(write_batch, i) for i in range(num_batches - 1)], job
        ) as staging_path:
            write_batch(num_batches - 1, staging_path)
            storage.write_text(
                self._spark,
                f"{staging_path}/{_COLUMNS_FILE}",
                _to_column_ddl(df.schema),
            )
            self._copy_marks(staging_path)
            # The table is external, so this drops only the catalog entry and keeps the data files.
            self._spark.sql(f"DROP TABLE {self.name}")
        self._register()

    def overwrite_with_nothing(self, values: Sequence[str]) -> None:
        """Truncate and drop one partition, which `overwrite_partitions` cannot do."""
        if not storage.exists(self._spark, self._folder_of(values)):
            return
        partition_spec = ", ".join(
            f"{quoted(key)} = :{key}" for key in self.partition_by
        )
        sql_args = dict(zip(self.partition_by, values, strict=True))
        nulls = ", ".join(
            "NULL" for name in self.read().columns if name not in self.partition_by
        )
        for statement in (
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})",
        ):
            self._spark.sql(statement, args=sql_args)

    def mark(self, values: Sequence[str], marker: str) -> None:
        """Write an empty marker file to a partition. Overwriting the partition removes the marker."""
        storage.write_text(self._spark, f"{self._folder_of(values)}/_{marker}", "")

    def has_mark(self, values: Sequence[str], marker: str) -> bool:
        """Return whether the partition has the marker, meaning it has not been overwritten since it was marked."""
        return storage.exists(self._spark, f"{self._folder_of(values)}/_{marker}")

    def _existing_name(self) -> str:
        if not self.exists():
            raise LookupError(f"Nothing has been stored at {self.location}.")
        return self.name

    def _copy_marks(self, staging_path: str) -> None:
        for values in self.partitions().collect():
            if storage.exists(
                self._spark, target_dir := self._folder_of(values, staging_path)
            ):
                for name in storage.list_entry_names(
                    self._spark, self._folder_of(values)
                ):
                    if name.startswith("_"):
                        storage.write_text(self._spark, f"{target_dir}/{name}", "")

    def _folder_of(self, values: Sequence[str], location: str | None = None) -> str:
        segments = [
            f"{key}={_escape_partition_value(value)}"
            for key, value in zip(self.partition_by, values, strict=True)
        ]
        return "/".join([location or self.location, *segments])

    def _make_room_for(self, schema: StructType) -> None:
        existing_schema = (
            self._spark.table(self.name).schema if self.exists() else StructType()
        )
        new_fields = [
            field for field in schema if field.name not in existing_schema.names
        ]
        if not new_fields:
            return
        if existing_schema:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_to_column_ddl(new_fields)})"
            )
        else:
            self._create(_to_column_ddl(new_fields))
        storage.write_text(
            self._spark,
            self._columns_file,
            _to_column_ddl([*existing_schema, *new_fields]),
        )

    def _register(self) -> None:
        self._create(storage.read_text(self._spark, self._columns_file))
        self._spark.catalog.recoverPartitions(self.name)

    def _create(self, column_ddl: str) -> None:
        # Set the overwrite mode as a table option so that it applies regardless of the session config.
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_ddl}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))}) LOCATION :location",
            args={"location": self.location},
        )


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _to_column_ddl(fields: Iterable[StructField]) -> str:
    return ",\n".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _escape_partition_value(value: str) -> str:
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _unescape_partition_value(escaped_value: Column) -> Column:
    # Partition values are percent-encoded, but a plus sign is literal and must not be decoded as a space.
    return url_decode(replace(escaped_value, lit("+"), lit("%2B")))
