"""Read historical snapshots that were parsed into columns but not cleaned."""

from pyspark.sql import DataFrame, SparkSession

from staylake.datasets import SNAPSHOT_KEYS, Dataset
from staylake.operators.cleaning import clean
from staylake.sources.market import MarketReader


class RawHistory(MarketReader):
    """A folder with `raw_listings.parquet`, `raw_calendar.parquet` and `raw_reviews.parquet`.

    Each is a file or a folder, which may be partitioned by city and snapshot. Rows are cleaned as they are
    read, and Spark reads and parses only the columns that a report uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._tables: dict[Dataset, DataFrame] = {}

    def path(self, dataset: Dataset) -> str:
        """Return the path of the dataset's Parquet file or directory."""
        return f"{self._data_dir}/raw_{dataset.name}.parquet"

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's raw, uncleaned rows."""
        if dataset not in self._tables:
            # Spark infers a date type for `snapshot_date` when it is a partition column, so cast it back to string.
            df = self._spark.read.parquet(self.path(dataset))
            self._tables[dataset] = df.withColumn(
                "snapshot_date", df["snapshot_date"].cast("string")
            )
        return self._tables[dataset]

    def history(self, dataset: Dataset) -> DataFrame:
        return clean(self.raw(dataset), dataset)

    def snapshots(self, dataset: Dataset) -> DataFrame:
        return self.raw(dataset).select(*SNAPSHOT_KEYS).distinct()
