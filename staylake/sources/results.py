"""Save and load results, with one Parquet directory per analysis."""

from pyspark.sql import DataFrame, SparkSession

from staylake import storage
from staylake.sources.replacing import ReplaceableFolder


class ResultStore:
    """Stores results in `results/<name>` under a root, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._root = storage.resolve_output_root(spark, root)

    def path(self, name: str) -> str:
        """Return the output directory of a result."""
        return self._folder(name).path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise a result and read it back. The previous version is replaced only after the write succeeds."""
        with self._folder(name).replacement() as staging_path:
            df.write.parquet(staging_path)
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def save_sorted(self, name: str, df: DataFrame) -> DataFrame:
        """Save a sorted result of any size and read it back in order. File names preserve the order across files."""
        return restore_saved_order(self.save(name, df))

    def load(self, name: str) -> DataFrame:
        """Load a previously saved result."""
        return self._spark.read.parquet(self._folder(name).readable_path())

    def _folder(self, name: str) -> ReplaceableFolder:
        return ReplaceableFolder(self._spark, self._root, f"results/{name}")


def restore_saved_order(df: DataFrame) -> DataFrame:
    """Return a saved result's rows in the order they were written. By default Spark reads the largest files first."""
    if len(df.inputFiles()) == 1:
        return df
    return df.orderBy("_metadata.file_name", "_metadata.row_index")
