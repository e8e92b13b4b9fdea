"""Download job: fetch the files listed in the catalog into the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staylake import storage
from staylake.sources.catalog import file_requests
from staylake.sources.file_tasks import download_file, for_each_file


def download_catalog(
    catalog: DataFrame, landing_root: str, timeout_s: int = 300
) -> DataFrame:
    """Stream each URL to storage on an executor, and return each `url` with its `error`, if any.

    A failed download leaves any existing copy intact. Downloaded files are retained so that a retried task or a
    later run can read them again.
    """
    landing_uri = storage.as_uri(catalog.sparkSession, landing_root)
    requests_df = (
        file_requests(catalog, landing_uri)
        .filter(col("url").isNotNull())
        .select("url", col("path").alias("uri"), lit(timeout_s).alias("timeout_s"))
        .distinct()
    )
    return storage.materialise(
        for_each_file(
            requests_df, requests_df.count(), download_file, "url string, error string"
        )
    )
