"""Streaming jobs for calendar data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from staylake.datasets import CALENDAR, SNAPSHOT_KEYS
from staylake.operators.cleaning import apply_types
from staylake.operators.small_tables import create_local_table
from staylake.plans.analyses.availability import count_availability
from staylake.sources.merge import merge_into
from staylake.sources.raw_history import RawHistory
from staylake.sources.tables import PartitionedTable
from staylake.sources.warehouse import Warehouse
from staylake.streaming.replay import replay
from staylake.streaming.stream import StreamingJob, cached


class CalendarIngest(StreamingJob):
    """Append typed calendar rows to a Parquet table, partitioned by city and snapshot, exactly once.

    Spark reads only the files committed to the file sink's metadata log. Input arrives one city at a time,
    so rows are written without a shuffle.
    """

    name = "calendar"
    dataset = CALENDAR
    columns = (*CALENDAR.columns, *SNAPSHOT_KEYS)

    def write(self, rows: DataFrame) -> DataStreamWriter:
        return (
            rows.writeStream.format("parquet")
            .partitionBy(*SNAPSHOT_KEYS)
            .option("path", f"{self.folder}/table")
        )

    def result(self) -> DataFrame:
        typed_df = apply_types(
            create_local_table(self.spark, [], CALENDAR.raw_schema.toDDL()), CALENDAR
        )
        return self.spark.read.schema(typed_df.schema).parquet(f"{self.folder}/table")


class DailyAvailability(StreamingJob):
    """Maintain the availability rate per city, snapshot and date. Each micro-batch upserts only changed rows."""

    name = "daily_availability"
    dataset = CALENDAR
    columns = ("date", "available", *SNAPSHOT_KEYS)
    _KEYS = (*SNAPSHOT_KEYS, "calendar_date")
    _FIGURES = ("total_listings", "available_listings", "pct_available")

    def write(self, rows: DataFrame) -> DataStreamWriter:
        counts_df = count_availability(
            rows.filter(col("calendar_date").isNotNull()), *self._KEYS
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._update)

    def result(self) -> DataFrame:
        table = self._table(self.spark)
        table.refresh()
        return table.read().select(*self._KEYS, *self._FIGURES)

    def _table(self, spark: SparkSession) -> PartitionedTable:
        return Warehouse(spark, self.root).table("live_availability", ["snapshot_date"])

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        def get_latest_metrics(df: DataFrame) -> DataFrame:
            # Counts only increase, so the maximum is the latest value and the merge is idempotent.
            max_metrics = F.max(struct(*self._FIGURES)).alias("figures")
            return (
                df.groupBy(*self._KEYS)
                .agg(max_metrics)
                .select(*self._KEYS, "figures.*")
            )

        with cached(updates_df):
            merge_into(
                self._table(updates_df.sparkSession),
                updates_df,
                self._KEYS,
                get_latest_metrics,
            )


def stream_ingest_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the raw calendar history into a partitioned table, restarting partway, and return the table."""
    return replay(CalendarIngest, RawHistory(spark, data_dir), root)


def stream_daily_availability(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the raw calendar history and return the daily availability per city and snapshot."""
    return replay(DailyAvailability, RawHistory(spark, data_dir), root)
