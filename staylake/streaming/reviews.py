"""Streaming jobs for reviews. Snapshots are cumulative, so both jobs deduplicate their input first."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, weekday
from pyspark.sql.streaming import DataStreamWriter

from staylake.datasets import REVIEWS
from staylake.functions.text import clean_text
from staylake.operators.collapse import deduplicate_stream
from staylake.sources.raw_history import RawHistory
from staylake.sources.results import ResultStore
from staylake.streaming.replay import replay
from staylake.streaming.stream import StreamingJob, disk_state_store_settings

_WEEKS_PER_WINDOW = 4


class NewReviews(StreamingJob):
    """Append the first occurrence of each dated review to a feed, no matter how late it arrives."""

    name = "new_reviews"
    dataset = REVIEWS
    columns = ("id", "listing_id", "date", "comments")

    def settings(self) -> Mapping[str, str]:
        return disk_state_store_settings()

    def write(self, rows: DataFrame) -> DataStreamWriter:
        dedup_keys = ["id", "listing_id", "review_date"]
        deduped_df = deduplicate_stream(
            rows.dropna(subset=dedup_keys), dedup_keys
        ).withColumn("comments", clean_text(col("comments")))
        return deduped_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/feed"
        )

    def result(self) -> DataFrame:
        schema = "id bigint, listing_id bigint, review_date date, comments string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/feed")


class ReviewWindows(StreamingJob):
    """Count distinct reviews per city in sliding four-week windows that start every Monday.

    The streaming state holds weekly counts, so each review is counted once. They are summed into windows on write.
    """

    name = "review_windows"
    dataset = REVIEWS
    columns = ("id", "date", "city")
    _RESULT = "live_review_windows"

    def settings(self) -> Mapping[str, str]:
        return disk_state_store_settings()

    def write(self, rows: DataFrame) -> DataStreamWriter:
        week_start = date_sub("review_date", weekday("review_date")).alias("monday")
        weekly_counts_df = (
            deduplicate_stream(rows.dropna(), rows.columns)
            .groupBy("city", week_start)
            .count()
        )
        return weekly_counts_df.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )

    def result(self) -> DataFrame:
        return ResultStore(self.spark, self.root).load(self._RESULT)

    def _publish(self, weekly_counts_df: DataFrame, batch_id: int) -> None:
        window_starts = array(
            *(
                date_sub("monday", 7 * week_offset)
                for week_offset in range(_WEEKS_PER_WINDOW)
            )
        )
        window_counts_df = (
            weekly_counts_df.withColumn("window_start", explode(window_starts))
            .groupBy(
                "city",
                "window_start",
                date_add("window_start", 7 * _WEEKS_PER_WINDOW).alias("window_end"),
            )
            .agg(F.sum("count").alias("reviews"))
        )
        ResultStore(weekly_counts_df.sparkSession, self.root).save(
            self._RESULT, window_counts_df
        )


def stream_new_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the cumulative review snapshots and return the deduplicated review feed."""
    return replay(NewReviews, RawHistory(spark, data_dir), root)


def stream_review_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the review snapshots and return each city's demand (review count) in sliding four-week windows."""
    return replay(ReviewWindows, RawHistory(spark, data_dir), root)
