"""Streaming jobs that monitor listing prices."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from staylake import storage
from staylake.datasets import LISTINGS, SNAPSHOT_KEYS
from staylake.functions.money import positive_or_null, eval_as_decimal
from staylake.operators.small_tables import create_local_table
from staylake.operators.snapshots import filter_latest_snapshot
from staylake.plans.analyses.prices import summarise_prices
from staylake.sources.merge import get_affected_partitions
from staylake.sources.raw_history import RawHistory
from staylake.sources.results import ResultStore
from staylake.sources.warehouse import Warehouse
from staylake.streaming.replay import replay
from staylake.streaming.stream import StreamingJob, cached

log = logging.getLogger(__name__)

_LISTING_KEYS = ["id", "city"]
_COMPARISON_COLUMNS = ["snapshot_date", "previous_snapshot", "previous_price", "price"]
_LAST_PRICES_SCHEMA = "id bigint, city string, snapshot_date string, previous_snapshot string, previous_price double, price double"


def compare_prices(prices_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return new or corrected prices, each with the listing's previous price and an `outcome`.

    `state_df` holds the latest comparison per listing. The outcome is `late` for a snapshot older than the stored one,
    and `alert` for a change of more than 25% in either direction. A lower price for the stored snapshot is
    re-evaluated and marked `cleared` if it does not trigger an alert. Otherwise the outcome is null.
    """
    known_df = state_df.select(
        *_LISTING_KEYS, struct(*_COMPARISON_COLUMNS).alias("known")
    )
    snapshot_date = col("snapshot_date")
    known_date = coalesce("known.snapshot_date", lit(""))
    listing_window = Window.partitionBy(
        *_LISTING_KEYS, snapshot_date < known_date
    ).orderBy(snapshot_date)

    def get_previous_value(column: str, previous_column: str) -> Column:
        stored_value = when(
            snapshot_date == known_date, col("known")[previous_column]
        ).otherwise(col("known")[column])
        return coalesce(lag(column).over(listing_window), stored_value).alias(
            previous_column
        )

    excess_change = eval_as_decimal(
        lambda new, old: 4 * F.abs(new - old) - old, col("price"), col("previous_price")
    )
    outcome = (
        when(snapshot_date < known_date, "late")
        .when(excess_change > 0, "alert")
        .when(snapshot_date == known_date, "cleared")
    )
    return (
        prices_df.join(known_df, _LISTING_KEYS, "left")
        .filter((snapshot_date != known_date) | (col("price") < col("known.price")))
        .select(
            "*",
            get_previous_value("snapshot_date", "previous_snapshot"),
            get_previous_value("price", "previous_price"),
        )
        .select(*_LISTING_KEYS, *_COMPARISON_COLUMNS, outcome.alias("outcome"))
    )


class PriceAlerts(StreamingJob):
    """Append an alert whenever a listing's price rises or falls by more than 25%.

    A city's snapshots should arrive in order. A snapshot may span micro-batches: if a later batch has a lower price,
    the alert is corrected. Late-arriving prices raise no alert, but are logged and available through `late_prices`.
    Because a snapshot updates nearly every listing in its city, the latest prices are stored in a table partitioned
    by city and compared in bulk, rather than per key in the state store.
    """

    name = "price_alerts"
    dataset = LISTINGS
    columns = ("id", "price", *SNAPSHOT_KEYS)
    needs_order = True

    def write(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self._alert)

    def result(self) -> DataFrame:
        min_price_outcome = F.min(struct("price", "outcome")).alias("decided")
        outcomes_df = (
            self._log()
            .filter(col("outcome") != "late")
            .groupBy("city", "id", *_COMPARISON_COLUMNS[:-1])
            .agg(min_price_outcome)
        )
        return (
            outcomes_df.filter(col("decided.outcome") == "alert")
            .select("*", "decided.price")
            .drop("decided")
        )

    def late_prices(self) -> DataFrame:
        """Return the prices excluded from alerting because they arrived after a newer snapshot of their listing."""
        return (
            self._log()
            .filter(col("outcome") == "late")
            .select("city", "id", "snapshot_date", "price")
        )

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/alerts")

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_table = Warehouse(spark, self.root).table("last_prices", ["city"])
        prices_df = (
            batch_df.groupBy(*_LISTING_KEYS, "snapshot_date")
            .agg(F.min(positive_or_null("price")).alias("price"))
            .dropna()
        )
        if batch_id:
            state_df = state_table.read_partitions(
                get_affected_partitions(batch_df, state_table)
            )
        else:
            state_df = create_local_table(spark, [], _LAST_PRICES_SCHEMA)
        comparison_df = compare_prices(prices_df, state_df)

        # A batch retried after the state table was updated keeps the alerts from its first attempt.
        alerts_path = f"{self.folder}/alerts/batch={batch_id}"
        is_late = col("outcome").eqNullSafe("late")
        if not storage.exists(spark, f"{alerts_path}/_complete"):
            comparison_df.dropna(subset="outcome").write.parquet(
                alerts_path, mode="overwrite"
            )
            storage.write_text(spark, f"{alerts_path}/_complete", "")
        if (
            late_count := spark.read.schema(comparison_df.schema)
            .parquet(alerts_path)
            .filter(is_late)
            .count()
        ):
            log.warning(
                "%d prices came after a newer snapshot, and were set aside in %s",
                late_count,
                alerts_path,
            )

        latest_comparison = max_by(
            struct(*_COMPARISON_COLUMNS), struct("snapshot_date", -col("price"))
        ).alias("newest")
        candidates_df = state_df.unionByName(
            comparison_df.filter(~is_late).drop("outcome")
        )
        state_table.overwrite_partitions(
            candidates_df.groupBy(*_LISTING_KEYS)
            .agg(latest_comparison)
            .select(*_LISTING_KEYS, "newest.*")
        )


class NeighbourhoodPrices(StreamingJob):
    """Maintain price statistics per neighbourhood for each city's latest snapshot, regardless of arrival order."""

    name = "neighbourhood_prices"
    dataset = LISTINGS
    columns = ("neighbourhood_cleansed", "price", *SNAPSHOT_KEYS)
    _RESULT = "live_neighbourhood_prices"
    _KEYS = ("city", "neighbourhood_cleansed", "snapshot_date")

    def write(self, rows: DataFrame) -> DataStreamWriter:
        summary_df = summarise_prices(rows, *self._KEYS)
        return summary_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        # Groups without prices are stored too, because a snapshot with no prices still supersedes older ones.
        return (
            ResultStore(self.spark, self.root)
            .load(self._RESULT)
            .filter(col("total_listings") > 0)
        )

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        store = ResultStore(updates_df.sparkSession, self.root)
        # Counts only increase, so the row with the highest count is the latest and the merge is idempotent.
        latest_metrics = max_by(
            struct(*updates_df.drop(*self._KEYS).columns), "total_listings"
        ).alias("figures")
        with cached(updates_df):
            latest_df = filter_latest_snapshot(
                updates_df.unionByName(store.load(self._RESULT))
                if batch_id
                else updates_df
            )
            store.save(
                self._RESULT,
                latest_df.groupBy(*self._KEYS)
                .agg(latest_metrics)
                .select(*self._KEYS, "figures.*"),
            )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the listings history in snapshot order and return all price alerts."""
    return replay(PriceAlerts, RawHistory(spark, data_dir), root)


def stream_latest_neighbourhood_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the listings history and return the neighbourhood prices for each city's latest snapshot."""
    return replay(NeighbourhoodPrices, RawHistory(spark, data_dir), root)
