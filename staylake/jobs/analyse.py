"""Analysis job: run the standard analyses on the warehouse tables and save each result to its own directory."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from staylake.datasets import CALENDAR, LISTINGS
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.jobs.backfill import backfill
from staylake.plans.analyses import availability, hosts, prices, supply
from staylake.sources.market import CurrentMarket
from staylake.sources.raw_history import RawHistory
from staylake.sources.results import ResultStore, restore_saved_order
from staylake.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


def get_standard_analyses(
    market: CurrentMarket, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return the analyses in execution order, keyed by output directory name."""
    return {
        "price_by_room_type_neighbourhood": lambda: prices.rank_areas_by_nightly_price(
            market.rows(LISTINGS), market.rows(CALENDAR, matching=LISTINGS)
        ),
        "daily_availability": lambda: availability.summarise_initial_availability(
            market.rows(CALENDAR)
        ),
        "top_listings_by_reviews": lambda: supply.rank_listings_by_reviews(
            market.rows(LISTINGS)
        ),
        "superhost_impact": lambda: hosts.compare_superhosts(market.rows(LISTINGS)),
        "occupancy_rate_estimation": lambda: availability.rank_listings_by_occupancy(
            market.rows(CALENDAR)
        ),
        "most_reviewed_hosts": lambda: hosts.rank_hosts_by_reviews(
            market.rows(LISTINGS)
        ),
        "price_distribution_by_property_type": lambda: prices.describe_property_types(
            market.rows(LISTINGS)
        ),
        "listings_without_recent_reviews": lambda: supply.find_stale_listings(
            market.rows(LISTINGS), as_of
        ),
        "new_listings_trend": lambda: supply.count_by_first_review_month(
            market.rows(LISTINGS)
        ),
        "general_metrics": lambda: supply.market_overview(market.rows(LISTINGS)),
        "top_neighborhoods_by_price": lambda: prices.rank_neighbourhoods_by_price(
            market.rows(LISTINGS)
        ),
        "veteran_hosts_analysis": lambda: hosts.rank_hosts_by_tenure(
            market.rows(LISTINGS)
        ),
        "price_seasonality_analysis": lambda: prices.mean_open_price_by_month(
            market.rows(CALENDAR)
        ),
    }


def analyse(
    market: CurrentMarket,
    store: ResultStore,
    as_of: date,
    names: Sequence[str] | None = None,
    preview_rows: int = PREVIEW_ROWS,
) -> dict[str, DataFrame]:
    """Run the named analyses (all by default), then return the saved results. Stop at the first failure.

    Previews are read from the saved files, so each analysis is computed only once.
    """
    analyses = get_standard_analyses(market, as_of)
    unknown_names = sorted(set(names or ()) - set(analyses))
    if unknown_names:
        raise ValueError(
            f"Unknown analyses {unknown_names}. Choose from {list(analyses)}."
        )
    results = {}
    for name in names or analyses:
        results[name] = store.save(name, analyses[name]())
        if preview_rows:
            print(f"{name}, saved in {store.path(name)}")
            restore_saved_order(results[name]).show(preview_rows, truncate=False)
    return results


def count_result_rows(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `analysis` with the `row_count` of its saved result."""
    spark = next(iter(results.values())).sparkSession
    # Seed each analysis with a zero-weight row so that empty results still appear in the output.
    seed_df = spark.range(1).select(
        explode(lit(list(results))).alias("analysis"), lit(0).alias("weight")
    )
    tagged_dfs = [df.select(lit(name), lit(1)) for name, df in results.items()]
    return (
        reduce(DataFrame.union, tagged_dfs, seed_df)
        .groupBy("analysis")
        .agg(F.sum("weight").alias("row_count"))
    )


def run_all_analyses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = DEFAULT_REPORTING_DATE,
) -> DataFrame:
    """Backfill the listings and calendar tables, run the analysis job and return each result's row count."""
    warehouse = Warehouse(spark, root)
    backfill(RawHistory(spark, data_dir), warehouse, as_of, [LISTINGS, CALENDAR])
    return count_result_rows(
        analyse(warehouse.current(), ResultStore(spark, warehouse.root), as_of)
    )
