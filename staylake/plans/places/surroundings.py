"""Nearest comparable listings and density-based hotspot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, stack

from staylake.datasets import LISTINGS
from staylake.functions.geo import is_valid_coordinate
from staylake.functions.parsing import parse_number
from staylake.operators.collapse import min_per_key
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup_join
from staylake.operators.neighbours import nearest_neighbours
from staylake.sources.folders import open_market
from staylake.storage import materialise

_COORDINATE_COLUMNS = ("latitude", "longitude")
# (north, east) offsets to four of a cell's eight neighbours. Adjacency is symmetric, which covers the other four.
_NEIGHBOUR_CELL_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _get_geolocated_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate listings by city and id, and keep those with valid coordinates."""
    parsed = listings.withColumns(
        {name: parse_number(col(name)) for name in _COORDINATE_COLUMNS}
    )
    return min_per_key(parsed, ["id", "city"], [*_COORDINATE_COLUMNS, *columns]).filter(
        is_valid_coordinate(*map(col, _COORDINATE_COLUMNS))
    )


def find_comparables(
    listings: DataFrame, num_neighbours: int = 5, max_distance_m: int = 2000
) -> DataFrame:
    """Find each priced listing's nearest neighbours with the same city and room type.

    `price_ratio` is the neighbour's price divided by the listing's price.
    """
    priced_listings = _get_geolocated_listings(listings, "room_type", "price").filter(
        (col("price") > 0) & col("room_type").isNotNull()
    )
    return nearest_neighbours(
        priced_listings,
        ["city", "room_type"],
        num_neighbours,
        max_distance_m,
        carry=["price"],
    ).select(
        "city",
        "id",
        "neighbour_rank",
        col("neighbour.id").alias("comparable_id"),
        "neighbour.distance_m",
        (col("neighbour.price") / col("price")).alias("price_ratio"),
    )


def find_hotspots(
    listings: DataFrame, cells_per_degree: int = 128, min_listings_per_cell: int = 3
) -> DataFrame:
    """Assign geolocated listings to hotspots, the connected components of a city's dense grid cells.

    Cells are adjacent if they share a side or corner. A hotspot's id is its minimum listing id.
    The hotspot columns are null for listings outside dense cells.
    """
    cell_keys = ["city", "north", "east"]
    binned_listings = _get_geolocated_listings(listings).withColumns(
        {
            "north": floor(col("latitude") * cells_per_degree),
            "east": floor(col("longitude") * cells_per_degree),
        }
    )
    dense_cells = materialise(
        binned_listings.groupBy(*cell_keys)
        .agg(F.min("id").alias("node"), count("*").alias("size"))
        .filter(col("size") >= min_listings_per_cell)
    )
    neighbour_coords = [
        coord
        for north, east in _NEIGHBOUR_CELL_OFFSETS
        for coord in (col("north") + north, col("east") + east)
    ]
    edges = dense_cells.select(
        "city",
        col("node").alias("source"),
        stack(lit(len(_NEIGHBOUR_CELL_OFFSETS)), *neighbour_coords).alias(
            "north", "east"
        ),
    ).join(dense_cells.withColumnRenamed("node", "target"), cell_keys)

    labelled_cells = materialise(
        dense_cells.join(
            connected_components(edges, ["city"]), ["city", "node"], "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    hotspots = labelled_cells.groupBy("city", "component").agg(
        F.min("node").alias("hotspot_id"),
        count("*").alias("hotspot_cells"),
        F.sum("size").alias("hotspot_listings"),
    )
    hotspot_lookup = lookup_join(labelled_cells, hotspots, ["city", "component"])
    return lookup_join(binned_listings, hotspot_lookup, cell_keys, "left").select(
        "city", "id", "hotspot_id", "hotspot_cells", "hotspot_listings"
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current listing's five nearest neighbours of the same room type within 2 km, with price ratios."""
    return find_comparables(open_market(spark, data_dir).latest(LISTINGS))


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of current listings, ignoring neighbourhood boundaries."""
    return find_hotspots(open_market(spark, data_dir).latest(LISTINGS))
