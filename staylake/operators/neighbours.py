"""Exact geospatial k-nearest-neighbour search that avoids comparing all pairs of points in an area.

A fixed grid scales poorly because the number of points per cell grows with density. Instead, each location first
gets an upper bound on its search radius from the adjacent points on a space-filling curve. It is then matched
against a grid of cubic cells sized for that radius: small in dense areas and large in sparse ones. A 3D grid needs
no special handling for the poles or the date line. Co-located points share a single search. Where locations are
so close that their distances round to 0, ties are broken by id, so only the smallest nearby ids are compared.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from staylake.functions.geo import to_cartesian, chord_to_great_circle_m
from staylake.operators.joins import lookup_join
from staylake.operators.ranking import top_per_group
from staylake.storage import materialise

_AXES = ("x", "y", "z")
_CELL_KEYS = ("cube_x", "cube_y", "cube_z", "side")
_CELL_GROWTH_FACTOR = 4
# Three coordinates below this many metres can be interleaved in 64 bits.
_Z_ORDER_GRID_SIZE = 2**20
# All distances within a cell of this size round to 0 metres.
_DENSE_CELL_SIZE_M = 0.25
_MIN_CELL_SIZE_M = 1e-4
_CANDIDATE_THRESHOLD = 64


def nearest_neighbours(
    points: DataFrame,
    group_cols: Sequence[str],
    k: int,
    max_distance_m: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find each point's `k` nearest neighbours in the same group, at most `max_distance_m` away.

    `points` has `latitude`, `longitude`, the non-null `group_cols`, and an `id` that is unique within
    its group. Distances are rounded to whole metres before they are compared, and ties go to the smaller id.

    Returns the point's group, id and `carry` columns, `neighbour_rank`, and a `neighbour` struct containing
    `distance_m`, `id` and the `carry` columns.
    """
    coordinates = [
        axis.alias(name)
        for name, axis in to_cartesian(col("latitude"), col("longitude")).items()
    ]
    cartesian_points = materialise(
        points.select(*group_cols, "id", *carry, *coordinates)
    )
    location_keys = [*_AXES, *group_cols]
    # Each point also matches itself. Among co-located points, only those with the smallest ids can win a tie.
    limit = k + 1
    eligible = top_per_group(cartesian_points, location_keys, ["id"], limit).drop(
        "rank"
    )
    max_power = math.ceil(math.log(2 * (max_distance_m + 1), _CELL_GROWTH_FACTOR))
    cell_sizes = [_CELL_GROWTH_FACTOR**power for power in range(1, max_power + 1)]

    cell_keys = [*_CELL_KEYS, *group_cols]
    other = struct("id", *carry, *_AXES).alias("other")
    chord = _chord_distance_to(col("other"))

    def find_candidates_in_radius(locations: DataFrame) -> DataFrame:
        grid_index = _assign_grid_cells(eligible, cell_sizes).select(*cell_keys, other)
        return (
            _find_cells_in_radius(locations, cell_sizes)
            .join(grid_index, cell_keys)
            .filter(chord <= col("reach"))
            .select(*location_keys, "other")
        )

    search_radii = _compute_search_radii(eligible, group_cols, k, max_distance_m)
    dense_cells = materialise(
        _assign_grid_cells(eligible, [_DENSE_CELL_SIZE_M])
        .groupBy(*cell_keys)
        .count()
        .filter(col("count") > 2 * limit)
    )
    if dense_cells.isEmpty():
        candidates = find_candidates_in_radius(search_radii)
    else:
        dense_locations = materialise(
            _assign_grid_cells(eligible, [_DENSE_CELL_SIZE_M])
            .join(dense_cells, cell_keys)
            .select(*location_keys)
            .distinct()
        )
        dense_candidates = _find_dense_area_candidates(
            dense_locations, eligible.select(*location_keys, other), group_cols, limit
        )
        candidates = find_candidates_in_radius(
            search_radii.join(dense_locations, location_keys, "left_anti")
        ).unionByName(dense_candidates)
    distance = (
        floor(chord_to_great_circle_m(chord) + 0.5).cast("int").alias("distance_m")
    )
    pairs = candidates.select(
        *location_keys, distance, *(f"other.{name}" for name in ("id", *carry))
    )
    nearest = (
        top_per_group(pairs, location_keys, ["distance_m", "id"], limit)
        .filter(col("distance_m") <= max_distance_m)
        .groupBy(*location_keys)
        .agg(
            sort_array(collect_list(struct("distance_m", "id", *carry))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["id"] != col("id")), 1, k
    )
    return (
        lookup_join(cartesian_points, nearest, location_keys)
        .select(
            *group_cols,
            "id",
            *carry,
            posexplode(neighbours).alias("neighbour_rank", "neighbour"),
        )
        .withColumn("neighbour_rank", col("neighbour_rank") + 1)
    )


def _chord_distance_to(other: Column) -> Column:
    """Return the Euclidean distance from the row's coordinates to those in the `other` struct."""
    offsets = [col(axis) - other[axis] for axis in _AXES]
    return sqrt(sum(offset * offset for offset in offsets))


def _z_order_key() -> Column:
    """Build a locality-preserving Z-order key by interleaving the bits of the coordinates."""
    # Parsing binary digits as octal inserts two zero bits between adjacent bits.
    x, y, z = (
        conv(F.bin(pmod(floor(axis), _Z_ORDER_GRID_SIZE)), 8, 10).cast("bigint")
        for axis in _AXES
    )
    return struct(
        *(floor(col(axis) / _Z_ORDER_GRID_SIZE) for axis in _AXES), 4 * x + 2 * y + z
    )


def _compute_search_radii(
    points: DataFrame, group_cols: Sequence[str], k: int, max_distance_m: int
) -> DataFrame:
    """Compute a Euclidean search radius (`reach`) per location that covers its `k` nearest neighbours and all ties.

    Any `k` other points give a valid upper bound, so the curve can be split anywhere into evenly sized partitions.
    """
    z_order_window = (
        Window.partitionBy("stretch", *group_cols)
        .orderBy("place", "id")
        .rowsBetween(-k, k)
    )
    distances = sort_array(transform("beside", _chord_distance_to))
    # Add one metre to include every point that rounds to the same distance.
    radius = least(get(distances, k), lit(max_distance_m)) + 1
    return (
        points.withColumn("place", _z_order_key())
        .repartitionByRange(*group_cols, "place")
        .withColumn("stretch", spark_partition_id())
        .withColumn("beside", collect_list(struct(*_AXES)).over(z_order_window))
        .groupBy("stretch", *_AXES, *group_cols)
        .agg(F.min(radius).alias("reach"))
        .drop("stretch")
    )


def _find_dense_area_candidates(
    locations: DataFrame, points: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Pair each dense location with a few `other` points, including the `limit` smallest ids within half a metre.

    Points in range of an entire cell give an upper bound on the ids its locations need, so larger ids are pruned.
    Each cell is then subdivided and its remaining candidates are pruned again, until few remain.
    """
    cell_keys = [*_CELL_KEYS, *group_cols]

    def get_cell_centres(df: DataFrame, cell_size: float) -> DataFrame:
        centre = (
            ((col(f"cube_{axis}") + 0.5) * cell_size).alias(axis) for axis in _AXES
        )
        return (
            _assign_grid_cells(df, [cell_size])
            .select(*cell_keys)
            .distinct()
            .select(*group_cols, *centre)
        )

    nearby_cells = get_cell_centres(locations, _DENSE_CELL_SIZE_M).withColumn(
        "side", lit(_DENSE_CELL_SIZE_M)
    )
    for axis in _AXES:
        cell_index = floor(col(axis) / _DENSE_CELL_SIZE_M)
        nearby_cells = nearby_cells.withColumn(
            f"cube_{axis}", explode(sequence(cell_index - 2, cell_index + 2))
        )
    candidates = nearby_cells.join(
        _assign_grid_cells(points, [_DENSE_CELL_SIZE_M]).select(*cell_keys, "other"),
        cell_keys,
    )

    cell_size, centre_distance = _DENSE_CELL_SIZE_M, _chord_distance_to(col("other"))
    while True:
        # Slightly more than half the cell's diagonal.
        margin = 0.87 * cell_size
        candidates = _assign_grid_cells(candidates, [cell_size]).filter(
            centre_distance < 0.5 + margin
        )
        always_in_range = top_per_group(
            candidates.filter(centre_distance < 0.5 - margin).select(
                *cell_keys, "other.id"
            ),
            cell_keys,
            ["id"],
            limit,
        )
        id_bounds = always_in_range.groupBy(*cell_keys).agg(F.max("id").alias("bound"))
        remaining = materialise(
            candidates.join(id_bounds, cell_keys)
            .filter(col("other.id") <= col("bound"))
            .select(*cell_keys, "other")
        )
        if (
            cell_size < _MIN_CELL_SIZE_M
            or remaining.groupBy(*cell_keys)
            .count()
            .filter(col("count") > _CANDIDATE_THRESHOLD)
            .isEmpty()
        ):
            return (
                _assign_grid_cells(locations, [cell_size])
                .join(remaining, cell_keys)
                .select(*locations.columns, "other")
            )
        candidates = _assign_grid_cells(
            get_cell_centres(locations, cell_size / _CELL_GROWTH_FACTOR), [cell_size]
        ).join(remaining, cell_keys)
        cell_size /= _CELL_GROWTH_FACTOR


def _assign_grid_cells(points: DataFrame, cell_sizes: Sequence[float]) -> DataFrame:
    """Return one row per point and cell size, with the grid cell that contains the point."""
    exploded = points.withColumn("side", explode(lit(list(cell_sizes))))
    return exploded.withColumns(
        {f"cube_{axis}": floor(col(axis) / col("side")) for axis in _AXES}
    )


def _find_cells_in_radius(locations: DataFrame, cell_sizes: Sequence[int]) -> DataFrame:
    """Find the cells (at most eight) covering each search radius, at the first cell size of at least twice the radius."""
    radius, cell_size = col("reach"), col("side")
    search_cells = locations.withColumn(
        "side", coalesce(*(when(2 * radius <= size, size) for size in cell_sizes))
    )
    for axis in _AXES:
        cell_range = sequence(
            floor((col(axis) - radius) / cell_size),
            floor((col(axis) + radius) / cell_size),
        )
        search_cells = search_cells.withColumn(f"cube_{axis}", explode(cell_range))
    return search_cells
