"""Tests that compare the generic operators with brute-force reference implementations."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    nullifzero,
    sort_array,
    when,
)

from staylake.operators.components import connected_components
from staylake.operators.joins import lookup_join
from staylake.operators.neighbours import nearest_neighbours
from staylake.operators.nights import pack_nights, unpack_nights
from staylake.operators.ranking import exact_median, compute_cumulative_counts
from staylake.operators.regression import fit_per_group
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows


def test_cumulative_counts_and_medians_are_exact(spark):
    rng = random.Random(0)
    values = [
        0.0,
        5e-324,
        -1e300,
        1e300,
        1.0,
        -1.0,
        *(round(rng.gauss(50, 60), 1) for _ in range(80)),
    ]
    groups = {
        key: rng.choices(values, k=size)
        for key, size in (("a", 400), ("b", 7), ("c", 1), (None, 30))
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ] + [("unpriced", None)]
    df = create_local_table(spark, rows, "key string, value double")

    assert set(
        collect_sorted_rows(compute_cumulative_counts(df, ["key"], "value"))
    ) == {
        (key, value, sum(other <= value for other in samples), len(samples))
        for key, samples in groups.items()
        for value in samples
    }
    medians = dict(exact_median(df, ["key"], "value", "median").collect())
    assert medians == {
        key: statistics.median(samples) for key, samples in groups.items()
    }


def test_pack_nights_round_trip_drops_only_duplicates(spark):
    day = when(
        col("id") % 50 != 0, date_from_unix_date((col("id") * 7 % 111 - 60).cast("int"))
    )
    calendar_df = spark.range(500).select(
        (col("id") % 2).alias("key"),
        day.alias("calendar_date"),
        nullifzero(col("id") % 3).alias("value"),
    )
    nights_df = unpack_nights(pack_nights(calendar_df, ["key"], value=col("value")))
    dated_df = calendar_df.dropna(subset="calendar_date")
    expected_df = dated_df.groupBy("key", "calendar_date").agg(
        F.min("value").alias("value")
    )
    assert collect_sorted_rows(nights_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = create_local_table(
        spark, [(1, "a"), (2, None), (3, "c")], "id int, key string"
    )
    lookup_df = create_local_table(
        spark, [("a", 10), (None, 20)], "key string, value int"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (1, "a", 10),
        (2, None, 20),
        (3, "c", None),
    ]


def test_connected_components_handles_long_chains_and_stars_across_tasks(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    chain = random.Random(0).sample(range(2**60, 2**60 + 500), 500)
    edges = [
        *(("a", *pair) for pair in itertools.pairwise(chain)),
        *(("a", -1, leaf) for leaf in range(200)),
        *[("a", 900, 901), ("a", 901, 900), ("a", 950, 950)],
        *[("b", 0, 900), ("b", 1, 2)],
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "graph string, source bigint, target bigint"),
        ["graph"],
    )
    members_df = components_df.groupBy("graph", "component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "graph", "nodes") == [
        ("a", list(range(-1, 200))),
        ("a", [900, 901]),
        ("a", sorted(chain)),
        ("b", [0, 900]),
        ("b", [1, 2]),
    ]


def _haversine_metres(point1: tuple, point2: tuple) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return math.floor(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
        + 0.5
    )


def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(spark):
    rng = random.Random(0)

    def sample_points(
        lat: float, lon: float, std_degrees: float, count: int
    ) -> list[tuple]:
        return [
            (
                rng.gauss(lat, std_degrees),
                (rng.gauss(lon, std_degrees) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = [
        *[(48.0, 11.0)] * 100,
        *sample_points(48, 11, 0.00001, 60),
        *sample_points(48, 11, 0.002, 120),
        *sample_points(48, 11, 0.05, 80),
        *sample_points(0, 180, 0.005, 40),
        *[(90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(30)],
        (-30.0, -60.0),
    ]
    rng.shuffle(points)
    expected = []
    for id, point in enumerate(points):
        candidate_ids = (
            other_id for other_id in range(id % 2, len(points), 2) if other_id != id
        )
        nearest = sorted(
            (_haversine_metres(point, points[other_id]), other_id)
            for other_id in candidate_ids
        )[:5]
        expected += [
            (id, rank, neighbour)
            for rank, neighbour in enumerate(nearest, 1)
            if neighbour[0] <= 2_000
        ]

    rows = [(id, id % 2, *point) for id, point in enumerate(points)]
    points_df = create_local_table(
        spark, rows, "id int, kind int, latitude double, longitude double"
    )
    assert (
        collect_sorted_rows(
            nearest_neighbours(points_df, ["kind"], 5, 2_000),
            "id",
            "neighbour_rank",
            "neighbour",
        )
        == expected
    )


@pytest.mark.parametrize("penalty", [0.0, 2.5])
def test_regressions_solve_the_normal_equations(spark, penalty):
    rng = np.random.default_rng(0)
    groups = {
        key: rng.normal(100 * key, 1 + key, (size, 3))
        for key, size in enumerate((5, 200))
    }
    rows = [(key, *row) for key, samples in groups.items() for row in samples.tolist()]
    fits_df = fit_per_group(
        create_local_table(spark, rows, "key int, a double, b double, y double"),
        ["key"],
        "ab",
        "y",
        penalty,
    )

    for (key, size, *coefficients), samples in zip(
        collect_sorted_rows(fits_df), groups.values(), strict=True
    ):
        design_matrix = np.column_stack([np.ones(size), samples[:, :2]])
        expected = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, penalty, penalty]),
            design_matrix.T @ samples[:, 2],
        )
        assert coefficients == pytest.approx(expected.tolist(), rel=1e-6), key


@pytest.mark.parametrize("ids_follow_position", [False, True])
def test_nearest_neighbours_of_distinct_points_within_one_metre(
    spark, ids_follow_position
):
    rng = random.Random(1)
    points = [
        (48 + rng.random() * 8e-6, 11 + rng.random() * 12e-6) for _ in range(700)
    ] + [(48.0001, 11.0)]
    if ids_follow_position:
        points.sort()
    expected = []
    for id, point in enumerate(points):
        nearest = sorted(
            (_haversine_metres(point, other), other_id)
            for other_id, other in enumerate(points)
            if other_id != id
        )
        expected += [
            (id, rank, neighbour) for rank, neighbour in enumerate(nearest[:5], 1)
        ]

    rows = [(id, 0, *point) for id, point in enumerate(points)]
    points_df = create_local_table(
        spark, rows, "id int, kind int, latitude double, longitude double"
    )
    assert (
        collect_sorted_rows(
            nearest_neighbours(points_df, ["kind"], 5, 2_000),
            "id",
            "neighbour_rank",
            "neighbour",
        )
        == expected
    )
