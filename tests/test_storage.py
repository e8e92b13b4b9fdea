"""Tests for tables, snapshots, saved results and the shared checkpoint directory."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, desc, floor, lit, pmod, xxhash64

from staylake import (
    CALENDAR,
    LISTINGS,
    RawHistory,
    ResultStore,
    Warehouse,
    open_market,
    storage,
)
from staylake.operators.small_tables import create_local_table
from staylake.operators.snapshots import build_snapshot_filter
from staylake.sources.file_layout import is_clustered
from staylake.sources.results import restore_saved_order
from tests.comparison import collect_sorted_rows

SCHEMA = "id bigint, city string, snapshot_date string"
ROWS = [
    (1, "007", "2025-01-01"),
    (2, "007", "2025-02-01"),
    (3, "a/b=c 5%+'", "2025-01-15"),
    (4, "a/b=c 5%+'", "2025-01-01"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables") / "with space and 5%20"
    test_warehouse = Warehouse(spark, str(root))
    df = create_local_table(spark, ROWS, SCHEMA)
    test_warehouse.table("listings").overwrite_partitions(df)
    test_warehouse.table("calendar").overwrite_partitions(df.filter("id <> 2"))
    return test_warehouse


def test_new_database_discovers_existing_tables_on_disk(spark, warehouse):
    reopened = Warehouse(spark, warehouse.root, database="found_again")
    assert collect_sorted_rows(reopened.history(LISTINGS)) == ROWS
    assert collect_sorted_rows(reopened.snapshots(LISTINGS)) == sorted(
        row[1:] for row in ROWS
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM found_again.listings")) == ROWS
    assert Warehouse(spark, warehouse.root).database == "found_again"


def test_rejects_database_with_mismatched_location(spark, warehouse):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, database=warehouse.database)


def test_current_market_selects_latest_matching_snapshots(warehouse):
    def collect_ids(df):
        return [id for (id,) in collect_sorted_rows(df, "id")]

    assert collect_ids(warehouse.latest(LISTINGS)) == [2, 3]
    assert collect_ids(warehouse.latest(CALENDAR)) == [1, 3]
    assert collect_ids(warehouse.current().rows(CALENDAR, matching=LISTINGS)) == [3]
    assert collect_ids(warehouse.current(cities=["007"]).rows(LISTINGS)) == [2]
    assert collect_ids(warehouse.current(until="2025-01-14").rows(LISTINGS)) == [1, 4]
    assert collect_ids(warehouse.current(cities=[]).rows(LISTINGS)) == []


def test_snapshot_filter_falls_back_to_join_above_limit(spark):
    df = create_local_table(spark, ROWS, SCHEMA)
    assert (
        collect_sorted_rows(
            df.transform(build_snapshot_filter(df, newest_only=True, most_listed=1))
        )
        == ROWS[1:3]
    )


def test_open_market_detects_source_type(spark, warehouse, sample_dir):
    assert isinstance(open_market(spark, warehouse.root), Warehouse)
    assert isinstance(open_market(spark, sample_dir), RawHistory)
    with pytest.raises(LookupError, match="Nothing has been stored"):
        warehouse.table("reviews").read()


def test_raw_history_reads_partitioned_parquet(spark, tmp_path):
    df = create_local_table(spark, ROWS, SCHEMA)
    df.write.partitionBy("city", "snapshot_date").parquet(
        f"{tmp_path}/raw_listings.parquet"
    )
    assert (
        collect_sorted_rows(RawHistory(spark, str(tmp_path)).latest(LISTINGS))
        == ROWS[1:3]
    )


def test_overwrite_partitions_matches_columns_by_name_and_ignores_static_mode(
    spark, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "static"})
    table = Warehouse(spark).table("things", ["city"])
    table.overwrite_partitions(
        create_local_table(
            spark, [("a1", "b1", "alder")], "a string, b string, city string"
        )
    )
    table.overwrite_partitions(
        create_local_table(
            spark, [("birch", "b2", "a2")], "city string, b string, a string"
        )
    )
    assert collect_sorted_rows(table.read()) == [
        ("a1", "b1", "alder"),
        ("a2", "b2", "birch"),
    ]


def test_is_clustered_distinguishes_clustered_from_interleaved_rows(spark):
    df = spark.range(0, 6_000, numPartitions=20)
    assert is_clustered(df.withColumn("city", floor(col("id") / 60)), ["city"])
    assert not is_clustered(df.withColumn("city", col("id") % 100), ["city"])


def test_save_sorted_replaces_previous_result_and_preserves_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store = ResultStore(spark)
    store.save("numbers", spark.range(5))
    saved_df = store.save_sorted("numbers", spark.range(100, 200).orderBy(desc("id")))
    assert len(saved_df.inputFiles()) > 1
    for df in (saved_df, restore_saved_order(store.load("numbers"))):
        assert [row.id for row in df.collect()] == list(range(199, 99, -1))


def test_materialise_writes_to_session_checkpoint_dir(spark):
    files = storage.materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_run_step_releases_only_its_own_intermediate_tables(spark, tmp_path):
    def is_stored(df):
        return all(storage.exists(spark, file) for file in df.inputFiles())

    def double_ids(df):
        intermediate_dfs.append(storage.materialise(df.withColumn("id", 2 * col("id"))))
        return intermediate_dfs[-1]

    def quadruple_ids(df):
        intermediate_dfs.append(storage.run_step(double_ids, df))
        return double_ids(intermediate_dfs[-1])

    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    intermediate_dfs = []
    upstream_df = storage.materialise(source_df)
    result_df = storage.run_step(quadruple_ids, upstream_df)
    assert [is_stored(df) for df in (upstream_df, *intermediate_dfs)] == [
        True,
        False,
        False,
        False,
    ]

    for df in (source_df, upstream_df, result_df.select("id")):
        storage.release(df)
    assert is_stored(source_df) and not is_stored(upstream_df)
    assert collect_sorted_rows(result_df) == [(0,), (4,), (8,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def inject_failure(
    patch: pytest.MonkeyPatch, function_name: str, call_number: int
) -> None:
    """Make the nth call to a storage function fail, simulating a job killed just before that call."""
    call_counter = itertools.count(1)
    original = getattr(storage, function_name)

    def fail_on_nth_call(*args):
        if next(call_counter) == call_number:
            raise KeyboardInterrupt
        return original(*args)

    patch.setattr(storage, function_name, fail_on_nth_call)


FAILURE_POINTS = [
    ("write_text", 1),
    ("write_text", 2),
    ("rename", 1),
    ("rename", 2),
    ("remove", 1),
]


@pytest.mark.parametrize(("step", "call"), [*FAILURE_POINTS, ("write_text", 3)])
def test_rewrite_is_atomic_when_interrupted(spark, step, call):
    original_warehouse = Warehouse(spark)
    table = original_warehouse.table("listings")
    table.overwrite_partitions(create_local_table(spark, ROWS, SCHEMA))
    table.rewrite(table.read().withColumn("id", col("id").cast("string")))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure(patch, step, call)
        table.rewrite(table.read().withColumn("id", col("id").cast("bigint")))

    reopened = Warehouse(
        spark, original_warehouse.root, database=f"after_{step}_{call}"
    ).table("listings")
    assert collect_sorted_rows(reopened.read()) == (
        ROWS if step == "remove" else [(str(id), *rest) for id, *rest in ROWS]
    )
    reopened.rewrite(reopened.read().withColumn("id", col("id").cast("bigint")))
    assert collect_sorted_rows(reopened.read()) == ROWS


def rewrite_in_groups(spark, table, attempt: str, job: str = "relabel") -> None:
    """Rewrite the table in four partition groups, tagging each row with the attempt that wrote it."""
    bytes_per_commit = storage.get_folder_size(spark, table.location) * 2 // 7
    table.rewrite(
        table.read().withColumn("attempt", lit(attempt)),
        job=job,
        bytes_per_commit=bytes_per_commit,
    )


@pytest.mark.parametrize(
    ("step", "call", "change", "groups_kept"),
    [
        ("write_text", 3, None, [0, 1]),
        ("write_text", 4, None, [0, 1, 2]),
        ("rename", 1, None, [1, 2]),
        ("write_text", 3, "job", []),
        ("write_text", 3, "table", []),
    ],
)
def test_interrupted_rewrite_resumes_from_completed_groups(
    spark, step, call, change, groups_kept
):
    rows = [*ROWS, *((id, f"city {id % 3}", f"2025-01-{id}") for id in range(10, 26))]
    table = Warehouse(spark).table("listings")
    table.overwrite_partitions(create_local_table(spark, rows, SCHEMA))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure(patch, step, call)
        rewrite_in_groups(spark, table, "first")
    assert collect_sorted_rows(table.read()) == rows

    if change == "table":
        rows[0] = (0, *rows[0][1:])
        table.overwrite_partitions(create_local_table(spark, rows[:1], SCHEMA))
    rewrite_in_groups(
        spark, table, "second", job="other" if change == "job" else "relabel"
    )

    result_df = table.read().withColumn(
        "group", pmod(xxhash64("city", "snapshot_date"), 4)
    )
    assert collect_sorted_rows(result_df, "id", "city", "snapshot_date") == rows
    expected = {
        (group, "first" if group in groups_kept else "second") for group in range(4)
    }
    assert set(collect_sorted_rows(result_df, "group", "attempt")) == expected


@pytest.mark.parametrize(("step", "call"), FAILURE_POINTS)
def test_save_is_atomic_when_interrupted(spark, step, call):
    store = ResultStore(spark)
    store.save("numbers", spark.range(1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure(patch, step, call)
        store.save("numbers", spark.range(2))
    assert store.load("numbers").count() == (2 if step == "remove" else 1)
    assert store.save("numbers", spark.range(3)).count() == 3


def test_save_keeps_previous_result_on_task_failure_and_archives_results_from_other_runs(
    spark, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    spark.range(1).write.parquet(store.path("numbers"))
    with pytest.raises(Exception, match="task lost"):
        store.save(
            "numbers",
            spark.range(5).filter(assert_true(col("id") < 4, "task lost").isNull()),
        )
    assert store.load("numbers").count() == 1

    for row_count in (2, 3):
        store.save("numbers", spark.range(row_count))
    (archived_path,) = tmp_path.glob("versions/results/numbers/*-*")
    assert spark.read.parquet(str(archived_path)).count() == 1
