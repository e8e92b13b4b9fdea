"""End-to-end pipeline tests on a corpus with synthetic toxic, duplicate, contaminated and edge-case rows."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from staylake.llm.corpus import read_table
from staylake.operators.small_tables import create_local_table
from staylake.storage import materialise, list_entry_names, get_checkpoint_dir
from tests.llm.samples import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    make_documents_with_ids,
)

BENCHMARK_ITEM = generate_text(-5000, 30)
TOXIC_IDS = set(range(100, 400, 3))
COPY, LEAK = 500, 501


@pytest.fixture(scope="module")
def tables(spark):
    # "zornish" is a made-up insult.
    rows = [
        (doc_id, generate_text(doc_id, 50) + " zornish" * (doc_id in TOXIC_IDS))
        for doc_id in range(100, 400)
    ]
    rows += [
        (COPY, generate_text(101, 50).upper()),
        (LEAK, f"{generate_text(LEAK, 50)} {BENCHMARK_ITEM}"),
        *edge_case_rows()[:-1],
    ]
    docs = make_documents_with_ids(spark, rows).withColumn(
        "source", when(col("doc_id") > 140, "web")
    )
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(100, 350)]
    return {
        "documents": with_clashing_columns(docs),
        "labels": create_local_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_table(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }


def test_each_stage_removes_only_its_target_rows(spark, tables, tmp_path):
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    results = [read_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], str(tmp_path))))
        assert_columns_preserved(results[-1].drop("shard", "slot"), results[0])

    ids = [{row.doc_id for row in result.collect()} for result in results]
    assert [ids[stage] - ids[stage + 1] for stage in range(3)] == [
        TOXIC_IDS,
        {COPY, 2, 3},
        {LEAK},
    ]
    clean, mixed, sharded = (result.toPandas() for result in results[3:])
    assert clean.source.isna().mean() < 0.2 and 0.4 < mixed.source.isna().mean() < 0.5
    assert ids[5] == ids[4] < ids[3] and len(sharded) == len(mixed)
    assert (
        set(sharded.shard) == set(range(8))
        and (sharded.groupby("text").shard.nunique() == 1).all()
    )


def test_empty_corpus_produces_empty_shards_and_retains_only_final_checkpoint(
    spark, tables, tmp_path
):
    for name, table in tables.items():
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    n_checkpoints_before = len(list_entry_names(spark, get_checkpoint_dir(spark)))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(list_entry_names(spark, get_checkpoint_dir(spark)))
        == n_checkpoints_before + 1
    )
    assert len(list(tmp_path.glob("*.parquet"))) == len(tables)
    assert (result.columns, result.count()) == (
        [*tables["documents"].columns, "shard", "slot"],
        0,
    )
