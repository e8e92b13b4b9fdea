"""Tests for temperature weights against closed-form values, and for sampling against token budgets."""

import math

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from staylake.llm.corpus import read_table
from staylake.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    mix_sources,
    compute_source_budgets,
    temperature_mix,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def collect_budgets(spark, token_counts, config):
    sources = create_local_table(
        spark, [(count,) for count in token_counts], "n_tokens long"
    )
    return compute_source_budgets(sources, config).orderBy("n_tokens").toPandas()


def test_exponent_achieves_target_entropy(spark):
    # An exponent of 0.5 turns a 1:9 token ratio into a 1:3 weight ratio.
    entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    budgets = collect_budgets(
        spark, [100, 900], MixtureConfig(target_entropy=entropy, budget_share=1)
    )
    assert list(budgets.exponent) == pytest.approx([0.5, 0.5], abs=1e-5)
    assert (list(budgets.budget), list(budgets.epochs), list(budgets.remainder)) == (
        [250, 750],
        [2, 0],
        [50, 750],
    )


def test_max_epochs_limits_upsampling(spark):
    budgets = collect_budgets(
        spark, [100, 900], MixtureConfig(target_entropy=1, max_epochs=2, budget_share=1)
    )
    assert budgets.exponent[0] == pytest.approx(math.log(4, 9), abs=1e-5)
    assert list(budgets.budget) == [200, 800]


def test_nearly_balanced_sources_are_not_reweighted(spark):
    budgets = collect_budgets(spark, [500, 500, 520], MixtureConfig(budget_share=0.5))
    assert (budgets.exponent[0], list(budgets.budget)) == (1, [250, 250, 260])


def test_balanced_sources_keep_every_document_once(spark):
    docs = documents(spark, [generate_text(seed, 10 + seed % 7) for seed in range(90)])
    mixed = mix_sources(docs.withColumn("source", col("doc_id") % 3))
    assert collect_sorted_rows(mixed, "doc_id", "text") == collect_sorted_rows(docs)


def test_rejects_budget_share_above_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget_share=3, max_epochs=2)


def test_sampling_follows_block_permutation_up_to_each_budget(spark):
    source = when(col("id") < 100, "rare").when(col("id") >= 500, "hot")
    text = repeat(lit("word "), (col("id") % 19 + 1).cast("int"))
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )
    total_tokens = sum(doc_id % 19 + 1 for doc_id in range(3000))
    config = MixtureConfig(target_entropy=0.8, budget_share=1)

    def collect_sample(df, mixture_config):
        sampled_df = (
            sample_mixture(df, mixture_config)
            .select("row.doc_id", "row.source", "*")
            .drop("row")
        )
        return (
            sampled_df.orderBy("doc_id", "epoch").toPandas().fillna({"source": "none"})
        )

    sampled = collect_sample(docs, config)
    assert sampled.equals(collect_sample(docs.repartition(7), config))
    assert list(sampled.doc_id) != list(
        collect_sample(
            docs, MixtureConfig(target_entropy=0.8, budget_share=1, seed=1)
        ).doc_id
    )
    for source_name, n_docs in {"rare": 100, "none": 400, "hot": 2500}.items():
        source_rows = sampled[sampled.source == source_name]
        assert (
            abs(source_rows.n_tokens.sum() - source_rows.weight.iloc[0] * total_tokens)
            <= 10
        )
        assert (source_rows.groupby("epoch").doc_id.nunique().iloc[:-1] == n_docs).all()
    upsampled = sampled[sampled.source == "none"]
    last_epoch_counts = (
        upsampled[upsampled.epoch == 1]
        .sort_values("block_order")
        .groupby("block", sort=False)
        .size()
    )
    assert (
        len(last_epoch_counts) > 1
        and (
            last_epoch_counts
            == upsampled[upsampled.epoch == 0]
            .groupby("block")
            .size()[last_epoch_counts.index]
        )
        .iloc[:-1]
        .all()
    )


def test_full_epochs_repeat_every_non_blank_edge_case_row(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "source", lit(None).cast("string")
    )
    mixed = mix_sources(docs, MixtureConfig(budget_share=2))
    assert_columns_preserved(mixed, docs)
    non_blank = docs.where(col("text").rlike(r"\S"))
    assert collect_sorted_rows(mixed, "doc_id", "text") == collect_sorted_rows(
        non_blank.union(non_blank), "doc_id", "text"
    )
    assert mix_sources(docs.limit(0)).collect() == []


def test_every_sample_source_meets_its_token_budget(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").toPandas()
    token_counts = docs.text.map(lambda text: len(text.encode().split())).groupby(
        docs.source
    )
    sampled = temperature_mix(spark, medium_dir).toPandas()
    raw_weights = token_counts.sum() ** sampled.exponent[0]
    budget_error = (
        sampled.groupby("source").n_tokens.sum()
        - raw_weights / raw_weights.sum() * token_counts.sum().sum()
    )
    assert (budget_error.abs() <= token_counts.max() / 2 + 1).all()
