"""Tests for the quality and toxicity classifiers and their training data sampling."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, when

from staylake.llm.corpus import read_table
from staylake.llm.labelled import (
    build_predictions,
    read_training_labels,
    sample_training_data,
)
from staylake.llm.quality import document_quality, fit_quality, quality_score, vote
from staylake.llm.toxicity import (
    document_toxicity,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
    make_documents_with_ids,
)

CLASSIFIERS = [(fit_quality, quality_score), (fit_toxicity, toxicity_score)]


def make_labels(spark, rows):
    return create_local_table(spark, list(rows), "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "column", "least_recalls"),
    [
        (document_quality, "quality", (0.95, 0.99)),
        (document_toxicity, "toxic", (0.99, 0.85)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_dir, query, column, least_recalls
):
    scored_pdf = (
        query(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert scored_pdf.score.between(0, 1).all()
    for label, min_recall in enumerate(least_recalls):
        assert (
            scored_pdf.predicted[scored_pdf.held_out & (scored_pdf[column] == label)]
            == label
        ).mean() >= min_recall


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_ids = [
        row.doc_id for row in read_training_labels(spark, sample_dir, "toxic").collect()
    ]
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in training_ids
    )


def test_training_sample_deduplicates_drops_ties_and_respects_limit(spark):
    docs_df = make_documents_with_ids(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, "tied"),
            (3, None),
            (4, "unlabelled"),
            (None, "no id"),
            (5, "c"),
        ],
    )
    labels_df = make_labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (1, 0),
            (2, 0),
            (2, 1),
            (3, 0),
            (4, None),
            (None, 1),
            (5, 1),
            (9, 1),
        ],
    )
    assert collect_sorted_rows(sample_training_data(docs_df, labels_df, 10)) == [
        (1, 1, "a"),
        (3, 0, ""),
        (5, 1, "c"),
    ]
    assert collect_sorted_rows(
        sample_training_data(docs_df, labels_df, 1), "label"
    ) == [(0,), (1,)]


def test_blockwise_knn_vote_matches_brute_force():
    rng = np.random.default_rng(1)
    query_vectors, train_vectors = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in rng.normal(size=(2, 1500, 6))
    )
    labels = rng.integers(0, 2, len(train_vectors))
    similarities = query_vectors @ train_vectors.T
    neighbour_indices = np.argsort(-similarities, axis=1)[:, :7]
    expected = np.average(
        labels[neighbour_indices],
        weights=np.take_along_axis(similarities, neighbour_indices, axis=1),
        axis=1,
    )
    assert vote(query_vectors, train_vectors, labels, 7) == pytest.approx(expected)


def test_knn_vote_includes_ties_and_ignores_negative_similarity():
    train_vectors = np.array([[1.0, 0.0], [1.0, 0.0], [-1.0, 0.0]])
    for k in (1, 3):
        assert vote(
            np.array([[1.0, 0.0], [0.0, 0.0]]), train_vectors, np.array([1, 0, 1]), k
        ).tolist() == [0.5, 0]


def test_learns_word_interactions_that_linear_model_misses(spark):
    # XOR pattern: each fictional slur is toxic with one fictional group and harmless with the other.
    rng = random.Random(1)
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1000)]
    texts = [
        f"{('zorn', 'quap')[a]} {generate_text(i, 15)} {('elves', 'gnomes')[b]}"
        for i, (a, b) in enumerate(index_pairs)
    ]
    true_labels = [int(a == b) for a, b in index_pairs]
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, enumerate(true_labels[:800]))

    def compute_accuracy(rank):
        scored_df = build_predictions(
            docs_df,
            toxicity_score(spark, fit_toxicity(docs_df, labels_df, rank=rank)),
            0.5,
        )
        return np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in scored_df.where("doc_id >= 800").collect()
            ]
        )

    assert compute_accuracy(rank=4) >= 0.95
    assert compute_accuracy(rank=0) <= 0.8


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, fit, score):
    docs_df = make_edge_case_documents(spark)
    model = fit(
        docs_df, make_labels(spark, [(1, 0), (2, 1), (5, 1), (2**63 - 1, 0), (None, 1)])
    )
    scored_rows = build_predictions(docs_df, score(spark, model), 0.5).collect()
    assert len(scored_rows) == len(edge_case_rows())
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in scored_rows)
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert build_predictions(docs_df.limit(0), score(spark, model), 0.5).collect() == []


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_are_zero_without_training_labels(spark, fit, score):
    docs_df = documents(spark, [generate_text(1, 20), None])
    assert collect_sorted_rows(
        docs_df.select(
            score(spark, fit(docs_df, make_labels(spark, []))).alias("score")
        )
    ) == [(0,), (0,)]


def test_drops_long_document_ending_in_toxic_term(spark):
    train_df = documents(
        spark, [generate_text(i, 40) + " zornish" * (i % 2) for i in range(400)]
    )
    model = fit_toxicity(train_df, make_labels(spark, ((i, i % 2) for i in range(400))))
    toxic_suffix = when(col("doc_id") == 2**63 - 1, " ZORNISHLY!").otherwise("")
    docs_df = make_edge_case_documents(spark).withColumn(
        "text", concat("text", toxic_suffix)
    )
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_preserved(filtered_df, docs_df)
    assert (
        collect_sorted_rows(filtered_df, "doc_id")
        == collect_sorted_rows(docs_df, "doc_id")[:-1]
    )


def test_max_terms_downsamples_training_data(spark):
    train_df = documents(
        spark,
        [f"{generate_text(i // 2, 40)} {'zornish' * (i % 2)}" for i in range(200)],
    )
    labels_df = make_labels(spark, ((i, i % 2) for i in range(200)))
    small_vocab_size, large_vocab_size = (
        len(fit_toxicity(train_df, labels_df, max_terms=limit, steps=1).terms)
        for limit in (1000, 100_000)
    )
    assert 0 < small_vocab_size <= 500 < large_vocab_size
