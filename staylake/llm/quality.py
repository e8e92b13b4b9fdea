"""Score document quality with weighted k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of terms: hashed words, plus word-shape features that capture all-caps text,
symbols, menus and repetition in any language. A truncated SVD of the training TF-IDF matrix defines the latent
space (Deerwester et al., "Indexing by latent semantic analysis", 1990). The training vectors are broadcast, and
each task multiplies blocks of document vectors by all of them. Scoring is exact and needs no shuffle.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from staylake.llm.corpus import read_table, text_or_empty
from staylake.llm.labelled import (
    build_predictions,
    read_training_labels,
    sample_training_data,
)
from staylake.llm.staging import bounded_slices

QUALITY_THRESHOLD = 0.3

_WORD_BUCKETS = 2048
# Word-shape features: case, length, surrounding punctuation, and whether the word ends a repeated bigram.
_SHAPE_DIMENSIONS = (4, 4, 4, 2)
_CASE_PREDICATES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
_NUM_TERMS = _WORD_BUCKETS + int(np.prod(_SHAPE_DIMENSIONS))
_BLOCK_BYTES = 2 << 20
_BLOCK_PRODUCTS = 1 << 20


class QualityModel(NamedTuple):
    """A fitted model: per-term `idf`, the latent `basis`, and the training examples' unit `vectors` and `labels`."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return build_predictions(docs, quality_score(spark, model), QUALITY_THRESHOLD)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 2000,
    dimensions: int = 48
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is good), using at most `max_per_class` documents per class.

    This limit bounds the data that is collected and broadcast, regardless of corpus size or text length.
    """

    @arrow_udf("array<float>")
    def count_terms(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for block in bounded_slices(texts, _BLOCK_BYTES)
            for row in _term_counts(block)
        ]
        return pa.array(rows, pa.list_(pa.float32()))

    examples = sample_training_data(docs, labels, max_per_class)
    sample = examples.select(
        "doc_id", "label", count_terms(make_valid_utf8("text")).alias("counts")
    )
    sample = sample.toArrow().sort_by("doc_id")
    counts = pc.list_flatten(sample["counts"]).to_numpy().reshape(-1, _NUM_TERMS)
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tf_idf = _compute_tf_idf(counts, idf)
    basis = _top_singular_vectors(tf_idf, dimensions)
    return QualityModel(
        idf, basis, _l2_normalise(tf_idf @ basis), sample["label"].to_numpy()
    )


def quality_score(
    spark: SparkSession, model: QualityModel, *, neighbours: int = 7
) -> Column:
    """Score `text` as the fraction of its nearest neighbours labelled good, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar examples scores 0. This applies
    to null and empty texts, and to every text if the model has no labels.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        idf, basis, train_vectors, labels = broadcast_model.value
        blocks = [
            _l2_normalise(_compute_tf_idf(_term_counts(block), idf) @ basis)
            for block in bounded_slices(texts, _BLOCK_BYTES)
        ]
        return pa.array(vote(np.concatenate(blocks), train_vectors, labels, neighbours))

    return score(make_valid_utf8(text_or_empty())) if len(model.labels) else lit(0.0)


def vote(
    vectors: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's nearest neighbours, computed in blocks."""
    scores = np.zeros(len(vectors))
    kth_idx = max(len(train_vectors) - neighbours, 0)
    block_size = max(_BLOCK_PRODUCTS // len(train_vectors), 1)
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ train_vectors.T
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
        row_idx, neighbour_idx = np.nonzero(
            (similarities >= kth_similarity) & (similarities > 0)
        )
        weights = similarities[row_idx, neighbour_idx]
        positive, total = (
            np.bincount(row_idx, votes, len(similarities))
            for votes in (weights * labels[neighbour_idx], weights)
        )
        np.divide(
            positive, total, out=scores[start : start + block_size], where=total > 0
        )
    return scores


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Build the document-term count matrix, with one row per text and one column per term."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    row_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary

    stripped = pc.utf8_trim(vocab, string.punctuation)
    bucket = (
        pd.util.hash_array(np.asarray(pc.utf8_lower(stripped)), categorize=False)
        % _WORD_BUCKETS
    ).astype(int)
    case = np.select(
        [np.asarray(has_case(stripped)) for has_case in _CASE_PREDICATES], [1, 2, 3]
    )
    length = pc.utf8_length(stripped).to_numpy()
    punctuation_count = pc.utf8_length(vocab).to_numpy() - length
    shape = np.ravel_multi_index(
        (case, length // 3, punctuation_count, 0), _SHAPE_DIMENSIONS, mode="clip"
    )

    prev_token_ids = np.where(
        np.diff(row_idx, prepend=-1) == 0, np.roll(token_ids, 1), len(vocab)
    )
    is_repeat = pd.Index(
        (row_idx * (len(vocab) + 1) + prev_token_ids) * len(vocab) + token_ids
    ).duplicated()
    flat_idx = np.concatenate(
        (
            row_idx * _NUM_TERMS + bucket[token_ids],
            row_idx * _NUM_TERMS + _WORD_BUCKETS + shape[token_ids] + is_repeat,
        )
    )
    return (
        np.bincount(flat_idx, minlength=len(texts) * _NUM_TERMS)
        .reshape(-1, _NUM_TERMS)
        .astype(np.float32)
    )


def _compute_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, normalising word and shape features to equal weight."""
    return np.hstack(
        [
            _l2_normalise(features)
            for features in np.hsplit(np.sqrt(counts) * idf, [_WORD_BUCKETS])
        ]
    )


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:num_components].T
    )
