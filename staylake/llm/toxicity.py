"""Score the toxicity of documents with a factorization machine over their hashed words.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to its log-odds (Rendle, "Factorization machines", 2010). This captures interactions that a linear model
cannot, such as a word that is harmless alone but toxic when the text also mentions a group.

Spark tokenises and hashes the texts. The model is fitted on a bounded sample, and scoring needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, arrow_udf, lit, pmod, size, transform

from staylake.llm.corpus import read_table, text_or_empty
from staylake.llm.labelled import (
    build_predictions,
    read_training_labels,
    sample_training_data,
)
from staylake.llm.staging import bounded_slices
from staylake.llm.words import let, normalised_words
from staylake.storage import materialise

TOXICITY_THRESHOLD = 0.5

_TERM_BUCKETS = 1 << 22
_STEM_LENGTH = 5
_BLOCK_TERMS = 1 << 18
_BATCH_SIZE = 128
_BIAS_STEP = 1.0
_WEIGHT_STEP = 0.3
_FACTOR_STEP = 1.0
_FACTOR_DECAY = 0.1
# Additive smoothing: every term gets this many pseudo-observations that favour neither class.
_SMOOTHING_COUNT = 30


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, plus a weight and a column of `factors` per hash in `terms` (sorted ascending)."""

    bias: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


class _SparseTermMatrix(NamedTuple):
    """Binary document-term matrix in COO format (`row`, `term`), with a per-row `scale` for pairwise interactions."""

    row: np.ndarray
    term: np.ndarray
    scale: np.ndarray


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labels outside the held-out fold."""
    score = toxicity_score(spark, train_corpus_toxicity_model(spark, data_dir))
    return build_predictions(
        read_table(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD
    )


def train_corpus_toxicity_model(
    spark: SparkSession, data_dir: str
) -> FactorizationMachine:
    """Train a toxicity model on the documents and training labels in a corpus directory."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def toxicity_score(spark: SparkSession, model: FactorizationMachine) -> Column:
    """Return the probability that the `text` column is toxic. Null, empty or fully out-of-vocabulary text scores 0.

    The model is broadcast. It has at most one entry per hash bucket.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(term_lists: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_model.value)
        probabilities = []
        for block in bounded_slices(term_lists, _BLOCK_TERMS):
            matrix = _build_term_matrix(block, local_model.terms)
            probabilities.append(
                _predict(local_model, matrix)[0]
                * (np.bincount(matrix.row, minlength=len(block)) > 0)
            )
        return pa.array(np.concatenate(probabilities))

    return score(_hashed_terms()) if len(model.terms) else lit(0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 5000,
    max_terms: int = 8_000_000,
    rank: int = 4,
    steps: int = 200,
) -> FactorizationMachine:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic), using at most `max_per_class` documents per class.

    Only term hashes are collected to the driver, not the texts. Long texts are never truncated; fewer documents
    are sampled instead, so that the sample has at most `max_terms` hashes. `rank` is the latent dimension, and 0
    gives a linear model. Unless both classes are present, the model is empty and scores everything 0.
    """
    sampled_docs = sample_training_data(docs, labels, max_per_class)
    examples = materialise(
        sampled_docs.select("doc_id", "label", _hashed_terms().alias("terms"))
    )
    sizes = (
        examples.select(F.hash("doc_id").alias("turn"), size("terms").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    if len(
        overflow_hashes := sizes["turn"].filter(
            np.cumsum(sizes["size"], dtype=np.int64) > max_terms
        )
    ):
        examples = examples.filter(F.hash("doc_id") < overflow_hashes[0].as_py())
    sample = examples.toArrow().sort_by("doc_id")
    return _train(
        sample["terms"].combine_chunks(), sample["label"].to_numpy(), rank, steps
    )


def _hashed_terms() -> Column:
    """Return the distinct hash buckets of a text's words and stems. Stems generalise to unseen inflections."""

    def hash_to_buckets(words: Column) -> Column:
        word_buckets = transform(words, lambda word: pmod(F.hash(word), _TERM_BUCKETS))
        stem_buckets = transform(
            words,
            lambda word: pmod(F.hash(word.substr(1, _STEM_LENGTH)), _TERM_BUCKETS),
        )
        return array_union(word_buckets, stem_buckets)

    return let(normalised_words(text_or_empty()), hash_to_buckets)


def _build_term_matrix(
    term_lists: pa.Array, vocabulary: np.ndarray
) -> _SparseTermMatrix:
    hashes = term_lists.flatten().to_numpy()
    indices = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    in_vocab = vocabulary[indices] == hashes
    lengths = pc.list_value_length(term_lists).to_numpy()
    return _SparseTermMatrix(
        np.repeat(np.arange(len(lengths)), lengths)[in_vocab],
        indices[in_vocab],
        1 / np.maximum(lengths, 1),
    )


def _predict(
    model: FactorizationMachine, matrix: _SparseTermMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability and latent vector sum. Pairwise interactions are (sum(v)^2 - sum(v^2)) / 2."""
    num_docs = len(matrix.scale)
    vectors = model.factors.take(matrix.term, axis=1)
    factor_sums = np.array(
        [np.bincount(matrix.row, factor, num_docs) for factor in vectors]
    ).reshape(-1, num_docs)
    interactions = (
        (factor_sums**2).sum(axis=0)
        - np.bincount(matrix.row, (vectors**2).sum(axis=0), num_docs)
    ) / 2
    log_odds = (
        model.bias
        + np.bincount(matrix.row, model.weights[matrix.term], num_docs)
        + matrix.scale * interactions
    )
    return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def _train(
    term_lists: pa.Array, labels: np.ndarray, rank: int, steps: int
) -> FactorizationMachine:
    """Minimise the logistic loss with mini-batch AdaGrad."""
    terms, doc_freq = np.unique(term_lists.flatten().to_numpy(), return_counts=True)
    vocab_mask = (doc_freq > 1) & (0 < labels.sum() < len(labels))
    terms, doc_freq = terms[vocab_mask], doc_freq[vocab_mask]
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.zeros(1),
        terms,
        np.zeros(len(terms)),
        rng.normal(0, 0.05, (rank, len(terms))),
    )
    if not len(terms):
        return model

    parameters = (model.bias, model.weights, model.factors)
    toxic_blocks = bounded_slices(term_lists.filter(labels == 1), _BLOCK_TERMS)
    toxic_freq = sum(
        np.bincount(_build_term_matrix(block, terms).term, minlength=len(terms))
        for block in toxic_blocks
    )
    learning_rates = (
        _BIAS_STEP,
        _WEIGHT_STEP * _toxic_log_ratio(toxic_freq, doc_freq - toxic_freq) ** 4,
        _FACTOR_STEP,
    )
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        batch = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        gradients = _gradients(
            model, _build_term_matrix(term_lists.take(batch), terms), labels[batch]
        )
        for param, rate, accumulator, gradient in zip(
            parameters, learning_rates, accumulators, gradients, strict=True
        ):
            accumulator += gradient**2
            param -= rate * gradient / np.sqrt(accumulator)
    return model


def _gradients(
    model: FactorizationMachine, matrix: _SparseTermMatrix, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the batch loss with respect to the bias, weights and factors."""
    probabilities, factor_sums = _predict(model, matrix)
    errors = probabilities - labels
    vectors = model.factors.take(matrix.term, axis=1)
    entry_grads = (errors * matrix.scale)[matrix.row] * (
        factor_sums.take(matrix.row, axis=1) - vectors
    )
    term_grads = [
        np.bincount(matrix.term, values, len(model.terms))
        for values in (errors[matrix.row], *entry_grads)
    ]
    factor_grads = (
        np.array(term_grads[1:]).reshape(model.factors.shape)
        + _FACTOR_DECAY * model.factors
    )
    return errors.sum(keepdims=True), term_grads[0], factor_grads


def _toxic_log_ratio(toxic_freq: np.ndarray, clean_freq: np.ndarray) -> np.ndarray:
    """Return each term's smoothed toxic-to-clean log-count ratio, floored at 0, to scale its weight's learning rate.

    Without this scaling, hundreds of neutral words in a long text would outweigh a single insult
    (Wang and Manning, "Baselines and bigrams", 2012).
    """
    prior = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2)
    return np.log(
        (toxic_freq / prior + _SMOOTHING_COUNT)
        / (clean_freq / (1 - prior) + _SMOOTHING_COUNT)
    ).clip(min=0)
