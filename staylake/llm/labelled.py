"""Shared classifier helpers for the holdout split, training data sampling and prediction output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from staylake.llm.corpus import read_table, text_or_empty

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out for evaluation. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (as `label`) from the corpus labels table, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` documents for each of the labels 0 and 1, returning `doc_id`, `label` and `text`.

    Sampling uses a hash of the id, so it does not depend on partitioning. Null labels and ids are ignored.
    Conflicting labels for an id are resolved by majority vote, and ties are dropped. If an id has several
    texts, the lexicographically smallest is used.
    """
    votes_df = (
        labels_df.groupBy("doc_id")
        .agg(avg(col("label").cast("int")).alias("vote"))
        .filter(col("vote") != 0.5)
    )
    labelled_df = votes_df.join(docs_df.select("doc_id").distinct(), "doc_id").select(
        "doc_id", (col("vote") > 0.5).cast("int").alias("label")
    )
    negative_df, positive_df = (
        labelled_df.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        docs_df.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(negative_df.union(positive_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def build_predictions(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return each row's `doc_id`, `held_out`, `score` and `predicted` (1 if the score is at least `threshold`)."""
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
