"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

1. Select each item's highest-weighted shingles as anchors, until the remaining weight is below the threshold. Every
   copy then contains an anchor, wherever it was edited (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
2. Look up every document shingle in the anchor index. The index is broadcast, so only the matches are
   shuffled.
3. Score every passage around a match by the exact weight of the shingles it shares with the item.

Only built-in Spark functions run on the executors.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from staylake.llm.corpus import pack_with_row_key, read_table, row_key, text_or_empty
from staylake.llm.staging import prepare_lookup_table
from staylake.llm.words import normalised_words
from staylake.storage import materialise

# For longer passages, join the surrounding words back in afterwards instead of copying them into every anchor hit.
_CARRIED_WORDS = 512


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching passages against benchmark items.

    A passage matches if its similarity, the weighted fraction of the item's shingles it contains, reaches
    `threshold`. A shingle found in n distinct items has weight 1/n, which down-weights shared templates. A passage
    is as long as the item, padded on both sides by 1 - `threshold` of that length to allow for insertions. An
    index larger than `max_index_rows` is searched in batches of roughly that size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs two words or more, and the threshold must be above 0 and at most 1."
            )


DEFAULT_MATCHING_CONFIG = MatchingConfig()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a corpus and report whether each document contains a benchmark item, along with the best match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `n_items`, with the best match's `item_id` and `similarity`.

    The smallest `item_id` breaks ties. Clean documents, including null or empty ones, get a null item and similarity 0.
    """
    best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"]
    matches_df = (
        find_benchmark_matches(docs_df, benchmark_df, config)
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs_df.select("doc_id", row_key().alias("key"))
        .join(prepare_lookup_table(matches_df), "key", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "item_id",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys_df = prepare_lookup_table(
        find_benchmark_matches(docs_df, benchmark_df, config).select("key").distinct()
    )
    return (
        pack_with_row_key(docs_df)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Return the row `key`, `item_id` and `similarity` of each matching document and benchmark item pair.

    `benchmark_df` must have `item_id` and `text` columns. Case, punctuation and whitespace are ignored. Items shorter
    than one shingle, including null or empty ones, are not evidence of contamination and never match. Items and
    documents are compared without truncation.
    """
    words = normalised_words(text_or_empty()).alias("words")
    items_df = benchmark_df.select("item_id", words).withColumn(
        "item", xxhash64("words")
    )
    items_df = materialise(
        items_df.filter(size("words") >= config.shingle_words).distinct()
    )
    weights_df = materialise(
        _compute_shingle_weights(items_df.select("item", "words").distinct(), config)
    )
    regions_df = _find_candidate_regions(
        docs_df.select(row_key().alias("key"), words), weights_df, config
    )
    similarities_df = _compute_similarities(
        regions_df, weights_df, config.shingle_words
    )
    matches_df = similarities_df.filter(col("similarity") >= config.threshold).join(
        items_df.select("item", "item_id"), "item"
    )
    return matches_df.select("key", "item_id", "similarity")


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `words` into one row per shingle, adding its `start` offset and `shingle` hash."""
    last_start = size("words") - shingle_words
    starts_df = df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return starts_df.withColumn(
        "shingle", xxhash64(F.slice("words", col("start") + 1, shingle_words))
    )


def _compute_shingle_weights(items_df: DataFrame, config: MatchingConfig) -> DataFrame:
    """Compute `weight` and `is_anchor` per `item` and `shingle`, with the item's `total` weight and passage `span`."""
    padding = ceil(size("words") * (1 - config.threshold)).cast("int")
    spans_df = items_df.withColumn("span", size("words") + 2 * padding)
    shingles_df = (
        _explode_shingles(spans_df, config.shingle_words)
        .select("item", "span", "shingle")
        .distinct()
    )
    # Use integer weights so sums do not depend on aggregation order.
    inverse_frequency_df = shingles_df.groupBy("shingle").agg(
        ceil(10**9 / count("*")).alias("weight")
    )
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    weighted_df = shingles_df.join(inverse_frequency_df, "shingle").withColumn(
        "total", F.sum("weight").over(item_window)
    )
    return weighted_df.withColumn(
        "is_anchor", cumulative_weight / col("total") >= config.threshold
    )


def _find_candidate_regions(
    docs_df: DataFrame, weights_df: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return `key`, `item`, `first` word position and `words` for regions covering every passage with an anchor hit.

    Each text is split into passage-length chunks. A region is a chunk with a hit plus its two adjacent chunks.
    """
    anchors_df = weights_df.filter("is_anchor").select("item", "span", "shingle")
    num_batches = max(math.ceil(anchors_df.count() / config.max_index_rows), 1)
    shingles_df = _explode_shingles(docs_df, config.shingle_words)
    region_start = (
        greatest(col("start") - col("start") % col("span") - col("span"), lit(0)) + 1
    )
    region_words = F.slice("words", "first", 3 * col("span"))
    is_long = col("span") > _CARRIED_WORDS
    hit_dfs = []
    for batch_id in range(num_batches):
        index_df = anchors_df.filter(
            pmod(xxhash64("item", "shingle"), num_batches) == batch_id
        )
        matched_df = shingles_df.join(broadcast(index_df), "shingle").withColumn(
            "first", region_start
        )
        batch_hits_df = matched_df.select(
            "key", "item", "first", "span", when(~is_long, region_words).alias("words")
        )
        hit_dfs.append(materialise(batch_hits_df.distinct()))
    hits_df = reduce(DataFrame.union, hit_dfs)
    regions_df = hits_df.filter(~is_long).drop("span")
    if hits_df.filter(is_long).isEmpty():
        return regions_df
    long_hits_df = prepare_lookup_table(
        hits_df.filter(is_long).drop("words").distinct()
    )
    return regions_df.union(
        docs_df.join(long_hits_df, "key").select("key", "item", "first", region_words)
    )


def _compute_similarities(
    regions_df: DataFrame, weights_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the maximum fraction of an item's shingle weight found in any one passage, per `key` and `item`.

    The passage is a sliding window: a shingle's weight is added when it enters and subtracted when it exits.
    A repeated shingle enters only after its previous occurrence exits, so it counts once even if regions overlap.
    """
    shared_shingles_df = (
        _explode_shingles(regions_df, shingle_words)
        .join(prepare_lookup_table(weights_df), ["item", "shingle"])
        .select(
            "key",
            "item",
            "shingle",
            "weight",
            "total",
            "span",
            (col("first") + col("start")).alias("place"),
        )
        .repartition("key", "item")
    )
    previous_position = lag("place").over(
        Window.partitionBy("key", "item", "shingle").orderBy("place")
    )
    entry_position = greatest(
        previous_position + 1, col("place") + shingle_words - col("span")
    )
    entry_event = struct(col("entry").alias("passage"), col("weight").alias("change"))
    exit_event = struct(
        (col("place") + 1).alias("passage"), (-col("weight")).alias("change")
    )
    return (
        shared_shingles_df.withColumn("entry", entry_position)
        .select("key", "item", "total", inline(array(entry_event, exit_event)))
        .withColumn(
            "held",
            F.sum("change").over(Window.partitionBy("key", "item").orderBy("passage")),
        )
        .groupBy("key", "item")
        .agg(F.max(col("held") / col("total")).alias("similarity"))
    )
