"""Topic modelling and sentiment analysis of reviews.

A review covers several topics but a sentence usually covers one, so topics are modelled per sentence. Sentences
are too short for LDA, which needs words to recur within a text. Instead, words are clustered by co-occurrence
across all reviews, and each sentence is assigned a topic by a weighted vote of its words. The vocabulary is not
capped, and all word tables stay distributed. Common words are down-weighted by their relative sentence frequency,
so duplicating the corpus does not change the topics.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from staylake.datasets import REVIEWS
from staylake.functions.tone import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    sentence_sentiment,
    word_sentiment,
)
from staylake.operators.ranking import top_per_group
from staylake.sources.folders import open_market
from staylake.storage import materialise

NOT_ASSESSED = "not assessed"

_SENTENCE_END_PATTERN = r"[.!?;。！？]+|<br\s*/?>"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+(?:'\p{L}+)?"
# Two-letter English stop words that rarely occur in other languages.
_SHORT_ENGLISH_WORDS = ("is", "it", "of", "to", "we")
# Two words co-occur if they are at most this many content words apart.
_COOCCURRENCE_WINDOW = 3
_SELF_COOCCURRENCE_WEIGHT = 0.3
# A word that appears in this fraction of all sentences gets half the weight of a rare word.
_HALF_WEIGHT_SHARE = 0.04
_DIMENSIONS = 512
_RESTARTS = 3
_NUM_TOP_WORDS = 8
_SENTIMENT_BY_COLUMN = {"subject_words": 0, "praise_words": 1, "complaint_words": -1}


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Return the content `words`, sentiment (`tone`) and count (`sentences`) of each distinct sentence per city.

    Reviews are deduplicated to their latest version and never truncated. `tone` is null for sentences not
    detected as English, because the sentiment lexicons would score them as neutral regardless of content.
    """
    normalised_text = replace("sentence", lit("’"), lit("'"))
    sentences = (
        reviews.dropna(subset="id")
        .groupBy("id", "city")
        .agg(F.max(struct("snapshot_date", "comments"))["comments"].alias("comments"))
        .select(
            "city",
            explode(split(lower("comments"), _SENTENCE_END_PATTERN)).alias("sentence"),
        )
        .groupBy("city", trim("sentence").alias("sentence"))
        .agg(count("*").alias("sentences"))
        .withColumn(
            "all_words",
            array_distinct(regexp_extract_all(normalised_text, lit(_WORD_PATTERN), 0)),
        )
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True, locale="en_US"
    )
    english_words = [
        *(word for word in remover.getStopWords() if len(word) > 2),
        *_SHORT_ENGLISH_WORDS,
        *POSITIVE_WORDS,
        *NEGATIVE_WORDS,
    ]
    is_english = exists("all_words", lambda word: word.isin(english_words))
    sentiment = when(is_english, sentence_sentiment(col("sentence"), col("words")))
    return remover.transform(sentences).select(
        "city", "words", sentiment.alias("tone"), "sentences"
    )


def learn_topics(sentences: DataFrame, topics: int) -> DataFrame:
    """Cluster words into topics, returning each `word` with its 1-based `topic` and voting `weight`."""
    num_sentences = sentences.agg(F.sum("sentences")).first()[0]
    word_counts = (
        sentences.select(explode("words").alias("word"), "sentences")
        .groupBy("word")
        .sum("sentences")
    )
    frequencies = word_counts.select(
        "word", (col("sum(sentences)") / (num_sentences or 1)).alias("share")
    )
    vocab = materialise(
        frequencies.withColumn(
            "weight", 1 / (1 + (col("share") / _HALF_WEIGHT_SHARE) ** 2)
        )
    )
    if not num_sentences or topics == 1:
        return vocab.select("word", lit(1).alias("topic"), "weight")

    sample_weight = col("share") * col("weight") ** 2
    vectors = materialise(
        vocab.join(_build_cooccurrence_vectors(sentences, vocab), "word").withColumn(
            "pull", sample_weight
        )
    )
    kmeans = KMeans(
        k=topics,
        distanceMeasure="cosine",
        featuresCol="company",
        weightCol="pull",
        initSteps=5,
    )
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialise(
        best_model.transform(vectors).select(
            "word", (col("prediction") + 1).alias("topic"), "weight"
        )
    )


def summarise_topics(reviews: DataFrame, topics: int = 8) -> DataFrame:
    """Return per city and topic the sentence count, its `share` of the city total, and positive and negative shares.

    Each topic is described by its most representative words per sentiment. Sentences not detected as English
    go to topic 0, which is labelled `not assessed` and has null sentiment shares.
    """
    sentences = materialise(split_sentences(reviews)).filter(size("words") > 0)
    english = sentences.filter(col("tone").isNotNull())
    labelled = materialise(_with_topic(english, learn_topics(english, topics)))
    non_english = sentences.filter(col("tone").isNull()).withColumn("topic", lit(0))
    return (
        labelled.unionByName(non_english)
        .groupBy("city", "topic")
        .agg(
            F.sum("sentences").alias("sentences"),
            _sentiment_share(1).alias("praise_share"),
            _sentiment_share(-1).alias("complaint_share"),
        )
        .withColumn(
            "share",
            col("sentences") / F.sum("sentences").over(Window.partitionBy("city")),
        )
        .join(_describe_topics(labelled), "topic", "left")
        .fillna(NOT_ASSESSED, "subject_words")
        .select(
            "city",
            "topic",
            *_SENTIMENT_BY_COLUMN,
            "sentences",
            "share",
            "praise_share",
            "complaint_share"
        )
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover what guests praise and complain about, and each topic's share per city."""
    return summarise_topics(open_market(spark, data_dir).history(REVIEWS))


def _build_cooccurrence_vectors(sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Build a co-occurrence vector for each `word`, hashing its context words into a fixed number of dimensions."""
    context_words = F.slice(
        "words",
        greatest(col("index") - _COOCCURRENCE_WINDOW, lit(0)) + 1,
        2 * _COOCCURRENCE_WINDOW + 1,
    )
    pair_weight = when(
        col("other") == col("word"), _SELF_COOCCURRENCE_WEIGHT
    ).otherwise(1.0)
    dense = transform(
        sequence(lit(0), lit(_DIMENSIONS - 1)), lambda dim: zeroifnull(col("seen")[dim])
    )
    return (
        sentences.select(
            "sentences", "words", posexplode("words").alias("index", "word")
        )
        .withColumn("other", explode(context_words))
        .groupBy("word", "other")
        .agg(F.sum("sentences").alias("count"))
        .join(vocab.select(col("word").alias("other"), "weight"), "other")
        .groupBy("word", pmod(F.hash("other"), _DIMENSIONS).alias("place"))
        .agg(F.sum(sqrt(col("count") * pair_weight) * col("weight")).alias("strength"))
        .groupBy("word")
        .agg(map_from_entries(collect_list(struct("place", "strength"))).alias("seen"))
        .select("word", array_to_vector(dense).alias("company"))
    )


def _with_topic(sentences: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Assign each sentence the topic with the highest total word weight."""
    keyed = sentences.withColumn("wording", xxhash64("words"))
    assignments = (
        keyed.select("wording", explode("words").alias("word"))
        .join(word_topics, "word")
        .groupBy("wording", "topic")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("wording")
        .agg(F.max(struct("votes", "topic"))["topic"].alias("topic"))
    )
    return keyed.join(assignments, "wording").drop("wording")


def _sentiment_share(sentiment: int) -> Column:
    return F.sum((col("tone") == sentiment).cast("int") * col("sentences")) / F.sum(
        "sentences"
    )


def _describe_topics(labelled: DataFrame) -> DataFrame:
    """List the neutral, positive and negative words that are frequent in each topic and rare in the others."""
    relevance = (
        col("count")
        * (col("count") / F.sum("count").over(Window.partitionBy("word"))) ** 2
    )
    scored = (
        labelled.select("topic", explode("words").alias("word"), "sentences")
        .groupBy("topic", "word")
        .agg(F.sum("sentences").alias("count"))
        .select(
            "topic",
            "word",
            word_sentiment(col("word")).alias("tone"),
            (-relevance).alias("order"),
        )
    )
    top_words = (
        top_per_group(scored, ["topic", "tone"], ["order", "word"], _NUM_TOP_WORDS)
        .withColumn("first", F.min("order").over(Window.partitionBy("topic")))
        .filter(col("order") < col("first") / 50)
    )

    def concat_words(sentiment: int) -> Column:
        ranked = collect_list(when(col("tone") == sentiment, struct("rank", "word")))
        return array_join(sort_array(ranked)["word"], " ")

    return top_words.groupBy("topic").agg(
        *(
            concat_words(sentiment).alias(name)
            for name, sentiment in _SENTIMENT_BY_COLUMN.items()
        )
    )
