"""Market segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop, when

from staylake.datasets import LISTINGS
from staylake.models.features import SEED
from staylake.operators.collapse import min_per_key
from staylake.sources.folders import open_market
from staylake.storage import materialise

_CLUSTERING_FEATURES = ("price", "accommodates", "minimum_nights", "number_of_reviews")


def segment_listings(listings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a `segment` to each listing whose four clustering features are non-null and non-negative.

    Expects one snapshot per city. Features are log-transformed and standardised, so that none dominates.
    """
    features_df = materialise(
        min_per_key(listings, ["id", "city"], _CLUSTERING_FEATURES)
        .select(
            "city",
            "id",
            *(
                when(col(name) >= 0, log1p(name)).alias(name)
                for name in _CLUSTERING_FEATURES
            )
        )
        .dropna(subset=list(_CLUSTERING_FEATURES))
    )
    means, stddevs = features_df.agg(
        array(*map(avg, _CLUSTERING_FEATURES)),
        array(*map(stddev_pop, _CLUSTERING_FEATURES)),
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(_CLUSTERING_FEATURES, means, stddevs, strict=True)
        if stddev
    ]
    if not z_scores:
        return features_df.select("city", "id", lit(0).alias("segment"))
    scaled_df = features_df.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).select("city", "id", "segment")


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current listings into six segments by price, size, minimum stay and number of reviews."""
    return segment_listings(open_market(spark, data_dir).latest(LISTINGS))
