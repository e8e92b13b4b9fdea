"""Predict listing prices and estimate how listing features affect them."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    trim,
)

from staylake.datasets import LISTINGS
from staylake.functions.parsing import parse_badge, parse_names
from staylake.models.features import feature_vector, held_out, log_scale, within
from staylake.operators.collapse import min_per_key
from staylake.operators.regression import fit_per_group
from staylake.operators.small_tables import broadcast_if_small
from staylake.sources.folders import open_market
from staylake.storage import materialise

_SIZE_FEATURES = ("accommodates", "bedrooms", "bathrooms", "beds")
_CATEGORICAL_FEATURES = (
    "room_type",
    "property_type",
    "neighbourhood_cleansed",
    "host_is_superhost",
)
_PRICE_DRIVER_FEATURES = (
    "accommodates",
    "bedrooms",
    "bathrooms",
    "review_scores_rating",
    "superhost",
)
_FEATURE_HASH_BUCKETS = 1024


def _category_token(name: str) -> Column:
    """Encode a categorical column as a `name=value` token, ignoring case and surrounding spaces."""
    return concat_ws("=", lit(name), F.lower(trim(name)))


def _feature_tokens() -> Column:
    category_tokens = array(
        *map(_category_token, ("room_type", "property_type", "host_is_superhost"))
    )
    return concat(category_tokens, coalesce(parse_names(col("amenities")), array()))


def _with_location_effect(
    listings: DataFrame, train_df: DataFrame, residual: Column, penalty: float
) -> DataFrame:
    """Add `location`: the area's mean residual, shrunk towards the city effect, which is itself shrunk towards zero."""
    areas = materialise(
        train_df.groupBy("city", "area").agg(
            F.sum(residual).alias("total"), count("*").alias("n")
        )
    )
    cities = broadcast_if_small(
        areas.groupBy("city").agg(
            (F.sum("total") / (F.sum("n") + penalty)).alias("of_city")
        )
    )
    area_effect = (col("total") + penalty * col("of_city")) / (col("n") + penalty)
    return (
        listings.join(cities, "city", "left")
        .join(areas, ["city", "area"], "left")
        .select(
            *listings.columns,
            coalesce(area_effect, "of_city", lit(0.0)).alias("location")
        )
    )


def predict_prices(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return a `predicted_price` for every listing from a log-price model. Expects one snapshot per city.

    The model is trained on priced listings that are not `held_out`. Every city and neighbourhood gets its own
    effect, regardless of cardinality. A ridge regression fits the remainder on size, rating, and hashed categories
    and amenities, and the location effects are then re-estimated from its residuals. Prices are winsorised at the
    1st and 99th percentiles to limit the impact of placeholder prices. With no training prices, the prediction is 1.
    """
    numeric_features = [
        *(log_scale(name, 50) for name in _SIZE_FEATURES),
        within("review_scores_rating", 0, 5) - 4.5,
    ]
    input_cols = [
        "price",
        "amenities",
        "review_scores_rating",
        *_SIZE_FEATURES,
        *_CATEGORICAL_FEATURES,
    ]
    features_df = materialise(
        min_per_key(listings, ["id", "city"], input_cols).select(
            "city",
            "id",
            "price",
            held_out("id").alias("held_out"),
            _category_token("neighbourhood_cleansed").alias("area"),
            _feature_tokens().alias("traits"),
            feature_vector(numeric_features).alias("measures"),
        )
    )
    output_cols = ["city", "id", "price", "held_out"]
    train_df = features_df.filter(~col("held_out") & (col("price") > 0))
    num_rows, quantiles = train_df.agg(
        count("*"), percentile_approx(log("price"), [0.01, 0.5, 0.99])
    ).first()
    lower, median, upper = map(lit, quantiles or (0.0, 0.0, 0.0))
    if not quantiles or quantiles[0] == quantiles[-1]:
        return features_df.select(*output_cols, exp(lower).alias("predicted_price"))

    def clip(log_price: Column) -> Column:
        return least(greatest(log_price, lower), upper)

    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="has_trait",
            numFeatures=_FEATURE_HASH_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=["measures", "has_trait"], outputCol="features"),
        LinearRegression(
            solver="normal", regParam=penalty / num_rows, standardization=False
        ),
    ]
    target = clip(log("price"))
    train_with_location = _with_location_effect(
        train_df, train_df, target - median, penalty
    )
    model = Pipeline(stages=stages).fit(
        train_with_location.withColumn("label", target - col("location"))
    )
    residual = target - col("prediction")
    scored = _with_location_effect(
        model.transform(features_df), model.transform(train_df), residual, penalty
    )
    return scored.select(
        *output_cols,
        exp(clip(col("prediction") + col("location"))).alias("predicted_price")
    )


def estimate_price_factors(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate per city the price multiplier for a one-unit increase in each `term`, holding the others constant.

    Fits a ridge regression of log price on the rows that have a price and all terms. The factor for the
    `intercept` term is the price when all other terms are zero.
    """
    complete_cases = (
        listings.withColumns(
            {
                "superhost": parse_badge(col("host_is_superhost")).cast("int"),
                "y": log("price"),
            }
        )
        .select("city", *_PRICE_DRIVER_FEATURES, "y")
        .dropna()
    )
    return (
        fit_per_group(complete_cases, ["city"], _PRICE_DRIVER_FEATURES, "y", penalty)
        .unpivot(
            ["city", "training_rows"],
            ["intercept", *_PRICE_DRIVER_FEATURES],
            "term",
            "coefficient",
        )
        .select(
            "city", "term", exp("coefficient").alias("price_factor"), "training_rows"
        )
    )


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair nightly price for every current listing, including those without a price."""
    return predict_prices(open_market(spark, data_dir).latest(LISTINGS))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per city how size, rating and the superhost badge each affect the current price."""
    return estimate_price_factors(open_market(spark, data_dir).latest(LISTINGS))
