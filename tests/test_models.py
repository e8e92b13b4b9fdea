"""Tests that validate models by holdout accuracy or against NumPy reference implementations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from staylake import REVIEWS, RawHistory
from staylake.models.forecast import review_demand_forecast
from staylake.models.pricing import price_drivers, price_model
from staylake.models.recommendations import guest_recommendations
from staylake.models.segments import listing_segments
from staylake.models.topics import review_topics, summarise_topics
from tests.comparison import collect_sorted_rows, run_on_typed_views
from tests.made_up import make_listing, make_calendar_row, make_review, write_history


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    labelled = pdf.dropna(subset=label_col)
    is_positive = labelled[label_col].astype(bool)
    u_statistic = (
        labelled[score_col].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


@pytest.fixture(scope="module")
def one_row_dir(tmp_path_factory) -> str:
    features = dict.fromkeys(
        ["price", "accommodates", "minimum_nights", "number_of_reviews"], "2"
    )
    rows = (
        [make_listing(1, host_id=1, **features)],
        [make_calendar_row(1, "2025-03-02")],
        [make_review(1, reviewer_id=1, comments="Cosy.")],
    )
    return write_history(tmp_path_factory.mktemp("one_row"), *rows)


def test_price_model_beats_median_baseline(spark, large_dir):
    predictions = to_pandas(price_model(spark, large_dir)).query("price > 0")
    holdout = predictions[predictions.held_out]
    median = predictions[~predictions.held_out].price.median()
    assert (
        np.log(holdout.predicted_price / holdout.price).abs().mean()
        <= 0.8 * np.log(median / holdout.price).abs().mean()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_price_factors_match_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT city, ln(price) AS y, 1 AS intercept, accommodates, bedrooms, bathrooms, review_scores_rating,
            CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS superhost
        FROM current_listings WHERE price > 0"""
    complete_rows = run_on_typed_views(sql, data_dir).dropna()
    terms = list(complete_rows.columns[2:])
    factors = to_pandas(price_drivers(spark, data_dir)).set_index(["city", "term"])

    assert len(factors) == complete_rows.city.nunique() * len(terms)
    for city, rows in complete_rows.groupby("city"):
        design_matrix = np.vstack([rows[terms].to_numpy(float), np.eye(len(terms))[1:]])
        scale = np.abs(design_matrix).max(axis=0)
        coefficients = (
            np.linalg.lstsq(design_matrix / scale, [*rows.y, *[0] * 5], rcond=None)[0]
            / scale
        )
        assert factors.loc[city].price_factor[terms].tolist() == pytest.approx(
            np.exp(coefficients).tolist()
        )
        assert (factors.loc[city].training_rows == len(rows)).all()


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_forecasts_match_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT city, min(year(review_date) * 12 + month(review_date)) AS month
        FROM reviews WHERE review_date NOTNULL GROUP BY city, id"""
    expected = {}
    for city, months in run_on_typed_views(sql, data_dir).groupby("city").month:
        counts = np.bincount(months - months.min())[:-1]
        month_range = np.arange(months.min(), months.max() + 12)
        angle = month_range * np.pi / 6
        design_matrix = np.column_stack(
            [
                np.ones(len(month_range)),
                month_range - month_range[0],
                np.sin(angle),
                np.cos(angle),
            ]
        )
        if len(counts) >= 24:
            log_forecasts = (
                design_matrix[-12:]
                @ np.linalg.lstsq(design_matrix[:-12], np.log1p(counts), rcond=None)[0]
            )
            for month, value in zip(month_range[-12:], log_forecasts, strict=True):
                expected[city, month, len(counts)] = max(np.expm1(value), 0)

    forecasts = review_demand_forecast(spark, data_dir).collect()
    actual = {
        (city, month.year * 12 + month.month, num_months): reviews
        for city, month, reviews, num_months in forecasts
    }
    assert expected and actual == pytest.approx(expected, abs=1e-8)


def test_segments_are_compact(spark, medium_dir):
    sql = """SELECT city, id, min(price) AS a, min(accommodates) AS b, min(minimum_nights) AS c,
            min(number_of_reviews) AS d
        FROM current_listings GROUP BY city, id HAVING a >= 0 AND b >= 0 AND c >= 0 AND d >= 0"""
    listings = run_on_typed_views(sql, medium_dir).merge(
        to_pandas(listing_segments(spark, medium_dir)), how="outer"
    )
    assert listings.notna().all(axis=None) and set(listings.segment) == set(range(6))

    log_features = np.log1p(listings[list("abcd")])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(listings.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == listings.segment).mean() >= 0.9
    assert (
        squared_distances[listings.index, listings.segment].sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


def test_segments_recover_known_clusters_and_exclude_invalid_listings(spark, tmp_path):
    clusters = list(itertools.product((20, 2_000), (1, 7, 50)))
    rows = [
        make_listing(
            id,
            price=f"${price + id / 100}",
            accommodates=str(guests),
            minimum_nights="2",
            number_of_reviews="0",
        )
        for id, (price, guests) in enumerate(clusters * 20)
    ]
    invalid_rows = [
        {**rows[0], "id": 900 + i, "price": price}
        for i, price in enumerate((None, "free", "-$1"))
    ]

    segments = to_pandas(
        listing_segments(spark, write_history(tmp_path, rows + rows[:5] + invalid_rows))
    )

    assert sorted(segments.id) == list(range(120))
    assert sorted(
        segments.groupby("segment").id.agg(lambda ids: sorted({*ids % 6}))
    ) == [[cluster] for cluster in range(6)]


def test_single_listing_forms_one_segment(spark, one_row_dir):
    assert listing_segments(spark, one_row_dir).collect() == [("alder", 1, 0)]


def get_holdout_and_training_stays(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split guest stays into a holdout set and a training set."""
    sql = """SELECT reviewer_id, listing_id,
            count(*) OVER guest >= 3
                AND row_number() OVER (guest ORDER BY max(review_date) DESC, listing_id DESC) = 1 AS hidden
        FROM reviews WHERE reviewer_id NOTNULL AND review_date NOTNULL GROUP BY reviewer_id, listing_id
        WINDOW guest AS (PARTITION BY reviewer_id) QUALIFY count(*) OVER guest <= 50"""
    stays = run_on_typed_views(sql, data_dir)
    return stays[stays.hidden], stays[~stays.hidden]


def test_recommendations_match_brute_force(spark, awkward_dir):
    holdout, train = get_holdout_and_training_stays(awkward_dir)
    guests_by_listing = train.groupby("listing_id").reviewer_id.agg(set).to_dict()

    def shrunk_cosine_similarity(left: set, right: set) -> float:
        return len(left & right) / np.sqrt((len(left) + 5) * (len(right) + 5))

    expected = []
    for guest in sorted(holdout.reviewer_id):
        visited_guest_sets = [
            guests for guests in guests_by_listing.values() if guest in guests
        ]
        candidates = {
            id: guests
            for id, guests in guests_by_listing.items()
            if guest not in guests
        }
        ranked = sorted(
            (
                -max(
                    shrunk_cosine_similarity(guests, visited)
                    for visited in visited_guest_sets
                ),
                id,
            )
            for id, guests in candidates.items()
        )
        expected += [
            (guest, rank, id, -neg_score)
            for rank, (neg_score, id) in enumerate(ranked[:10], 1)
            if neg_score
        ]

    assert (
        expected
        and collect_sorted_rows(guest_recommendations(spark, awkward_dir)) == expected
    )


def test_recommendations_meet_holdout_hit_rate(spark, large_dir):
    holdout, train = get_holdout_and_training_stays(large_dir)
    recommendations = to_pandas(guest_recommendations(spark, large_dir)).sort_values(
        ["reviewer_id", "recommendation_rank"]
    )

    per_guest = recommendations.groupby("reviewer_id")
    assert (
        per_guest.cumcount() + 1 == recommendations.recommendation_rank
    ).all() and per_guest.size().max() == 10
    assert not (per_guest.score.diff() > 0).any()
    assert (
        recommendations.reviewer_id.isin(holdout.reviewer_id).all()
        and recommendations.listing_id.isin(train.listing_id).all()
    )
    assert recommendations.merge(train).empty
    assert len(recommendations.merge(holdout)) >= 0.18 * len(holdout)


def test_recovers_known_topics_and_sentiment(spark, tmp_path):
    # Synthetic reviews: positive about beds in one city, negative about transport in the other.
    sleep_words = (
        "bed pillow mattress blanket duvet sheets bedroom curtains quilt cot".split()
    )
    transport_words = (
        "tram bus metro station ferry taxi train airport platform tickets".split()
    )
    comments = [
        *(
            ("alder", f"The {first} and the {second} were lovely.")
            for first, second in itertools.combinations(sleep_words, 2)
        ),
        *(
            ("birch", f"The {first} and the {second} weren't good!")
            for first, second in itertools.combinations(transport_words, 2)
        ),
    ]
    rows = [
        make_review(id, city=city, comments=text)
        for id, (city, text) in enumerate(comments)
    ]
    old_rows = [
        {**row, "snapshot_date": "2025-01-01", "comments": "Edited since. And longer."}
        for row in rows
    ]
    reviews_df = RawHistory(
        spark, write_history(tmp_path, reviews=rows + old_rows)
    ).history(REVIEWS)

    sleep_topic, transport_topic = sorted(
        summarise_topics(reviews_df, topics=2).collect()
    )

    assert (
        sleep_topic.city,
        sleep_topic.sentences,
        sleep_topic.share,
        sleep_topic.praise_share,
    ) == ("alder", 45, 1, 1)
    assert (
        transport_topic.city,
        transport_topic.sentences,
        transport_topic.share,
        transport_topic.complaint_share,
    ) == ("birch", 45, 1, 1)
    assert {*sleep_topic.subject_words.split()} < {*sleep_words} and {
        *transport_topic.subject_words.split()
    } < {*transport_words}


def test_topics_count_sentences_in_edge_case_comments(spark, tmp_path):
    comments = [
        None,
        "",
        "...",
        "😀 123",
        "www.a.example",
        "The",
        "Cosy",
        "Soft bed. " * 3_000 + "Noisy street",
    ]
    rows = [make_review(id, comments=text) for id, text in enumerate(comments)]
    assert (
        to_pandas(
            review_topics(spark, write_history(tmp_path, reviews=rows * 2))
        ).sentences.sum()
        == 3_002
    )


def test_topic_shares_sum_to_one_per_city(spark, medium_dir):
    topics = to_pandas(review_topics(spark, medium_dir))
    assert topics.groupby("city").share.sum().tolist() == pytest.approx(
        [1] * topics.city.nunique()
    )
    assessed = topics[topics.topic > 0]
    unassessed = topics[topics.topic == 0]
    assert (assessed.praise_share + assessed.complaint_share <= 1 + 1e-9).all()
    assert assessed.subject_words.nunique() == 8 and all(
        words.isascii() for words in assessed.subject_words
    )
    assert (
        set(unassessed.subject_words) == {"not assessed"}
        and unassessed.praise_share.isna().all()
    )


@pytest.mark.parametrize("count", [30, 30_000])
def test_frequent_complaint_is_reported_regardless_of_dataset_size(
    spark, tmp_path, count
):
    comments = ["The street was noisy", "The bed was soft", "Our host was kind"]
    rows = [make_review(id, comments=comments[id % 3]) for id in range(count)]
    topics_df = review_topics(spark, write_history(tmp_path, reviews=rows)).where(
        "complaint_share > 0"
    )
    assert collect_sorted_rows(
        topics_df, "subject_words", "complaint_words", "sentences"
    ) == [("street", "noisy", count // 3)]


def test_price_model_handles_high_cardinality_neighbourhoods(spark, tmp_path):
    rng = np.random.default_rng(0)
    prices = np.exp(
        np.repeat(rng.normal(4.5, 0.6, 3_500), 10) + rng.normal(0, 0.2, 35_000)
    )
    rows = [
        make_listing(id, neighbourhood_cleansed=str(id // 10), price=f"{price:.2f}")
        for id, price in enumerate(prices)
    ]
    predictions = to_pandas(price_model(spark, write_history(tmp_path, rows)))
    holdout = predictions[predictions.held_out]
    median = predictions.price[~predictions.held_out].median()
    model_error, baseline_error = (
        np.abs(np.log(predicted / holdout.price)).mean()
        for predicted in (holdout.predicted_price, median)
    )
    assert model_error / baseline_error < 0.4
