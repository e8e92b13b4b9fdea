"""SQL specifications: independent DuckDB reference implementations of the queries.

A query's specification is the `.sql` file of the same name next to its module. It can read the raw tables
(`raw_listings`, `raw_calendar`, `raw_reviews`) and the views below. The tests run both and compare the results.
Nothing here is used by production jobs.

In the SQL, the macros `$number(x)`, `$whole(x)`, `$price(x)`, `$id(x)`, `$date(x)` and `$text(x)` expand to the
parsing rules for raw strings, and `$mean2(x)` and `$percent2(a, b)` provide exact rounding to two decimals.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

MACROS = {
    "price": "$number(translate({0}, '$,', ''))",
    "whole": "try_cast(trunc($number({0})) AS INTEGER)",
    "number": r"""CASE WHEN regexp_full_match({0}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
        THEN nullif(nullif(try_cast(regexp_replace({0}, '[[:space:]]', '', 'g') AS DOUBLE),
                           'inf'::DOUBLE), '-inf'::DOUBLE) END""",
    "id": r"CASE WHEN regexp_full_match({0}, '[+-]?\d+') THEN try_cast({0} AS BIGINT) END",
    "date": r"""CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001'
        THEN try_cast({0} AS DATE) END""",
    "text": r"""translate(regexp_replace({0}, '(http://|https://|www\.)[^[:space:]]+', '', 'g'),
        chr(13) || chr(10) || '"', '  ')""",
    "mean2": """CAST(sign(sum({0}::DECIMAL(30, 8)))
        * ((abs(sum({0}::DECIMAL(30, 8)) * 100000000)::HUGEINT + 500000 * count({0})) // (1000000 * count({0})))
        AS DOUBLE) / 100""",
    "percent2": "CAST((20000 * {0} + {1}) // (2 * {1}) AS DOUBLE) / 100",
}

# `{source}` is the name prefix of the three raw input tables.
TYPED_VIEWS = """
listings AS NOT MATERIALIZED (
    SELECT * REPLACE (
        $date(last_scraped) AS last_scraped, $date(host_since) AS host_since,
        $date(first_review) AS first_review, $date(last_review) AS last_review,
        $text(name) AS name, $text(description) AS description,
        $text(neighborhood_overview) AS neighborhood_overview, $text(host_about) AS host_about,
        $whole(accommodates) AS accommodates, $whole(beds) AS beds,
        $whole(minimum_nights) AS minimum_nights, $whole(maximum_nights) AS maximum_nights,
        $whole(number_of_reviews) AS number_of_reviews,
        $number(bathrooms) AS bathrooms, $number(bedrooms) AS bedrooms,
        $number(review_scores_rating) AS review_scores_rating, $number(reviews_per_month) AS reviews_per_month,
        $price(price) AS price)
    FROM {source}_listings),
calendar AS NOT MATERIALIZED (
    SELECT listing_id, $date(date) AS calendar_date, available IN ('t', 'T') AS available,
        $price(price) AS price, $price(adjusted_price) AS adjusted_price,
        minimum_nights, maximum_nights, city, snapshot_date
    FROM {source}_calendar),
reviews AS NOT MATERIALIZED (
    SELECT listing_id, id, $date(date) AS review_date, reviewer_id, reviewer_name,
        $text(comments) AS comments, city, snapshot_date
    FROM {source}_reviews),
current_listings AS NOT MATERIALIZED (
    SELECT * FROM listings QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)),
current_calendar AS NOT MATERIALIZED (
    SELECT * FROM calendar QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)),
listing_snapshots AS (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_snapshot, lead(snapshot_date) OVER by_date AS next_snapshot
    FROM (SELECT DISTINCT city, snapshot_date FROM listings)
    WINDOW by_date AS (PARTITION BY city ORDER BY snapshot_date)),
control_totals AS (
    SELECT 'listings' AS dataset, city, snapshot_date, count(*) AS row_count, count(DISTINCT id) AS listing_count,
        count(last_scraped) AS dated_rows, NULL::BIGINT AS open_rows, sum(price) AS price_sum
    FROM listings GROUP BY city, snapshot_date
    UNION ALL
    SELECT 'calendar', city, snapshot_date, count(*), count(DISTINCT listing_id),
        count(calendar_date), count(*) FILTER (available), sum(price)
    FROM calendar GROUP BY city, snapshot_date
    UNION ALL
    SELECT 'reviews', city, snapshot_date, count(*), count(DISTINCT listing_id), count(review_date), NULL, NULL
    FROM reviews GROUP BY city, snapshot_date)
"""
HISTORY_VIEWS = TYPED_VIEWS.format(source="raw")


def expand_macros(sql: str) -> str:
    """Expand all macro calls. Arguments may contain one level of nested parentheses."""
    for name, template in MACROS.items():
        arity = 2 if "{1}" in template else 1
        call_pattern = re.compile(rf"\${name}\(((?:[^()]|\([^()]*\))*)\)")
        while match := call_pattern.search(sql):
            arguments = [
                argument.strip() for argument in match[1].split(",", arity - 1)
            ]
            sql = f"{sql[: match.start()]}({template.format(*arguments)}){sql[match.end() :]}"
    return sql


def with_views(sql: str, views: str = HISTORY_VIEWS) -> str:
    """Return the SQL as a single statement, with the views prepended as CTEs and all macros expanded."""
    return expand_macros(f"WITH {views.strip()}\nSELECT * FROM (\n{sql})")


def get_specification_sql(query: Callable, views: str = HISTORY_VIEWS) -> str | None:
    """Return the query's specification as a single statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_views(path.read_text(encoding="utf-8"), views) if path.exists() else None
    )
