"""Classify URLs with a small set of host and path rules and a blocklist of any size.

The blocklist is encoded as a blocked Bloom filter: a table with one row of eight 64-bit words per block, in which
a URL sets one bit in each word of one block (Putze, Sanders and Singler, 2007). The filter is broadcast, so one
map-side lookup rules out nearly every unlisted URL. Only possible hits are shuffled into an exact hash join
with the blocklist, which removes the false positives.

Only built-in Spark functions run on the executors.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from staylake.llm.words import lower_ascii
from staylake.storage import materialise

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 16
MAX_BLOCKS = 1 << 20

_BLOCK_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only record where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each row of `pages`.

    Both inputs need a `url` column. The longest matching rule applies, with ties going to the first. If no rule
    matches, a page is blocked when its canonical URL is in `blocklist`. A null URL, or one without `://`, has an
    empty host and path and is allowed. The Bloom filter has at most `max_blocks` blocks of 64 bytes, which bounds
    the broadcast size: a larger blocklist only sends more URLs to the exact join, and never changes a verdict.
    """
    entries = (
        blocklist.select(canonical_url(col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    entries = materialise(entries)
    num_blocks = min(
        entries.count() * bits_per_url // (64 * len(_BLOCK_WORD_COLUMNS)) + 1,
        max_blocks,
    )

    url = col("url")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = probe_bloom_filter(
        parsed, materialise(build_bloom_filter(entries, num_blocks)), num_blocks
    )
    exact_lookup = entries.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = probed.filter("possible_hit").join(exact_lookup, "canonical_url", "left")
    flagged = verified.unionByName(
        probed.filter("NOT possible_hit"), allowMissingColumns=True
    ).fillna(False, "listed")

    rule = _longest_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW))
    return flagged.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "canonical_url",
        "listed",
    )


def build_bloom_filter(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter from the `canonical_url` column. Blocks with no bits set are omitted."""
    word_aggs = [
        bit_or(_word_bit_mask(word)).alias(word) for word in _BLOCK_WORD_COLUMNS
    ]
    return entries.groupBy(_block_index(num_blocks).alias("block")).agg(*word_aggs)


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `possible_hit`, which is true for every `canonical_url` in the filter and for a few false positives."""
    has_all_bits = reduce(
        operator.and_,
        (
            col(word).bitwiseAND(_word_bit_mask(word)) != 0
            for word in _BLOCK_WORD_COLUMNS
        ),
    )
    joined = df.withColumn("block", _block_index(num_blocks)).join(
        broadcast(bloom_filter), "block", "left"
    )
    return joined.select(
        *df.columns, coalesce(has_all_bits, lit(False)).alias("possible_hit")
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to a `/`, `?` or `#`, and lowercase its ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strip the scheme, user info, `www.`, default port, index page, trailing slash, fragment and tracking
    parameters, and sort the remaining query parameters.
    """
    host = regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = rtrim(
        regexp_replace(url_path(url), r"/index\.(?:html?|php)\z", ""), lit("/")
    )
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("canonical_url"), num_blocks)


def _word_bit_mask(word: str) -> Column:
    """Return a URL's single-bit mask for one word of its block. Each word uses its own six bits of a second hash."""
    bit_index = shiftrightunsigned(
        xxhash64(xxhash64("canonical_url")), 6 * _BLOCK_WORD_COLUMNS.index(word)
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(lower_ascii(lit(f".{rule.host}")))
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
