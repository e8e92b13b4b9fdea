"""Free-text cleaning functions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

# Matches a lowercase `http://`, `https://` or `www.` prefix and everything up to the next whitespace.
_LINK_PATTERN = r"(?:https?://|www\.)\S+"


def remove_links(text: Column) -> Column:
    """Remove links, including those that start mid-word."""
    # Few texts contain a link, and a substring check is several times faster than the regex.
    may_contain_link = text.contains("://") | text.contains("www.")
    return when(may_contain_link, regexp_replace(text, _LINK_PATTERN, "")).otherwise(
        text
    )


def flatten_lines(text: Column) -> Column:
    """Replace each CR and each LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def clean_text(text: Column) -> Column:
    """Remove links, replace line breaks with spaces, then remove double quotes.

    Not idempotent, so apply it only once: removing a quote can form a new link, which a second pass would remove.
    """
    return replace(flatten_lines(remove_links(text)), lit('"'))
