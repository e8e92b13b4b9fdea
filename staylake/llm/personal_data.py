"""Detect PII (e-mail addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

The detectors run on the raw text, and again after a cascade of transducers has normalised homoglyphs,
spelled-out digits, and "at" and "dot". Each transducer records its edits, which map spans in the normalised
text back to the original text. Offsets are in code points, and end offsets are exclusive.

Batches are prefiltered with Arrow, so only texts with a digit, an at sign or possible obfuscation are scanned
individually. No shuffle is needed, and the running time is linear in the text length.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from staylake.llm.corpus import read_table, text_or_empty
from staylake.llm.transducers import (
    OBFUSCATION_PATTERN,
    TRANSDUCERS,
    Transducer,
    map_to_source_span,
)

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match in a text. `disguised` is true if it was detected only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and digest of each document's unobfuscated PII, and all its spans serialised as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`, `disguised`), sorted by start, kind and end.

    Null and empty texts have no spans. Spans of different kinds may overlap, and an obfuscated span may contain
    an unobfuscated one.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_find_spans_in_batch(texts)), _SPANS_ARROW_TYPE)

    return docs.select(
        "doc_id", find_spans(make_valid_utf8(text_or_empty())).alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with placeholders such as `<email>`, preserving all rows, columns and null texts."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _find_spans_in_batch(texts), strict=True)
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(redact(make_valid_utf8(text_or_empty())), col("text"))
    )


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the PII spans in the raw text, plus any additional spans detected after normalisation."""
    spans = {span[:3]: span for span in _detect_pii(text)}
    normalised, edit_history = text, []
    for transducer in transducers:
        normalised, edits = transducer.apply(normalised)
        edit_history.append(edits)
    for kind, start, end, _ in _detect_pii(normalised) if normalised != text else ():
        for edits in reversed(edit_history):
            start, end = map_to_source_span(edits, start, end)
        spans.setdefault((kind, start, end), Span(kind, start, end, disguised=True))
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _find_spans_in_batch(texts: pa.Array) -> Iterator[list[Span]]:
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in ("[0-9@]", OBFUSCATION_PATTERN)
    )
    for text, maybe_plain, maybe_obfuscated in zip(
        texts, *prefilter_masks, strict=True
    ):
        yield (
            find_pii_spans(text.as_py(), TRANSDUCERS if maybe_obfuscated else ())
            if maybe_plain or maybe_obfuscated
            else []
        )


def _detect_pii(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind, dropping those that fail validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and extend the span left. Searching for the local part would take quadratic time on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans share one placeholder, which uses the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
