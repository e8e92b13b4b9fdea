"""Tests for PII detection against reference regexes, and for obfuscated PII spans against original text offsets.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm.corpus import read_table
from staylake.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_pii_spans,
    personal_data_report,
    redact_personal_data,
)
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    edge_case_rows,
)

TEXT_FRAGMENTS = [
    *"@@..+- (a0",
    "a.b",
    "1.2",
    ".255",
    "256",
    "4242",
    "424242",
    "😀",
    " at ",
]
OBFUSCATED_PII = {
    "jane [at] example [dot] org": "email",
    "jane dot doe AT mail dot example DOT org": "email",
    "jane(at)example.org": "email",
    "jаne@exаmple.οrg": "email",
    "ﬁona＠exam\u200bple．org": "email",
    "192[.]0[.]2[.]44": "ip",
    "one nine two dot zero dot two dot Seven": "ip",
    "vier eins eins eins 1111 1111 111 eins": "card",
    "\U0001d7d2111 1111 1111 111١": "card",
    "plus one two-zero-two, five five five zero one four two": "phone",
}


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(extract_digits(str(digit << pos % 2)))
            for pos, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda candidate: max(
            map(int, candidate.split("."))
        )
        <= 255,
        r"[0-9]([ -]?[0-9])+": lambda candidate: 12
        <= len(extract_digits(candidate))
        <= 19
        and passes_luhn(candidate),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda candidate: 9
        <= len(extract_digits(candidate))
        <= 15,
    }
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(PII_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
@settings(max_examples=1500, deadline=None)
def test_linear_time_detectors_match_reference_regexes(text):
    for variant in (text, text * 3):
        assert [
            span[:3] for span in find_pii_spans(variant) if not span.disguised
        ] == reference_spans(variant)


def test_sample_report_matches_reference_spans(spark, medium_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
                0,
            )
        )
    assert collect_sorted_rows(personal_data_report(spark, medium_dir)) == expected


def test_obfuscated_pii_spans_use_original_text_offsets(spark):
    prefix = "😀\u200b ﬃ two (dot) words: "
    actual = collect_sorted_rows(
        find_personal_data(
            documents(
                spark, [f"{prefix}{obfuscated}; bye" for obfuscated in OBFUSCATED_PII]
            )
        )
    )
    expected = [
        [(kind, len(prefix), len(prefix + obfuscated), True)]
        for obfuscated, kind in OBFUSCATED_PII.items()
    ]
    assert [spans for _, spans in actual] == expected


def test_finds_no_pii_in_ordinary_prose():
    assert (
        find_pii_spans(
            "Look at example.com at one, two or three. The dot product of un deux trois."
        )
        == []
    )


def test_overlapping_spans_are_redacted_once(spark):
    docs = documents(spark, ["to jаne@example.org or +424242424242.", "nothing"])
    assert collect_sorted_rows(redact_personal_data(docs)) == [
        (0, "to <email> or <phone>."),
        (1, "nothing"),
    ]


def test_long_repetitive_texts_do_not_take_quadratic_time(spark):
    texts = [
        fragment * 200_000 + " @ 1"
        for fragment in ("a", "1", "1 ", "a@", " at a", "+1", "one ", " ", "0.")
    ]
    actual = collect_sorted_rows(
        find_personal_data(documents(spark, texts)).selectExpr(
            "doc_id", "size(spans) AS n"
        )
    )
    assert [count for _, count in actual] == [0] * 8 + [50_000]


def test_edge_case_rows_have_no_spans_and_are_not_redacted(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in find_personal_data(docs).collect()] == [[]] * len(
        edge_case_rows()
    )
    assert_columns_preserved(redact_personal_data(docs), docs)
    assert collect_sorted_rows(
        redact_personal_data(docs), "doc_id", "text"
    ) == collect_sorted_rows(docs, "doc_id", "text")
    assert find_personal_data(docs.limit(0)).collect() == []
