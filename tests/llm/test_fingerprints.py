"""Tests for scaled sketches against reference hashing, and for containment estimates against exact values."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staylake.llm.fingerprints import (
    sketch_to_hex,
    compare_texts,
    containment,
    containment_in_corpus,
    build_corpus_sketch,
    fingerprint_documents,
    merge_sketches,
    downsample_sketch,
    scaled_sketch,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
)


def reference_sketch(text, scale=8):
    words = re.findall(r"(?:[^\W_]|\u0307)+", (text or "").lower())
    shingles = {
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }
    hashes = (
        int.from_bytes(xxhash.xxh64_digest(shingle.encode(), seed=42), signed=True)
        for shingle in shingles
    )
    return sorted(value for value in hashes if value < 2**64 // scale - 2**63)


def reference_containment(text, hashes):
    sketch = reference_sketch(text)
    return len(set(sketch) & set(hashes)) / max(len(sketch), 1)


def evaluate_on_pairs(spark, pairs, expression):
    pairs_df = create_local_table(spark, pairs, "first string, second string")
    sketches = [scaled_sketch(col(name)) for name in pairs_df.columns]
    return [row[0] for row in pairs_df.select(expression(*sketches)).collect()]


def test_edge_case_sketches_keep_all_hashes_below_threshold(spark):
    docs = make_edge_case_documents(spark)
    actual = sorted(row.sketch for row in fingerprint_documents(docs).collect())
    assert actual == sorted(reference_sketch(text) for _, text in edge_case_rows())
    assert fingerprint_documents(docs.limit(0)).collect() == []


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = generate_text(1, 50_000)
    excerpt = generate_text(1, 500)
    pairs = [
        (excerpt, long_text),
        (long_text, excerpt),
        (f"{excerpt} {generate_text(2, 500)}", long_text),
        (generate_text(2, 500), long_text),
    ]
    assert evaluate_on_pairs(spark, pairs, containment) == [
        1,
        pytest.approx(0.01, abs=0.004),
        pytest.approx(0.5, abs=0.15),
        0,
    ]


def test_containment_of_empty_sketch_is_null(spark):
    assert evaluate_on_pairs(
        spark,
        [(None, ""), ("", generate_text(1, 99)), (generate_text(1, 99), None)],
        containment,
    ) == [None, None, 0]


def test_compare_texts_falls_back_to_all_shingles_for_empty_sketch(spark):
    short, unrelated, *_ = (
        text
        for seed in range(20)
        if not reference_sketch(text := generate_text(seed, 8))
    )
    cases = [
        (short, unrelated, 0),
        (short, " ".join(short.split()[:6]), 0.5),
        (short, f"{generate_text(1, 99)} {short}", 1),
    ]
    cases += [(short, short, 1), (short, None, 0), ("?!", "?!", 1), ("?!", "...", 0)]
    cases += [
        (None, "", 1),
        ("", generate_text(1, 99), 0),
        (generate_text(1, 99), None, 0),
    ]
    docs = create_local_table(
        spark, [case[:2] for case in cases], "text string, draft string"
    )
    assert [
        (*row, others.draft.containment)
        for row, _, others in compare_texts(docs, ["draft"]).collect()
    ] == cases


def test_merges_and_downsamples_sketches_without_source_texts(spark):
    pair = (generate_text(1, 400), f"{generate_text(1, 200)} {generate_text(2, 200)}")
    actual = evaluate_on_pairs(
        spark,
        [pair],
        lambda *sketches: sketch_to_hex(
            downsample_sketch(merge_sketches(*sketches), 1 / 32)
        ),
    )
    expected = sorted(
        {value for text in pair for value in reference_sketch(text, scale=32)}
    )
    assert actual == ["".join(f"{value % 2**64:016x}" for value in expected)]


def test_compares_edge_case_rows_with_each_comparison_column(spark):
    revision = f"{generate_text(5, 40)} {generate_text(7, 9000)}"
    docs = make_edge_case_documents(spark).withColumns(
        {"sketch": lit(revision), "others": lit(None).cast("string")}
    )
    compared = compare_texts(docs, ["sketch", "others"])
    assert_columns_preserved(compared.select("row.*"), docs)
    actual = compared.collect()
    assert len(actual) == len(edge_case_rows())
    for row, sketch, (revision_result, null_result) in actual:
        assert sketch == reference_sketch(row.text)
        assert revision_result == (
            reference_sketch(revision),
            reference_containment(row.text, revision_result.sketch),
        )
        assert null_result == ([], not row.text)
    assert compare_texts(docs.limit(0), ["sketch"]).collect() == []


def test_compare_texts_sketches_each_column_once_without_shuffle(spark, capsys):
    docs = spark.range(3).select(F.hex("id").alias("text"), F.bin("id").alias("draft"))
    compare_texts(docs, ["draft"]).select("sketch", "others.draft.*").explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 2 and "Exchange" not in plan


def test_concatenated_excerpts_are_contained_in_merged_corpus_sketch(spark):
    corpus = [
        generate_text(5, 3000),
        generate_text(7, 10_000),
        generate_text(7, 10_000),
        None,
    ]
    hashes = {value for text in corpus for value in reference_sketch(text)}
    merged = build_corpus_sketch(documents(spark, corpus[:2])).union(
        build_corpus_sketch(documents(spark, corpus[2:]))
    )
    assert {row.hash for row in merged.collect()} == hashes

    excerpts = f"{generate_text(5, 400)} {generate_text(7, 400)}"
    unrelated = generate_text(8, 800)
    actual = collect_sorted_rows(
        containment_in_corpus(documents(spark, [excerpts, unrelated]), merged)
    )
    assert actual == [(0, pytest.approx(1, abs=0.03)), (1, 0)]

    actual = collect_sorted_rows(
        containment_in_corpus(make_edge_case_documents(spark), merged)
    )
    expected = [
        (doc_id, reference_containment(text, hashes))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_containment_in_corpus_handles_empty_inputs(spark):
    docs = documents(spark, [generate_text(1, 99)])
    assert collect_sorted_rows(
        containment_in_corpus(docs, build_corpus_sketch(docs.limit(0)))
    ) == [(0, 0)]
    assert (
        containment_in_corpus(docs.limit(0), build_corpus_sketch(docs)).collect() == []
    )
