"""Tests for window fingerprints and benchmark decontamination against brute-force references."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif

from staylake.llm.corpus import read_table
from staylake.llm.decontamination import (
    MatchingConfig,
    benchmark_contamination,
    drop_contaminated,
    flag_contaminated,
)
from staylake.llm.window_simhash import window_fingerprints
from staylake.operators.small_tables import create_local_table
from staylake.storage import get_checkpoint_dir, get_folder_size
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_leaks(texts, items):
    """Yield (doc_id, matched item count, max similarity) for each contaminated text by scanning every passage."""
    item_shingles = [shingles(item) for item in items]
    weights = {
        shingle: math.ceil(10**9 / n)
        for shingle, n in Counter(
            s for shingle_set in item_shingles for s in shingle_set
        ).items()
    }
    lengths = [len(re.findall(r"[^\W_]+", item)) for item in items]
    for doc_id, text in enumerate(texts):
        words, doc_shingles, similarities = (
            re.findall(r"[^\W_]+", text),
            shingles(text),
            [],
        )
        for shingle_set, length in zip(item_shingles, lengths, strict=True):
            if shingle_set & doc_shingles:
                span = length + 2 * math.ceil(length / 5)
                passages = (
                    shingles(" ".join(words[i : i + span]))
                    for i in range(max(len(words) - span, 0) + 1)
                )
                similarities.append(
                    max(
                        sum(map(weights.get, shingle_set & passage))
                        for passage in passages
                    )
                    / sum(map(weights.get, shingle_set))
                )
        if count := sum(similarity >= 0.8 for similarity in similarities):
            yield doc_id, count, max(similarities)


def assert_flags_match_reference(spark, texts, items):
    flagged = flag_contaminated(
        documents(spark, texts), make_benchmark(spark, items)
    ).filter("contaminated")
    actual = collect_sorted_rows(flagged, "doc_id", "n_items", "similarity")
    expected = list(reference_leaks(texts, items))
    assert 0 < len(expected) < len(texts)
    assert len(actual) == len(expected)
    assert actual == expected


def test_window_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(60)]
    strides = {1: 20, 5: 7, 11: 3, 47: 12}
    expected = [
        (
            size,
            start,
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in hashes[start:][:size]) > size
            ),
        )
        for size, stride in strides.items()
        for start in range(0, len(hashes) - size + 1, stride)
    ]
    windows = window_fingerprints(
        create_local_table(spark, [(hashes,), ([],)], "features array<long>"), strides
    )
    assert [
        (size, start, bits % 2**64)
        for size, start, bits in collect_sorted_rows(
            windows, "size", "start", "fingerprint"
        )
    ] == expected


def test_sample_contamination_matches_exhaustive_shingle_comparison(spark, medium_dir):
    item_shingles = [
        shingles(row.text)
        for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    doc_shingles = {
        row.doc_id: shingles(row.text)
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    expected = [
        (doc_id, sum(len(item & doc) >= 0.8 * len(item) for item in item_shingles))
        for doc_id, doc in doc_shingles.items()
    ]
    assert any(count for _, count in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, medium_dir), "doc_id", "n_items"
        )
        == expected
    )


@pytest.mark.parametrize("index_rows", [12_000, 500])
def test_flags_copies_of_any_length_and_offset_with_large_index(spark, index_rows):
    items = [
        generate_text(length, length)
        for length in (5, 6, 8, 9, 10, 16, 22, 23, 35, 48, 73, 200)
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(13)]
    texts = [
        f"{generate_text(-1, offset)} {items[item_id].upper().replace(' ', ',  ')}"
        for item_id, offset in cases
    ]
    config = MatchingConfig(max_index_rows=index_rows)
    flagged = flag_contaminated(
        documents(spark, texts), make_benchmark(spark, items), config
    )
    assert collect_sorted_rows(flagged) == [
        (doc_id, True, 1, item_id, 1.0) for doc_id, (item_id, _) in enumerate(cases)
    ]


def test_flags_edited_copies_but_not_widely_separated_halves(spark):
    rng = random.Random(2)
    items = [
        generate_text(100 + index, rng.randrange(30, 80)).split()
        for index in range(120)
    ]
    edited_texts, split_texts = [], []
    for index, words in enumerate(items):
        pos = rng.randrange(5, len(words) - 5)
        edited_words = (
            words[:pos]
            + [["other"], [words[pos], "extra"], []][index % 3]
            + words[pos + 1 :]
        )
        edited_texts.append(
            " ".join(
                [
                    generate_text(1000 + index, index),
                    *edited_words,
                    generate_text(1, 20),
                ]
            )
        )
        split_texts.append(
            " ".join(
                [
                    *words[: len(words) // 2],
                    generate_text(2, 200),
                    *words[len(words) // 2 :],
                ]
            )
        )
    docs = documents(spark, edited_texts + split_texts)
    benchmark = make_benchmark(spark, map(" ".join, items))
    flagged = flag_contaminated(docs, benchmark)
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark, MatchingConfig(max_index_rows=20_000))
    ) == collect_sorted_rows(flagged)
    actual = collect_sorted_rows(
        flagged.filter("contaminated"), "doc_id", "item_id", "similarity"
    )
    assert len(actual) >= 0.95 * len(items)
    for doc_id, item_id, similarity in actual:
        item_shingles = shingles(" ".join(items[item_id]))
        assert (doc_id, similarity) == (
            item_id,
            pytest.approx(
                len(item_shingles & shingles(edited_texts[item_id]))
                / len(item_shingles)
            ),
        )


def test_flags_for_copies_edited_in_the_middle_match_reference(spark, large_dir):
    items = [row.text for row in read_table(spark, large_dir, "benchmark").collect()]
    # Synthetic edits: replace, delete or insert words in the middle of each item.
    texts = []
    for words in map(str.split, items):
        for n_deleted, n_inserted in [(2, 2), (3, 3), (5, 5), (3, 0), (0, 3), (0, 6)]:
            pos = (len(words) - n_deleted) // 2
            edited_words = [
                *words[:pos],
                generate_text(len(texts), n_inserted),
                *words[pos + n_deleted :],
            ]
            texts.append(
                " ".join(
                    [
                        generate_text(1, len(texts) % 13),
                        *edited_words,
                        generate_text(2, 9),
                    ]
                )
            )
    assert_flags_match_reference(spark, texts, items)


def test_scores_templated_and_repetitive_items_by_best_passage(spark):
    rng = random.Random(3)
    items = [
        f"{generate_text(1, 30)} {generate_text(10 + index, 2 + index)}"
        for index in range(12)
    ]
    items += [
        f"{generate_text(30 + index, 3 + index)} " * 4 + generate_text(50 + index, 12)
        for index in range(8)
    ]
    items += [
        generate_text(70 + length, length) for length in (5, 6, 9, 14, 24, 40, 400)
    ]
    # Synthetic edits: each copy is split by filler or loses a word, and is preceded by an extra prefix of the item.
    texts = []
    for words in map(str.split, items * 8):
        pos = rng.randrange(len(words))
        filler = generate_text(len(texts) + 500, rng.randrange(len(words) // 2))
        edited_words = [*words[:pos], filler, *words[pos + rng.randrange(2) :]]
        texts.append(
            " ".join(
                [
                    *words[: len(words) // 3],
                    generate_text(2, rng.randrange(150)),
                    *edited_words,
                ]
            )
        )
    assert_flags_match_reference(spark, texts, items)


def test_long_item_is_compared_in_full_but_not_checkpointed_per_match(spark):
    long_item = generate_text(1, 20_004)
    short_item = generate_text(2, 30)
    words = long_item.split()
    abridged = " ".join(words[:9000] + words[10_000:])
    texts = [f"{short_item} {long_item}", abridged, " ".join(words[:15_000])]
    checkpoint_size_before = get_folder_size(spark, get_checkpoint_dir(spark))
    flagged = flag_contaminated(
        documents(spark, texts), make_benchmark(spark, [long_item, short_item])
    )
    similarity = len(shingles(abridged) & shingles(long_item)) / 20_000
    assert collect_sorted_rows(flagged) == [
        (0, True, 2, 0, 1.0),
        (1, True, 1, 0, pytest.approx(similarity)),
        (2, False, 0, None, 0.0),
    ]
    assert get_folder_size(
        spark, get_checkpoint_dir(spark)
    ) - checkpoint_size_before < 10 * len(long_item)


def test_downweights_template_shared_by_many_items(spark):
    template = generate_text(1, 40)
    items = [f"{template} {generate_text(10 + index, 6)}" for index in range(20)]
    flagged = flag_contaminated(
        documents(spark, [template, items[3]]), make_benchmark(spark, items)
    )
    assert collect_sorted_rows(flagged) == [
        (0, False, 0, None, 0.0),
        (1, True, 1, 3, 1.0),
    ]


def test_drops_edge_case_rows_only_if_their_own_text_is_contaminated(spark):
    docs = make_edge_case_documents(spark)
    items = [
        None,
        "",
        "ß",
        generate_text(4, 30),
        generate_text(5, 30),
        generate_text(5, 30),
        " ".join(generate_text(7, 40_000).split()[-20:]),
    ]
    clean_docs = drop_contaminated(
        docs,
        make_benchmark(spark, items).withColumn("item_id", nullif("item_id", lit(3))),
    )
    assert_columns_preserved(clean_docs, docs)
    expected = [
        (None, None),
        (-(2**63), "İ ß 😀 \x00"),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (5, generate_text(6, 60)),
    ]
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == expected


def test_empty_inputs_produce_no_contamination(spark):
    text = generate_text(1, 12)
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, [text]), make_benchmark(spark, []))
    ) == [(0, False, 0, None, 0.0)]
    assert (
        flag_contaminated(documents(spark, []), make_benchmark(spark, [text])).collect()
        == []
    )
