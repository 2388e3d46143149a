"""Test that Wu-Manber search finds the same benchmark n-grams as a brute-force search."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyshelf.llm.decontamination import OUTPUT_COLUMNS, find_contamination
from tallyshelf.llm.wu_manber import WuManber
from tests.llm.corpora import (
    ascii_lower,
    make_corpus,
    make_edge_case_rows,
    random_words,
    count_result_rows,
    to_ranges,
    table,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    patterns = {}
    for item_id, item in items:
        item = reference_tokenize(item)
        for start in range(max(len(item) - 12, bool(item))):
            patterns.setdefault(item[start : start + 13], set()).add(item_id)
    tokens = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, patterns)):
        for start in range(len(tokens) - length + 1):
            if item_ids := patterns.get(tokens[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(tokens),
        to_ranges(matched_positions),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )


@pytest.mark.parametrize("length", [1, 2, 5, 13, 300])
def test_matcher_finds_all_overlapping_occurrences(length):
    text = np.tile(np.random.default_rng(length).integers(1, 3, 700), 3)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[::37], axis=0)
    expected = zip(*np.nonzero((windows[:, None] == patterns).all(axis=2)))
    assert sorted(zip(*WuManber(patterns).find(text))) == sorted(expected)


def test_shift_table_prunes_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(1, 5000, (500, 13))).possible_ends(
                rng.integers(1, 5000, 100_000)
            )
        )
        < 2000
    )


@pytest.mark.parametrize(
    "shard_words", [500_000, 900], ids=["one shard", "several shards"]
)
def test_contamination_matches_brute_force(spark_at_scale, shard_words):
    rng = random.Random(2)
    first_item = random_words(rng, 30)
    second_item = random_words(rng, 13)
    long_item = random_words(rng, 2500)
    items = [
        (10, first_item),
        (9, first_item[5:25]),
        (9, second_item),
        (2, ["Short", "É", "item"]),
        (None, ["nameless"]),
        (5, long_item),
    ]
    items = [(item_id, " ".join(item)) for item_id, item in items] * 2 + [
        (6, None),
        (7, ""),
        (8, "?!"),
    ]
    texts = [
        first_item,
        [*random_words(rng, 5), *first_item[:12]],
        first_item[12:13],
        [word.upper() + "," for word in first_item[3:20]],
        [*second_item, *random_words(rng, 247)],
        [*second_item, *random_words(rng, 248)],
        [*second_item, *second_item, "short-É-ITEM", "short é item", "nameless"],
        [*random_words(rng, 120_000), *long_item[990:1020], *first_item],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_rows(" ".join(first_item), "nameless thing"),
    ]
    documents_df = with_colliding_columns(
        make_corpus(spark_at_scale, rows), *OUTPUT_COLUMNS
    )
    benchmark_df = table(spark_at_scale, ITEMS_SCHEMA, items)
    result_df = find_contamination(
        documents_df,
        with_colliding_columns(benchmark_df, "words"),
        shard_words=shard_words,
    )
    assert count_result_rows(result_df, "doc_id", *OUTPUT_COLUMNS) == Counter(
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    documents_df = make_corpus(spark, [(1, "a b")])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert find_contamination(make_corpus(spark, []), benchmark_df).collect() == []
    assert find_contamination(documents_df, table(spark, ITEMS_SCHEMA, [])).first()[
        2:
    ] == (2, [], 0, [], False)
