"""Test that suffix tree deduplication matches a brute-force sliding window search, regardless of partitioning."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshelf.llm import substring_dedup
from tallyshelf.llm.substring_dedup import OUTPUT_COLUMNS, SubstringDedup
from tallyshelf.llm.suffix_tree import Subtree
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    random_words,
    count_result_rows,
    to_ranges,
    with_colliding_columns,
    split_on_whitespace,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> Counter:
    def iter_windows(text):
        words = split_on_whitespace(text)
        return enumerate(
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update((passage, doc_id) for _, passage in iter_windows(text))
    expected = Counter()
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, passage in iter_windows(text)
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = tuple(
            word
            for pos, word in enumerate(split_on_whitespace(text))
            if pos not in removed_positions
        )
        expected[
            doc_id,
            len(split_on_whitespace(text)),
            len(removed_positions),
            to_ranges(removed_positions),
            kept_words,
        ] += 1
    return expected


def run_dedup_operator(spark, rows: list[tuple], operator: SubstringDedup) -> Counter:
    row_counts = count_result_rows(
        operator.apply(
            with_colliding_columns(make_corpus(spark, rows), *OUTPUT_COLUMNS, "keys")
        ),
        "doc_id",
        *OUTPUT_COLUMNS,
    )
    return Counter(
        (*row[:-1], tuple(split_on_whitespace(row[-1])))
        for row in row_counts.elements()
    )


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Return documents that all share one phrase, shorter than a window, in a few dozen different contexts."""
    rng = random.Random(7)
    phrase = random_words(rng, 44)
    contexts = [random_words(rng, 30) for _ in range(25)]
    return [
        (doc_id, " ".join([*rng.choice(contexts), *phrase, *rng.choice(contexts)]))
        for doc_id in range(150)
    ]


def test_removes_duplicate_passages_of_at_least_fifty_words(spark_at_scale):
    rng = random.Random(5)
    source = random_words(rng, 400)
    long_doc = random_words(rng, 80_000)
    excerpts = [
        source[3:52],
        source[90:140],
        source[7:207],
        [*source[:60], *source[200:260]],
    ]
    texts = [
        source,
        *(
            [*random_words(rng, 9), *excerpt, *random_words(rng, 9)]
            for excerpt in excerpts
        ),
    ]
    texts += [
        ["ha"] * 300,
        ["ho", *["ha"] * 50],
        random_words(rng, 60) * 2,
        [*long_doc, *source[-50:]],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (-3, "\n\t".join(long_doc[500:620])),
        *make_edge_case_rows(" ".join(source), "ha " * 70),
    ]
    assert run_dedup_operator(
        spark_at_scale, rows, SubstringDedup()
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize(
    ("anchor_words", "group_bytes"), [(1, 1 << 20), (5, 2000), (3, 100), (9, 300)]
)
def test_dense_duplicates_match_brute_force_across_anchor_and_group_sizes(
    spark, anchor_words, group_bytes
):
    rng = random.Random(anchor_words)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), vocabulary=2)))
        for doc_id in rng.sample(range(40), 40)
    ]
    assert run_dedup_operator(
        spark, rows, SubstringDedup(9, anchor_words, group_bytes)
    ) == brute_force_substring_dedup(rows, 9)


def test_phrase_shared_by_all_documents_does_not_skew_groups(spark, crowd, monkeypatch):
    group_sizes = []
    original_first_holders = substring_dedup._first_holders

    def spy_on_first_holders(leaves_df, window):
        group_sizes.extend(
            leaves_df.groupBy("group").agg(F.sum(F.octet_length("stretch"))).collect()
        )
        return original_first_holders(leaves_df, window)

    monkeypatch.setattr(substring_dedup, "_first_holders", spy_on_first_holders)
    assert run_dedup_operator(
        spark, crowd, SubstringDedup(group_bytes=5000)
    ) == brute_force_substring_dedup(crowd, 50)
    assert len(group_sizes) > 30 and max(size for _, size in group_sizes) < 3 * 5000


def test_preserves_whitespace_around_removed_spans(spark):
    rows = [(1, "b c d"), (2, " a\t\tb c\nd  é \n"), (3, "x\nb c d "), (4, None)]
    deduped_df = SubstringDedup(window=3, anchor_words=2).apply(
        make_corpus(spark, rows)
    )
    assert dict(deduped_df.select("doc_id", "kept_text").collect()) == {
        1: "b c d",
        2: " a\t\té \n",
        3: "x\n",
        4: None,
    }


def test_leaves_share_nodes_up_to_common_prefix_length():
    tree = Subtree(np.array([[1, 2, 3], [256, 2, 3], [1, 2, 4], [1, 5, 3], [1, 2, 3]]))
    assert [len(set(tree.nodes_at(depth))) for depth in range(4)] == [1, 2, 3, 4]


def test_handles_empty_corpus(spark):
    assert SubstringDedup().apply(make_corpus(spark, [])).collect() == []
