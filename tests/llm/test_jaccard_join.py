"""Test that the signature trees and candidate partitioning miss no link found by an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyshelf.llm import signature_tree
from tallyshelf.llm.components import connected_components
from tallyshelf.llm.jaccard_join import JaccardJoin
from tallyshelf.llm.signature_tree import SignatureJoin
from tests.llm.corpora import (
    ascii_lower,
    make_corpus,
    make_edge_case_rows,
    random_words,
    count_result_rows,
    table,
    with_colliding_columns,
    split_on_whitespace,
)


def shingles(text: str | None) -> frozenset:
    tokens = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 80
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return a near-duplicate cluster with outliers, a long chain, a shared passage and pairs at the threshold."""
    rng = random.Random(3)
    base, chain_words, passage, boundary_doc, long_doc = (
        random_words(rng, length) for length in (70, 200, 40, 104, 60_000)
    )
    texts = [
        [*base[: 70 - rng.randrange(9)], *random_words(rng, rng.randrange(14))]
        for _ in range(90)
    ]
    texts += [chain_words[start : start + 60] for start in range(0, 140, 6)]
    texts += [[*passage, *random_words(rng, rng.randrange(4, 30))] for _ in range(30)]
    texts += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        long_doc,
        [*long_doc[:-9], "end"],
        ["One", "two"],
        ["one", "TWO"],
        ["É"],
        ["é"],
    ]
    texts += [["again"] * 9, ["again"] * 50, ["again"] * 4, *[base] * 5]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_rows(" ".join(base), "one\ttwo"),
    ]


@pytest.mark.parametrize(
    "bits_per_token", [16, 1], ids=["roomy bitmaps", "crowded bitmaps"]
)
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_dual_traversal_finds_every_link(monkeypatch, bits_per_token, percent):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    rng = random.Random(percent)
    range_starts = rng.choices(range(0, 60, 4), k=150)
    token_sets = [
        frozenset(rng.sample(range(start, start + 14), rng.randint(8, 14)))
        for start in range_starts
    ]
    arrays = [np.array(sorted(tokens)) for tokens in token_sets]
    expected = [
        pair
        for pair in combinations(range(150), 2)
        if meets_jaccard_threshold(token_sets[pair[0]], token_sets[pair[1]], percent)
    ]

    def normalize_links(links) -> list[tuple]:
        return sorted(tuple(sorted(link)) for link in links)

    assert (
        normalize_links(SignatureJoin(arrays, percent, every_link=True).within())
        == expected
    )
    cross_links = [(left, right) for left, right in expected if left < 40 <= right]
    assert (
        normalize_links(SignatureJoin(arrays, percent, every_link=True).across(40))
        == cross_links
    )
    spanning_links = normalize_links(SignatureJoin(arrays, percent).within())
    assert reference_connected_components(
        range(150), spanning_links
    ) == reference_connected_components(range(150), expected)


@pytest.mark.parametrize(
    ("own_tokens", "comparisons"),
    [(2, 999), (15, 0)],
    ids=["near copies", "one shared passage"],
)
def test_overlapping_sets_avoid_all_pairs_comparison(own_tokens, comparisons):
    join = SignatureJoin(
        [
            np.append(np.arange(100), 1000 * (n + 1) + np.arange(own_tokens))
            for n in range(1000)
        ],
        80,
    )
    assert len(list(join.within())) == join.comparisons == comparisons


@pytest.mark.parametrize(
    "block_tokens", [500_000, 600], ids=["whole circles", "circles cut into blocks"]
)
def test_components_match_brute_force(spark, rows, block_tokens):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(left, right)
    ]
    roots = reference_connected_components(dict(shingle_sets), edges)
    documents_df = with_colliding_columns(
        make_corpus(spark, rows), "component_id", "node"
    )
    components_df = JaccardJoin(block_tokens=block_tokens).components(documents_df)
    expected = Counter(
        (doc_id, len(shingles(text)), roots.get(doc_id)) for doc_id, text in rows
    )
    assert (
        count_result_rows(components_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


@pytest.mark.parametrize(
    ("own_words", "components"),
    [(range(25), 1), (range(13, 25), 600)],
    ids=["one", "apart"],
)
def test_documents_sharing_a_passage_are_not_replicated_to_all_block_pairs(
    spark, monkeypatch, own_words, components
):
    rng = random.Random(6)
    tile_row_counts = []
    original_links = JaccardJoin._links
    passage = random_words(rng, 100)
    rows = [
        (doc_id, " ".join([*passage, *random_words(rng, rng.choice(own_words), 10**9)]))
        for doc_id in range(600)
    ]

    def spy_on_links(join, tiles_df, sets_df):
        tile_row_counts.append(tiles_df.count())
        return original_links(join, tiles_df, sets_df)

    monkeypatch.setattr(JaccardJoin, "_links", spy_on_links)
    components_df = JaccardJoin(block_tokens=1000).components(make_corpus(spark, rows))
    assert components_df.select("component_id").distinct().count() == components
    assert len(tile_row_counts) == 1 and tile_row_counts[0] < 20 * len(rows)


def test_lists_all_links_between_first_occurrences(spark_at_scale, rows):
    shingle_sets = [
        (doc_id, shingles(text))
        for doc_id, text in rows
        if doc_id is not None and 0 <= doc_id < 9000
    ]
    first_ids = {shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets)}
    expected = [
        (doc_id, first_ids[shingle_set], True)
        for doc_id, shingle_set in shingle_sets
        if first_ids[shingle_set] != doc_id
    ]
    near_duplicate_pairs = (
        (first_ids[left], first_ids[right])
        for left, right in combinations(first_ids, 2)
        if meets_jaccard_threshold(left, right)
    )
    expected += [(max(pair), min(pair), False) for pair in near_duplicate_pairs]
    links_df = JaccardJoin(block_tokens=2000).links(
        make_corpus(spark_at_scale, rows[: len(shingle_sets)])
    )
    assert sorted(map(tuple, links_df.collect())) == sorted(expected)


def test_connected_components_flattens_long_path_and_hub_into_stars(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (5000, 5000),
    ]
    components_df = connected_components(
        table(
            spark,
            "node bigint, root bigint",
            [(max(edge), min(edge)) for edge in edges],
        )
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | dict.fromkeys([*range(301, 400), 999], 300)


def test_handles_empty_corpus(spark):
    assert JaccardJoin().components(make_corpus(spark, [])).collect() == []
