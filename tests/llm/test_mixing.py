"""Test that source mixing meets exact word targets, respects the epoch cap and emits the right text for each span."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyshelf.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    permute,
    sample_shard_counts,
)
from tests.llm.corpora import table, with_colliding_columns, split_on_whitespace

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def numbered_text(doc_id: int | None, length: int) -> str:
    return " \n".join(f"{doc_id}:{pos}" for pos in range(length))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return sources of 100, 1000, 1500, 0 and 400 words. Each word encodes its document ID and position."""
    rng = random.Random(17)
    rows = [(-1, "c", None), (-2, "c", " "), (-3, "a", "")]
    for source, total_words in (("B", 100), ("a", 1000), ("b", 1500), (None, 400)):
        boundaries = [0, *sorted(rng.sample(range(1, total_words), 11)), total_words]
        for length in np.diff(boundaries):
            rows.append((len(rows), source, numbered_text(len(rows), length)))
    return rows


def mix_documents(documents_df):
    return mix_sources(
        documents_df,
        cyclic_weights([5, 2, 1]),
        budget=1.5,
        max_epochs=2,
        block_words=7,
        shard_blocks=4,
    )


@pytest.fixture(scope="module")
def mix(spark_at_scale, rows):
    return mix_documents(
        with_colliding_columns(
            table(spark_at_scale, DOCUMENTS_SCHEMA, rows), "offset", "weight"
        )
    )


def test_meets_capped_word_targets_exactly(mix, rows):
    usage = mix.usage().collect()
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
    # Three sources hit the epoch cap, supplying 3,000 of the 4,500 words. The lowest-weight source supplies the rest.
    targets = {"B": 200, "a": 2000, "b": 1500, "c": 0, None: 800}
    assert {row.source: row.target for row in usage} == pytest.approx(
        targets
    ) and words_by_source == Counter(targets)
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        (row[0], len(split_on_whitespace(row[2]))) for row in rows
    )


def test_block_text_matches_spans(spark_at_scale, mix, rows):
    blocks = mix.text_blocks(table(spark_at_scale, DOCUMENTS_SCHEMA, rows)).collect()
    word_counts = Counter()
    for block in blocks:
        assert sum(span.length for span in block.spans) == block.n_words
        for span in block.spans:
            assert split_on_whitespace(span.text) == [
                f"{span.doc_id}:{span.start + offset}" for offset in range(span.length)
            ]
            word_counts.update(split_on_whitespace(span.text))
    assert max(word_counts.values()) == 2 and len(word_counts) == 3000
    words_by_doc = Counter(dict(mix.usage().select("doc_id", "taken").collect()))
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == words_by_doc
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert {block.slot for block in blocks} == set(range(4))
    assert sum(block.n_words != 7 for block in blocks) <= 7


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    reordered_mix = mix_documents(
        table(spark, DOCUMENTS_SCHEMA, reversed(rows)).repartition(5)
    )
    assert (
        reordered_mix.blocks().orderBy("shard", "slot").collect()
        == mix.blocks().orderBy("shard", "slot").collect()
    )


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = [(1, "a", "x y z")] * 3 + [
        (None, "a", "x"),
        (1, "b", numbered_text(1, 99_986)),
        (2, "unwanted", "x y z w"),
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows)
    mix = mix_sources(documents_df, fixed_weights({"a": 1, "b": 1}), budget=0.5)
    assert Counter(row.taken for row in mix.usage().collect()) == {
        3: 3,
        1: 1,
        49_990: 1,
        0: 1,
    }
    spans = [
        span
        for block in mix.text_blocks(documents_df).collect()
        for span in block.spans
    ]
    assert sum(len(split_on_whitespace(span.text)) for span in spans) == 50_000


def test_handles_empty_corpus(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    mix = mix_documents(empty_df)
    assert mix.usage().collect() == mix.text_blocks(empty_df).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_yields_valid_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_shard_counts_are_multinomial_and_within_remaining_quota():
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_shard_counts(np.array([75_000, 25_000]), 100, rng) for _ in range(2000)]
    )
    assert (samples[:, 0].mean(), samples[:, 0].var()) == pytest.approx(
        (75, 18.75), rel=0.1
    )
    assert sample_shard_counts(np.array([1, 0, 9]), 10, rng).tolist() == [1, 0, 9]
