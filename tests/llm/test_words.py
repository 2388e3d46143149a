"""Test that the batch kernels match pure Python regardless of how the texts are batched."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.llm.scans import with_prefix_aggregate
from tallyshelf.llm.words import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    iter_chunks,
    span_hashes,
    split_words,
)
from tests.llm.corpora import ascii_lower, table, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAb É\t\n\x0b\x1c\x00-_9\u00a0🍰", max_size=40), max_size=6
)


def get_words_per_text(texts, *options) -> list[list[str]]:
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:], *options)
    words = [word.decode() for word in tokenized.spellings().to_pylist()]
    return [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_tokenization(texts):
    assert get_words_per_text(texts) == [split_on_whitespace(text) for text in texts]
    alphanumeric = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert get_words_per_text(texts, ALPHANUMERIC, True) == [
        re.findall(alphanumeric, ascii_lower(text)) for text in texts
    ]


def test_hashes_distinguish_long_words_differing_at_any_byte():
    variants = [
        *("a" * position + "b" + "a" * (40 - position) for position in range(41)),
        "a",
        "a\x00",
        "a" * 8,
        "a" * 16,
    ]
    hashes = (
        split_words(pa.array([" ".join(variants), " ".join(reversed(variants))]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(variants) and (hashes[0] == hashes[1][::-1]).all()


def test_span_hash_depends_only_on_its_word_sequence():
    def hash_trigram(text: str, start: int) -> int:
        return span_hashes(
            split_words(pa.array([text])).hashes(),
            np.array([start]),
            np.array([start + 3]),
        )[0]

    assert (
        hash_trigram("a b c", 0)
        == hash_trigram("x y a b c z z z", 2)
        != hash_trigram("a c b", 0)
    )


def test_each_text_belongs_to_exactly_one_chunk():
    texts = pa.array(["x" * 3 * CHUNK_BYTES, None, *["y" * 9000] * 100])
    assert [
        row for chunk in iter_chunks(texts) for row in range(len(texts))[chunk]
    ] == list(range(len(texts)))
    assert len(list(iter_chunks(texts))) > 3


def test_prefix_aggregates_span_buckets_and_preserve_null_groups(spark_at_scale):
    rows = [
        (group, position, (position * 7) % 11)
        for group in ("a", None)
        for position in range(30)
    ]
    df = table(spark_at_scale, "group string, place int, amount bigint", rows)
    for spark_agg, python_agg, empty_value in (
        (F.sum, sum, 0),
        (F.min, min, None),
        (F.max, max, None),
    ):
        actual = with_prefix_aggregate(
            df,
            "before",
            spark_agg,
            "amount",
            F.expr("place DIV 4"),
            ["place"],
            ["group"],
        )
        expected = {
            (
                *row,
                python_agg([r[2] for r in rows[: row[1]]]) if row[1] else empty_value,
            )
            for row in rows
        }
        assert set(map(tuple, actual.collect())) == expected
