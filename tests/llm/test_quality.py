"""Test that quality metrics match a reference and the likelihood ratio separates synthetic noisy and clean text."""

import math
import random
from collections import Counter

import pytest

from tallyshelf.llm.quality import (
    METRIC_COLUMNS,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    random_words,
    count_result_rows,
    with_colliding_columns,
    split_on_whitespace,
)

NEUTRAL_MODEL = QualityModel((0.0,) * 8)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
        not base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(9)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "<é>", "\n", "\r\n"], k=rng.randrange(90))
        )
        for _ in range(80)
    ]
    repeated_ngram = random_words(rng, 5)
    texts += [
        " ".join([*repeated_ngram, *random_words(rng, gap), *repeated_ngram])
        for gap in (39, 40, 150_000)
    ] + ["spam " * 100_000]
    rows = [*enumerate(texts), *make_edge_case_rows(texts[0], texts[1])]
    scored_df = score_quality(
        with_colliding_columns(
            make_corpus(spark, rows), *METRIC_COLUMNS, "score", "kept"
        ),
        NEUTRAL_MODEL,
    )
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        count_result_rows(scored_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept")
        == expected
    )


def test_score_is_mean_ngram_log_ratio(spark):
    trusted_df = make_corpus(spark, [(1, "good")] * 30)
    raw_df = make_corpus(spark, [(1, "good")] * 30 + [(2, "bad")] * 10 + [(3, None)])
    scores = dict(
        score_quality(raw_df, fit_quality_model(trusted_df, raw_df, buckets=100))
        .select("doc_id", "score")
        .collect()
    )
    # Each word yields two n-grams, for 60 trusted and 80 raw in total. Smoothing adds 100 to each total.
    assert scores == pytest.approx(
        {1: math.log((30 / (31 / 180) + 100) / 160), 2: math.log(100 / 160), 3: 0},
        abs=1e-5,
    )


def test_rejects_held_out_noisy_text_and_keeps_clean_text(spark):
    rng = random.Random(10)
    clean_texts = [" ".join(random_words(rng, 200, vocabulary=300)) for _ in range(200)]
    noisy_texts = [
        add_noise(text)
        for text in clean_texts[:10]
        for add_noise in (str.upper, lambda text: text.replace(" ", " | "))
    ]
    raw_df = make_corpus(spark, enumerate(clean_texts + noisy_texts))
    scored_df = score_quality(
        raw_df, fit_quality_model(raw_df.filter("doc_id < 100"), raw_df)
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.doc_id for row in scored_df.filter("kept").collect()) == list(
        range(200)
    )


def test_empty_trusted_corpus_falls_back_to_base_rules(spark):
    empty_df = make_corpus(spark, [])
    assert set(
        fit_quality_model(
            empty_df, make_corpus(spark, [(1, "a b")]), buckets=16
        ).log_ratios
    ) == {0}
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
