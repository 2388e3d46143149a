"""Tests for the toxicity classifier chain, using synthetic texts with placeholder words for abusive terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyshelf.llm.linear import SelectedFeatures, fit_logistic_regression
from tallyshelf.llm.toxicity import (
    fit_toxicity_chain,
    predict_out_of_fold,
    score_toxicity,
    extract_text_features,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    random_words,
    count_result_rows,
    table,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, abuse int"
CATEGORIES = ["insult", "threat", "abuse"]


def generate_message(
    rng: random.Random, insult: bool, threat: bool, length: int = 80
) -> str:
    toxic_words = rng.choices(["grubnik", "snarfle"], k=insult * length // 25) + [
        "zorchyou"
    ] * (threat * length // 25)
    return " ".join(
        rng.sample(
            [*random_words(rng, length, vocabulary=400), *toxic_words],
            length + len(toxic_words),
        )
    )


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(14)
    label_rows = [
        (doc_id, int(doc_id % 7 == 0), int(doc_id % 11 == 0)) for doc_id in range(500)
    ]
    documents = make_corpus(
        spark,
        [
            *((doc_id, generate_message(rng, *flags)) for doc_id, *flags in label_rows),
            (600, None),
            (601, "w1"),
        ],
    )
    edge_case_labels = [
        (600, 1, 1, 1),
        (601, None, 0, None),
        (None, 1, 1, 1),
        (777, 1, 1, 1),
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(*row, max(row[1:])) for row in label_rows] + edge_case_labels,
    )
    return fit_toxicity_chain(
        with_colliding_columns(documents, "marks"),
        with_colliding_columns(labels, "text"),
        CATEGORIES,
    )


def test_classifies_held_out_texts(chain):
    rng = random.Random(15)
    labels = [
        (insult, threat)
        for insult in (False, True)
        for threat in (False, True)
        for _ in range(25)
    ]
    probabilities = chain.predict(
        pa.array(
            [
                generate_message(rng, *flags, length=rng.choice([50, 80, 5000]))
                for flags in labels
            ]
        )
    )
    predictions = [
        tuple(probability > 0.5 for probability in row.values())
        for row in probabilities.to_pylist()
    ]
    assert predictions == [(*flags, any(flags)) for flags in labels]


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models] == [0, 1, 2]
    assert (chain.models[-1].dense_weights > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    sparse = extract_text_features(pa.array([f"x{row}" for row in range(60)]))
    labels = np.arange(60) % 2.0
    empty_dense = np.empty((60, 0))
    fold_ids = np.arange(60) % 3
    selected_features = SelectedFeatures(sparse.features, np.full(60, 5.0))
    assert (
        np.abs(
            fit_logistic_regression(
                sparse, empty_dense, labels, selected_features
            ).predict(sparse, empty_dense)
            - labels
        ).max()
        < 0.1
    )
    assert (
        np.ptp(
            predict_out_of_fold(
                sparse, empty_dense, labels, fold_ids, [selected_features] * 3
            )
        )
        < 1e-6
    )


def test_scores_edge_case_rows_on_full_text(spark, chain):
    rng = random.Random(16)
    toxic_suffix_text = (
        f"{generate_message(rng, False, False, 100_000)} {'GRUBNIK snarfle! ' * 2000}"
    )
    rows = [
        *make_edge_case_rows(
            generate_message(rng, True, False), generate_message(rng, False, False)
        ),
        (1, toxic_suffix_text),
    ]
    scored = score_toxicity(
        with_colliding_columns(make_corpus(spark, rows), "toxic"), chain
    )
    actual = count_result_rows(scored, "doc_id", "toxic", "abuse_probability")
    assert actual.total() == len(rows) and all(
        actual[doc_id, False, 0] for doc_id in (9000, 9001, 9002)
    )
    assert sorted(
        (doc_id for doc_id, toxic, _ in actual.elements() if toxic), key=str
    ) == [1, 9004, 9004, 9005, None]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, 0, None)]], ids=["no labels", "no positive label"]
)
def test_flags_no_documents_without_positive_labels(spark, labels):
    documents = make_corpus(spark, [(1, "grubnik")])
    chain = fit_toxicity_chain(
        documents, table(spark, LABELS_SCHEMA, labels), CATEGORIES
    )
    assert not score_toxicity(documents, chain).first().toxic
    assert score_toxicity(make_corpus(spark, []), chain).collect() == []
