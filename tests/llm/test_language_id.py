"""Test that trigram profiles match a per-letter bind-and-bundle reference and distinguish synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyshelf.llm.language_id import (
    TrigramEncoder,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    make_corpus,
    count_result_rows,
    table,
    with_colliding_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"
# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "ab": ["kat", "sor", "nim"],
    "ba": ["tak", "ros", "min"],
    "el": ["λο", "γος", "και"],
    "zh": ["文", "字", "语"],
}


def generate_text(rng: random.Random, language: str, length: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(length)
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(11)
    return [
        (language, generate_text(rng, language, 50))
        for language in SYLLABLES
        for _ in range(10)
    ]


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    encoder = TrigramEncoder(dimensions=128)
    random_text = "".join(random.Random(12).choices("abcdefghijk ", k=3000))
    texts = ["Abc, abc -- ÄB9c", None, "12 !", "x", random_text]
    normalized_texts = [
        " abc abc äb c ",
        "",
        "",
        " x ",
        f" {' '.join(random_text.split())} ",
    ]

    def encode_letter(character: str, rotations: int) -> np.ndarray:
        return np.roll(
            1
            - 2
            * np.unpackbits(encoder.letter_vectors(np.array([ord(character)]))).astype(
                int
            ),
            8 * rotations,
        )

    for profile, text in zip(encoder.bundle(pa.array(texts)), normalized_texts):
        trigrams = Counter(zip(text, text[1:], text[2:]))
        trigram_vectors = (
            math.ceil(n**0.5)
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), n in trigrams.items()
        )
        assert (profile == sum(trigram_vectors)).all()


def test_classifies_held_out_and_edge_case_texts(spark, examples):
    rng = random.Random(13)
    model = fit_language_model(
        table(
            spark,
            EXAMPLES_SCHEMA,
            [*examples, (None, "kat"), ("xx", None), ("xx", "123")],
        )
    )
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (language, generate_text(rng, language, length))
        for language in SYLLABLES
        for length in (3, 8, 40, 100_000)
    ]
    rows += [
        ("und", None),
        ("und", ""),
        ("und", "12 _ ½ 🍰"),
        ("ab", "KATSOR!"),
        ("ab", "KATSOR!"),
    ]
    predictions_df = identify_languages(
        with_colliding_columns(table(spark, EXAMPLES_SCHEMA, rows), "score"), model
    )
    actual = count_result_rows(predictions_df, "lang", "lang_pred", "score")
    assert actual.total() == len(rows)
    assert all(
        prediction == label and (score == 0 if label == "und" else 0 < score <= 1)
        for label, prediction, score in actual
    )


def test_prototypes_are_independent_of_partitioning(spark, examples):
    single_partition_model, multi_partition_model = (
        fit_language_model(table(spark, EXAMPLES_SCHEMA, examples).repartition(count))
        for count in (1, 7)
    )
    assert (single_partition_model.prototypes == multi_partition_model.prototypes).all()


def test_tie_resolves_to_first_language_in_sort_order(spark):
    model = fit_language_model(
        table(spark, EXAMPLES_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert identify_languages(make_corpus(spark, [(1, "same")]), model).first()[2:] == (
        "a",
        1.0,
    )


def test_handles_empty_training_set_or_corpus(spark):
    model = fit_language_model(table(spark, EXAMPLES_SCHEMA, []))
    assert identify_languages(make_corpus(spark, [(1, "kat")]), model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []
