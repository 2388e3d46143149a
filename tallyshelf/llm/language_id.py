"""Language identification using hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Every letter has a random vector
of +1 and -1. An n-gram's vector is the product of its letters' vectors, each rotated by its position. A text's profile
is the sum of its n-grams' vectors, and a language's prototype is the sum of its texts' profiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import with_struct_fields
from tallyshelf.llm.words import iter_chunks, to_struct_array, mix64, make_text_udf

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
# Vectors are built for this many trigrams at a time, to bound memory regardless of alphabet size and text length.
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrigramEncoder:
    """Encodes texts as letter trigram profiles. Letter vectors are derived from the seed, so any script works."""

    dimensions: int = 2048
    seed: int = 42

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one bit-packed vector per letter. A set bit represents -1, so multiplication becomes XOR."""
        keys = mix64(mix64(code_points.astype(np.uint64)) + np.uint64(self.seed))
        return mix64(
            keys[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        ).view(np.uint8)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the bit-packed vector of each trigram, given as three code points packed into one integer."""
        vectors = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for pos in range(3):
            letters, inverse = np.unique(
                trigrams >> _LETTER_BITS * pos & (1 << _LETTER_BITS) - 1,
                return_inverse=True,
            )
            vectors ^= np.roll(self.letter_vectors(letters), pos, axis=1)[inverse]
        return vectors

    def bundle(self, texts: pa.Array, groups: np.ndarray | None = None) -> np.ndarray:
        """Return each text's profile, or the sum per group if `groups` is given. Texts without letters yield zeros.

        Each trigram is weighted by the square root of its count in the text, rounded up. This stops a repeated word
        from dominating the profile, and integer weights make the sums independent of summation order.
        """
        trigrams, columns, rows, counts = _count_trigrams(texts)
        rows, n_profiles = (
            (rows, len(texts))
            if groups is None
            else (groups[rows], groups.max(initial=-1) + 1)
        )
        weights = np.ceil(np.sqrt(counts))
        vectors = self.bind(trigrams)
        profiles = np.zeros((n_profiles, self.dimensions))
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            sign_bits = np.unpackbits(
                vectors[start : start + _TRIGRAM_BATCH_SIZE], axis=1
            ).astype(np.float32)
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + _TRIGRAM_BATCH_SIZE])
            )
            flat_indices = (
                rows[batch_slice] * len(sign_bits) + columns[batch_slice] - start
            )
            flat_weights = np.bincount(
                flat_indices, weights[batch_slice], n_profiles * len(sign_bits)
            )
            profiles -= (
                flat_weights.reshape(n_profiles, -1).astype(np.float32) @ sign_bits
            )
        return (2 * profiles + np.bincount(rows, weights, n_profiles)[:, None]).astype(
            np.int64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one prototype per language. Languages are sorted in code point order."""

    encoder: TrigramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language as `lang_pred` and the cosine similarity to its prototype as `score`."""
        profiles = self.encoder.bundle(texts)
        # The last column is a sentinel, selected only if the text has no letters or the model has no languages.
        similarities = np.column_stack(
            [
                _l2_normalize(profiles) @ _l2_normalize(self.prototypes).T,
                np.full(len(texts), -2.0),
            ]
        )
        nearest = np.where(
            profiles.any(axis=1),
            similarities.round(12).argmax(axis=1),
            len(self.languages),
        )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=similarities[np.arange(len(texts)), nearest].clip(0, 1).round(12),
        )


def fit_language_model(
    examples: DataFrame,
    encoder: TrigramEncoder = TrigramEncoder(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per `lang` by summing the profiles of each row's full `text`.

    Rows with a null language or no letters are ignored; duplicate rows count each time. Each task emits one partial
    sum per language. The prototypes are sent to every executor, so exceeding `max_languages` raises an error.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                encoded = batch["lang"][chunk].dictionary_encode()
                profiles = encoder.bundle(
                    batch["text"][chunk], encoded.indices.to_numpy()
                )
                for language, profile in zip(encoded.dictionary.to_pylist(), profiles):
                    sums[language] = sums.get(language, 0) + profile
                _validate_language_count(len(sums), max_languages)
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [language], "profile": [profile]})

    ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    prototypes = (
        examples.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(compute_partial_sums, "lang string, profile array<bigint>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(ordered_totals.alias("prototype"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    _validate_language_count(len(prototypes), max_languages)
    matrix = np.array([row.prototype for row in prototypes], np.int64).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(encoder, tuple(row.lang for row in prototypes), matrix)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full `text`, and the cosine similarity as `score`.

    Scores range from 0 to 1, and ties go to the first language in code point order. Null texts and texts without
    letters get `und` and 0, as do all texts if the model has no languages. Prediction uses only the text and runs
    row by row without a shuffle.
    """
    predict_udf = make_text_udf(
        model.predict, "struct<lang_pred: string, score: double>"
    )
    return with_struct_fields(documents, predict_udf("text"), ["lang_pred", "score"])


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams, then parallel arrays of trigram index, text index and count, sorted by trigram index.

    Letters are lowercased, and each run of non-letters is collapsed into a single space.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    lengths = np.array([len(text) for text in padded], np.int64)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_present = np.bincount(code_points, minlength=1) > 0
    is_letter = is_present.copy()
    is_letter[is_present] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(is_present)
    ]

    letter_mask = is_letter[code_points]
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    symbols = np.where(letter_mask, code_points, _SPACE_CODE_POINT)[keep_mask].astype(
        np.int64
    )
    rows = np.repeat(np.arange(len(texts)), lengths)[keep_mask]

    within_text = rows[:-2] == rows[2:]
    trigrams = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )[within_text]
    encoded = pa.array(trigrams).dictionary_encode()
    flat_indices = (
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows[2:][within_text]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        encoded.dictionary.to_numpy(),
        *np.divmod(flat_indices, max(len(texts), 1)),
        counts,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _validate_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
