"""Multi-label toxicity classification with a chain of linear classifiers.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2009). Each category has a logistic model
over hashed words, stems and symbols, plus the probabilities of the preceding categories. A model is overconfident on
its own training rows, so later models train on out-of-fold probabilities, which are as uncertain as on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    constant_array,
    sample_labelled_texts,
    let,
    with_struct_fields,
    working_space,
)
from tallyshelf.llm.linear import (
    Cells,
    SelectedFeatures,
    LinearModel,
    fit_logistic_regression,
    select_features,
)
from tallyshelf.llm.words import (
    ALPHANUMERIC,
    SYMBOLS,
    to_list_array,
    to_struct_array,
    mix64,
    split_words,
    make_text_udf,
)
from tallyshelf.sources.scratch import materialize

FEATURE_BITS = 22
# Word prefixes of these byte lengths are also features. They cover inflections missing from the training data.
STEM_BYTES = (4, 5, 6, 7, 8)

# Sentinel feature added to every text, so that one aggregation yields both the totals and the feature counts.
_TEXT_COUNT_FEATURE = -1


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: the categories in prediction order, each with its model."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of category probabilities for each text; all are 0 for a text with no tokens."""
        feature_matrix, probs = extract_text_features(texts), np.empty((len(texts), 0))
        for model in self.models:
            probs = np.column_stack([probs, model.predict(feature_matrix, probs)])
        probs[np.bincount(feature_matrix.rows, minlength=len(texts)) == 0] = 0
        return to_struct_array(
            **{
                f"{name}_probability": column
                for name, column in zip(self.categories, probs.T)
            }
        )


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
    max_features: int = 1000,
    n_folds: int = 4,
) -> ToxicityChain:
    """Fit a classifier chain for `categories`, the 0/1 columns of `labels`, on the labelled documents' full texts.

    Training uses at most `max_examples` label rows, sampled by a hash of `doc_id`. Spark counts their features, and
    only the `max_features` most informative per model are collected. A null label excludes its row from that
    category's model; a text with no tokens is excluded from all. A category with no positive examples gets a
    probability near 0. For rows that share an ID, only the last text in code point order is used. Identical texts
    are assigned to the same fold, so that duplicates cannot leak a held-out row into training.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    label_vector = F.array(
        *((F.col(name).cast("int") != 0).cast("double") for name in categories)
    ).alias("marks")
    valid_labels = labels.dropna(how="all", subset=list(categories)).select(
        "doc_id", label_vector
    )
    features = make_text_udf(
        _extract_feature_lists, "array<struct<feature: int, value: float>>"
    )("text").alias("cells")
    with working_space(documents.sparkSession):
        examples = materialize(
            sample_labelled_texts(documents, valid_labels, max_examples)
            .groupBy("doc_id", "marks")
            .agg(F.max("text").alias("text"))
            .select(F.xxhash64("text").alias("lot"), "marks", features)
            .filter(F.size("cells") > 0)
            .withColumn("fold", F.pmod("lot", F.lit(n_folds)))
        )
        selections = _select_fold_features(
            examples, len(categories), n_folds, max_features
        )
        feature_matrix, targets, fold_ids = _collect_training_data(
            examples,
            [selection for per_category in selections for selection in per_category],
        )

    previous_probs = np.empty((len(fold_ids), 0))
    models = []
    for target, (*fold_features, final_features) in zip(
        targets.reshape(-1, len(categories)).T, selections
    ):
        models.append(
            fit_logistic_regression(
                feature_matrix, previous_probs, target, final_features
            )
        )
        if len(models) < len(categories):
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        feature_matrix, previous_probs, target, fold_ids, fold_features
                    ),
                ]
            )
    return ToxicityChain(tuple(categories), tuple(models))


def score_toxicity(
    documents: DataFrame,
    chain: ToxicityChain,
    rejecting: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `<category>_probability` columns and `toxic`, which is true if any of `rejecting` exceeds `threshold`.

    `rejecting` defaults to all categories. Each row is scored on its own full text, without a shuffle. A null, empty
    or blank text has probability 0 for every category and is not toxic.
    """
    probability_cols = [f"{category}_probability" for category in chain.categories]
    predict_udf = make_text_udf(
        chain.predict,
        f"struct<{', '.join(f'`{name}`: double' for name in probability_cols)}>",
    )
    max_probability = F.array_max(
        F.array(
            *(f"`{category}_probability`" for category in rejecting or chain.categories)
        )
    )
    return with_struct_fields(
        documents, predict_udf("text"), probability_cols
    ).withColumn("toxic", max_probability > threshold)


def predict_out_of_fold(
    feature_matrix: Cells,
    previous_probs: np.ndarray,
    target: np.ndarray,
    fold_ids: np.ndarray,
    fold_features: Sequence[SelectedFeatures],
) -> np.ndarray:
    """Predict each row's probability with its fold's labels held out of both training and feature selection."""
    probs = np.empty(len(target))
    for fold, selection in enumerate(fold_features):
        model = fit_logistic_regression(
            feature_matrix,
            previous_probs,
            np.where(fold_ids == fold, np.nan, target),
            selection,
        )
        probs[fold_ids == fold] = model.predict(feature_matrix, previous_probs)[
            fold_ids == fold
        ]
    return probs


def extract_text_features(texts: pa.Array) -> Cells:
    """Return a sparse matrix of each text's hashed words, stems and symbol runs, with A-Z lowercased.

    Each value is the square root of the term frequency per 225 words, so a single word in a long text has little
    weight. Adding 50 words to every text's length smooths the values for very short texts in the same way.
    """
    words = split_words(texts, ALPHANUMERIC, lower=True)
    symbols = split_words(texts, SYMBOLS)
    word_rows = words.owners
    rows = [word_rows, symbols.owners]
    hashes = [words.hashes(), symbols.hashes()]
    for length in STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(word_rows[longer_words])
        stems = words._replace(
            starts=words.starts[longer_words], ends=words.starts[longer_words] + length
        )
        hashes.append(mix64(stems.hashes()))
    buckets = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    flat_indices, term_counts = np.unique(
        np.concatenate(rows) << FEATURE_BITS | buckets, return_counts=True
    )
    rows, features = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return Cells(
        rows,
        features.astype(np.int32),
        np.sqrt(225 * term_counts / (words.counts[rows] + 50)).astype(np.float32),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    matrix = extract_text_features(texts)
    return to_list_array(
        to_struct_array(feature=matrix.features, value=matrix.values),
        np.bincount(matrix.rows, minlength=len(texts)),
    )


def _select_fold_features(
    examples: DataFrame, n_categories: int, n_folds: int, max_features: int
) -> list[list[SelectedFeatures]]:
    """Select features for each category: once with each fold held out, then once on all rows."""
    count_exprs = (
        F.count_if((F.col("fold") == fold) & (F.col("marks")[category] == label)).cast(
            "int"
        )
        for category in range(n_categories)
        for fold in range(n_folds)
        for label in (0, 1)
    )
    feature_counts = (
        examples.select(
            "fold",
            "marks",
            F.explode(F.array_append("cells.feature", _TEXT_COUNT_FEATURE)).alias(
                "feature"
            ),
        )
        .groupBy("feature")
        .agg(
            F.array(*count_exprs).alias("holders"),
            F.count_if(F.array_contains("marks", 1.0)).alias("marked"),
        )
        .filter((F.col("marked") > 1) | (F.col("feature") == _TEXT_COUNT_FEATURE))
        .toArrow()
    )
    features = feature_counts["feature"].to_numpy()
    doc_counts = (
        feature_counts["holders"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_categories, n_folds, 2)
    )

    def select_from_counts(counts: np.ndarray) -> SelectedFeatures:
        return select_features(
            features,
            counts,
            counts[features == _TEXT_COUNT_FEATURE].sum(axis=0),
            max_features,
        )

    return [
        [
            *(
                select_from_counts(fold_counts.sum(axis=0) - held_out)
                for held_out in fold_counts
            ),
            select_from_counts(fold_counts.sum(axis=0)),
        ]
        for fold_counts in doc_counts.transpose(1, 2, 0, 3)
    ]


def _collect_training_data(
    examples: DataFrame, selections: Sequence[SelectedFeatures]
) -> tuple[Cells, np.ndarray, np.ndarray]:
    """Collect the features used by any model, the labels and the fold IDs to the driver, in deterministic order."""
    selected_ids = constant_array(
        np.unique(np.concatenate([selection.features for selection in selections])),
        "int",
    )
    values = let(
        F.map_from_entries("cells"),
        lambda value_map: F.transform("features", lambda feature: value_map[feature]),
    )
    sample = (
        examples.withColumn(
            "features", F.array_intersect("cells.feature", selected_ids)
        )
        .select(
            "lot",
            F.xxhash64("marks").alias("tie"),
            "fold",
            "marks",
            "features",
            values.alias("values"),
        )
        .toArrow()
        .sort_by([("lot", "ascending"), ("tie", "ascending")])
    )
    labels, features, values = (
        sample[name].combine_chunks() for name in ("marks", "features", "values")
    )
    feature_matrix = Cells(
        *map(
            np.asarray,
            (features.value_parent_indices(), features.flatten(), values.flatten()),
        )
    )
    return (
        feature_matrix,
        labels.flatten().to_numpy(zero_copy_only=False),
        sample["fold"].to_numpy(),
    )
