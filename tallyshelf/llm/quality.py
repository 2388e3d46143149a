"""Document quality scoring using only built-in DataFrame functions.

Heuristic rules reject documents that are too short or too repetitive. The rest are scored by the likelihood ratio
of their hashed n-grams in trusted text versus the raw corpus, following Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). A fixed threshold replaces their sampling step, so results are deterministic.
"""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    WORD_PATTERN,
    constant_array,
    let,
    with_struct_fields,
    extract_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

# Punctuation runs are separate tokens and case is preserved, to distinguish markup and all-caps text from prose.
# Java matches a class of single characters with a lookup table, whereas it tests ranges sequentially.
_TOKEN_PATTERN = f"[^{re.escape(string.whitespace + string.punctuation)}]+|[{re.escape(string.punctuation)}]+"


@dataclass(frozen=True)
class QualityModel:
    """The trusted-to-raw log probability ratio for each hash bucket of unigrams and bigrams."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none. Prose scores near 0, junk well below."""
        lookup = constant_array(
            (round(ratio, 6) for ratio in self.log_ratios), "double"
        )

        def mean_log_ratio(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + lookup[bucket]
            )
            return total / F.greatest(F.size(buckets), F.lit(1))

        return let(_ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, buckets: int = 16_384, prior: float = 1.0
) -> QualityModel:
    """Fit log ratios by comparing the hashed n-gram distributions of `text` in the two tables.

    The trusted distribution is smoothed towards the raw one with `prior` pseudocounts per bucket. A bucket unseen
    in trusted text therefore still has a finite log ratio, and with no trusted text all log ratios are 0.
    """
    trusted_counts = _count_buckets(trusted, buckets)
    raw_counts = _count_buckets(raw, buckets)
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts)
    alpha = prior * buckets
    raw_probs = ((count + 1) / (raw_total + buckets) for count in raw_counts)
    ratios = (
        (count / prob + alpha) / (trusted_total + alpha)
        for count, prob in zip(trusted_counts, raw_probs)
    )
    return QualityModel(tuple(map(math.log, ratios)))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the metrics from `text_measures`, `base_failed`, the model's `score`, and a `kept` flag.

    `base_failed` means fewer than `min_words` words, or more than `max_repeat_percent` of them in repeats. A
    document is kept if it did not fail and scores at least `min_score`. Each row is scored independently on its full
    text, without a shuffle. A null or empty text has 0 for all metrics and the score, and fails the word count check.
    """
    scored = with_struct_fields(
        documents, F.struct(model.score("text").alias("score")), ["score"]
    )
    with_metrics = with_struct_fields(scored, text_measures("text"), METRIC_COLUMNS)
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}
    )


def text_measures(text: Column | str) -> Column:
    """Return a struct of counts over the full text, with words delimited by ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in five-word windows that occur more than once, including the first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            let(
                F.transform(words, lambda word: F.xxhash64(word)), _count_repeated_words
            ),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts)
            )
        )

    return let(extract_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows, found by sorting. Most texts have no duplicates and skip the sort."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    windows = F.transform(
        first_words,
        lambda _, i: F.xxhash64(*(words[i + j] for j in range(REPEAT_WINDOW))),
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(deltas, F.lit(0), lambda acc, delta: acc + delta)

    def count_from_hashes(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(ordered, find_duplicate_starts), count_covered_words)
        )

    return let(windows, count_from_hashes)


def _ngram_buckets(text: Column | str, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in a text."""

    def to_buckets(tokens: Column) -> Column:
        unigrams = F.transform(tokens, lambda token: F.pmod(token, F.lit(buckets)))
        bigrams = F.transform(
            tokens,
            lambda token, i: F.pmod(
                F.hash(F.get(tokens, i - 1), token), F.lit(buckets)
            ),
        )
        return F.concat(unigrams, bigrams)

    return let(
        F.transform(extract_words(text, _TOKEN_PATTERN), lambda token: F.hash(token)),
        to_buckets,
    )


def _count_buckets(texts: DataFrame, buckets: int) -> list[int]:
    ngrams = texts.select(F.explode(_ngram_buckets("text", buckets)).alias("bucket"))
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]
