"""Column and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.sources.scratch import scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOTS = 1 << 48
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array from one string that Spark constant-folds, much faster than one literal per element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names.

    The struct passes through a generator expression so that downstream filters and projections do not recompute it.
    """
    temp_name = _unique_column_name(df, "_record")
    fields = {name: F.col(temp_name)[name] for name in field_names}
    return (
        df.select("*", F.explode_outer(F.array(struct_col)).alias(temp_name))
        .withColumns(fields)
        .drop(temp_name)
    )


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Rows with the same key get the same result."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining small per-document rows to the document texts.

    The table grows with the corpus, so it is never broadcast. Each task builds a hash table from its partition and
    streams the texts against it, which avoids sorting and spilling them as a sort-merge join would.
    """
    return df.hint("shuffle_hash")


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
    field_names: Iterable[str],
) -> DataFrame:
    """Left join `lookup_df`, which has one `value` per `key`, and add `field_names` from `build_struct(value)`.

    Every row of `df` is preserved; the value is null for unmatched keys.
    """
    key_name = _unique_column_name(df, "_key")
    value_name = _unique_column_name(df, "_value")
    renamed = lookup_df.select(
        F.col("key").alias(key_name), F.col("value").alias(value_name)
    )
    joined = df.join(renamed, join_key == F.col(key_name), "left")
    return with_struct_fields(
        joined, build_struct(F.col(value_name)), field_names
    ).drop(key_name, value_name)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate grouped by `on` back to `df`, allowing Spark to split skewed keys across tasks.

    Skew join optimization requires both sides to come directly from a shuffle, but the aggregate is already
    partitioned. A generator expression hides that partitioning, at the cost of reshuffling one row per key.
    """
    return df.join(agg_df.select(F.inline(F.array(F.struct(*agg_df.columns)))), on, how)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join a sample of `labels` to the `text` of the corresponding documents.

    If there are more than `max_rows` labels, those with the smallest hashes are selected. The limit makes them safe
    to broadcast, which avoids shuffling the corpus.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_LOTS))
    # Prefilter to about twice the sample size, so the final top-k task has few rows to process.
    candidates = labels.filter(
        sample_hash < _LOTS * (2 * max_rows + 100) / max(labels.count(), 1)
    )
    sample = candidates.orderBy(sample_hash, *labels.columns).limit(max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that also cleans up each step's shuffle files as soon as its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as retain:
            yield retain
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
