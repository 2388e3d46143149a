"""Distributed construction of a suffix array and its longest common prefixes (LCP) by prefix doubling.

The input is many sequences of symbols. A suffix's rank at level k orders it by its first 2^k symbols, and the pair
of ranks at positions i and i + 2^k gives the rank at the next level (Manber and Myers, 1993). Only distinct pairs
are sorted, so a run shared by millions of sequences is ranked once. A sequence is finished as soon as 2^k covers
its length, so later iterations process only the few long sequences.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyshelf.llm.scans import with_prefix_aggregate
from tallyshelf.sources.scratch import materialize


def slot_partition_id(slot: Column | str) -> Column:
    """Return a slot's range partition ID, which `monotonically_increasing_id` stores in the upper bits."""
    return F.shiftright(slot, 33)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Add `slot`, the sort order of each row's suffix, and `lcp`, its common prefix length with the previous suffix.

    `symbols` has one row per element: a non-negative `symbol`; a `position`, unique and consecutive within a
    sequence; and that sequence's `start` (inclusive) and `end` (exclusive) positions.
    Slots increase but are not consecutive. Equal suffixes are adjacent, and the first suffix has an `lcp` of 0.
    """
    # Range partition boundaries are resampled in every job, so materialize the order before anything depends on it.
    sorted_suffixes = materialize(
        _with_ordered_id(_rank_by_prefix_doubling(symbols), "slot", "ranks", "position")
    )
    suffix = F.struct("slot", "position", "end", "ranks")
    neighbours = with_prefix_aggregate(
        sorted_suffixes, "other", F.max, suffix, slot_partition_id("slot"), ["slot"]
    )
    pairs = neighbours.withColumns(
        {"lcp": F.lit(0).cast("long"), "other_ranks": F.col("other.ranks")}
    )
    pairs = pairs.withColumn("other", F.col("other").dropFields("slot", "ranks"))

    # Equal ranks at level k imply 2^k more common symbols. Each iteration advances by the highest matching level.
    finished_dfs = []
    while True:
        pairs, has_unresolved = _materialize_and_check(
            _advance_lcp(pairs), F.col("is_open")
        )
        finished_dfs.append(
            pairs.filter("NOT is_open").select(*symbols.columns, "slot", "lcp")
        )
        if not has_unresolved:
            return reduce(DataFrame.unionByName, finished_dfs)
        pairs = pairs.filter("is_open")
        for col_name, position in (
            ("ranks", F.col("position")),
            ("other_ranks", F.col("other.position")),
        ):
            rank_lookup = sorted_suffixes.select(
                F.col("position").alias("ahead"), F.col("ranks").alias(col_name)
            )
            pairs = (
                pairs.withColumn("ahead", position + F.col("lcp"))
                .join(rank_lookup, "ahead")
                .drop("ahead")
            )


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Add `ranks`, the suffix's sort key, with one rank per level up to the level that covers the sequence."""
    sequence_window = Window.partitionBy("start").orderBy("position")
    ranked = symbols.withColumn("ranks", F.array("symbol"))
    width = 1
    finished_dfs = []
    while True:
        exceeds_width = F.col("end") - F.col("start") > width
        rank = F.element_at("ranks", -1)
        rank_pairs = ranked.withColumns(
            {"head": rank, "tail": F.lead(rank, width, -1).over(sequence_window)}
        )
        ranked, has_unfinished = _materialize_and_check(rank_pairs, exceeds_width)
        finished_dfs.append(ranked.filter(~exceeds_width).drop("head", "tail"))
        if not has_unfinished:
            return reduce(DataFrame.unionByName, finished_dfs)
        ranked = ranked.filter(exceeds_width)
        next_ranks = _with_ordered_id(
            ranked.select("head", "tail").distinct(), "name", "head", "tail"
        )
        joined = ranked.join(next_ranks, ["head", "tail"])
        ranked = joined.withColumn(
            "ranks", F.array_append("ranks", F.col("name"))
        ).drop("name")
        width *= 2


def _advance_lcp(pairs: DataFrame) -> DataFrame:
    """Extend `lcp` by the highest level where `ranks` and `other_ranks` match; set `is_open` if it may still grow."""
    rank_matches = F.zip_with("ranks", "other_ranks", lambda left, right: left == right)
    matched_levels = F.coalesce(
        F.array_size(F.filter(rank_matches, lambda is_match: is_match)), F.lit(0)
    )
    new_lcp = F.col("lcp") + F.when(
        matched_levels > 0, F.pow(F.lit(2), matched_levels - 1).cast("long")
    ).otherwise(0)
    max_lcp = F.least(
        F.col("end") - F.col("position"), F.col("other.end") - F.col("other.position")
    )
    updated = pairs.withColumns(
        {
            "lcp": F.least(new_lcp, max_lcp),
            "is_open": (matched_levels > 1) & (new_lcp < max_lcp),
        }
    )
    return updated.drop("ranks", "other_ranks")


def _with_ordered_id(df: DataFrame, id_col: str, *sort_cols: str) -> DataFrame:
    """Add an ID column that increases in `sort_cols` order. The sort key must be unique."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id())


def _materialize_and_check(df: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """Materialize `df` and check, in the same pass, whether any row meets `condition`."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count_if(condition).alias("rows"))),
        observation.get.get("rows", 0) > 0,
    )
