"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Removing every previously seen line would also drop common short lines such as closing braces or "Yes.". Duplicates
must therefore meet a minimum length, so a short line is removed only as part of a longer repeated run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    document_key,
    join_aggregate,
    let,
    hint_shuffle_hash,
    with_lookup,
    working_space,
)
from tallyshelf.llm.scans import with_prefix_aggregate
from tallyshelf.llm.suffix_array import slot_partition_id, build_suffix_array
from tallyshelf.sources.scratch import materialize

OUTPUT_COLUMNS = ("n_lines", "n_removed", "removed_runs", "kept_text")


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_lines: int = 1
) -> DataFrame:
    """Add `n_lines`, `n_removed`, `removed_runs` (zero-based line ranges, `end` exclusive) and `kept_text`.

    Text is split on newlines and lines are compared exactly. Starting at each line, take the shortest run with at
    least `min_lines` lines and `min_chars` code points, counting one newline per line. If that run occurred earlier,
    it is removed, along with subsequent lines for as long as they match those after its first occurrence. "Earlier"
    means earlier in the same text or in a smaller `doc_id`. Runs never span documents and are matched against the
    original input.

    A null text has no lines and stays null; an empty text has one line. A text with all lines removed becomes empty.
    Rows with the same id and text are one document and get the same result. Null ids sort last, and texts that share
    an id are ordered by their hash.
    """
    if min(min_chars, min_lines) < 1:
        raise ValueError("min_chars and min_lines must be positive")
    with working_space(documents.sparkSession) as retain:
        suffixes = build_suffix_array(
            _find_repeated_sequences(documents, min_chars, min_lines)
        )
        runs = retain(_merge_runs(_find_duplicate_runs(suffixes)))
    return with_lookup(
        documents, document_key(), hint_shuffle_hash(runs), _remove_runs, OUTPUT_COLUMNS
    )


def _find_repeated_sequences(
    documents: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Return repeated lines as sequences of line ids. A unique line cannot be in a duplicate run, so it ends a sequence.

    `need` is the length of the shortest run from a line that meets both minimums, or null if the sequence ends first.
    """
    position = F.col("position")
    # Lines are fingerprinted by length and a 96-bit digest. A line's id is the position of one of its occurrences.
    fingerprint = {
        "chars": F.length("line"),
        "hash": F.xxhash64("line"),
        "crc": F.crc32("line"),
    }
    fingerprint_cols = list(fingerprint)
    lines = materialize(
        documents.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .withColumns({**fingerprint, "position": F.monotonically_increasing_id()})
        .drop("line")
    )
    line_ids = (
        lines.groupBy(fingerprint_cols)
        .agg(F.min(position).alias("symbol"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    # Gaps and islands: position minus row number among the document's repeated lines is constant within a sequence.
    row_id = position - F.col("number")
    repeated = join_aggregate(lines, line_ids, fingerprint_cols).withColumn(
        "row", row_id
    )
    repeated = repeated.withColumn(
        "gap",
        position - F.row_number().over(Window.partitionBy("row").orderBy(position)),
    )
    sequence_window = Window.partitionBy("row", "gap").orderBy(position)
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = repeated.withColumns(
        {
            "start": F.min(position).over(full_window),
            "end": F.max(position).over(full_window) + 1,
            "through": F.sum(F.col("chars") + 1).over(sequence_window),
        }
    )
    # Lines starting within `min_chars` of this line's start form the shortest run, if they total at least `min_chars`.
    char_offset = F.col("through") - F.col("chars") - 1
    lookahead_window = (
        Window.partitionBy("row", "gap")
        .orderBy(char_offset)
        .rangeBetween(0, min_chars - 1)
    )
    min_run_length = F.greatest(F.count("*").over(lookahead_window), F.lit(min_lines))
    is_long_enough = (
        F.max("through").over(lookahead_window) - char_offset >= min_chars
    ) & (position + min_run_length <= F.col("end"))
    return with_bounds.select(
        "key",
        "number",
        "symbol",
        "position",
        "start",
        "end",
        F.when(is_long_enough, min_run_length).alias("need"),
    )


def _find_duplicate_runs(suffixes: DataFrame) -> DataFrame:
    """Return the runs to remove, as `key`, starting line `number` and `length`.

    Adjacent suffixes with an LCP of at least `need` form an interval containing all occurrences of one run. The
    earliest is kept. Every other occurrence matches it for as many lines as the minimum LCP between the two.
    """
    slot, lcp = F.col("slot"), F.col("lcp")
    candidates = suffixes.dropna(subset=["need"]).select(
        "key", "number", "slot", "lcp", "need"
    )
    interval_start = F.when(lcp < F.col("need"), slot)
    occurrences = with_prefix_aggregate(
        candidates, "interval", F.max, interval_start, slot_partition_id(slot), [slot]
    )
    occurrences = materialize(
        occurrences.withColumn("interval", F.coalesce(interval_start, "interval"))
    )

    sort_key = F.struct(F.isnull("key.doc_id").alias("no_id"), "key", "number", "slot")
    first_occurrences = (
        occurrences.groupBy("interval")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    with_first = materialize(
        join_aggregate(occurrences, first_occurrences, "interval").withColumn(
            "after", slot > F.col("first.slot")
        )
    )
    bucket = F.abs(slot_partition_id(slot) - slot_partition_id("first.slot"))
    distance = F.abs(slot - F.col("first.slot"))
    with_min_lcp = with_prefix_aggregate(
        with_first,
        "between",
        F.min,
        lcp,
        bucket,
        [distance],
        within=["interval", "after"],
    )
    length = F.least("between", F.when(F.col("after"), lcp))
    is_first = (F.col("key") == F.col("first.key")) & (
        F.col("number") == F.col("first.number")
    )
    return with_min_lcp.filter(~is_first).select(
        "key", "number", length.alias("length")
    )


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent runs into a sorted array."""
    end = (F.col("number") + F.col("length")).cast("int")
    document_window = Window.partitionBy("key").orderBy("number")
    prev_max_end = F.max(end).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.distinct()
        .withColumn("opens", F.coalesce(F.col("number") > prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(document_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("number").alias("start"), F.max(end).alias("end")).alias(
                "lines"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("lines")).alias("value"))
    )


def _remove_runs(found: Column) -> Column:
    runs = F.coalesce(found, F.array().cast("array<struct<start: int, end: int>>"))

    def build_result(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.array_size(lines))
        kept_lines = F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )
        n_removed = F.aggregate(
            runs, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
        )
        return F.struct(
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            n_removed.cast("long").alias("n_removed"),
            runs.alias("removed_runs"),
            F.array_join(kept_lines, "\n").alias("kept_text"),
        )

    return let(F.split("text", "\n"), build_result)
