"""Detect benchmark contamination in training documents using Wu-Manber multi-pattern search."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    document_key,
    let,
    with_struct_fields,
    with_lookup,
    extract_words,
    working_space,
)
from tallyshelf.llm.scans import with_prefix_aggregate
from tallyshelf.llm.words import (
    ALPHANUMERIC,
    to_list_array,
    ragged_indices,
    to_struct_array,
    split_words,
    make_text_udf,
)
from tallyshelf.llm.wu_manber import WuManber
from tallyshelf.sources.scratch import materialize

OUTPUT_COLUMNS = ("n_words", "hit_spans", "n_hit", "item_ids", "contaminated")

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCH_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)
# Items are split into overlapping chunks of this many windows, so that even book-length items can be sharded.
_WINDOWS_PER_CHUNK = 1000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_words: int = 500_000,
) -> DataFrame:
    """Annotate each document with the items of `benchmark` (`item_id`, `text`) it matches and the matching spans.

    Words are runs of letters and digits, compared after ASCII lowercasing. Every n-gram of `window` words in an
    item is a search pattern; a shorter item is a single pattern. Adds these columns:

    - `n_words`: the document's word count;
    - `hit_spans`: the word ranges covered by matches, with zero-based `start` and exclusive `end`;
    - `n_hit`: the number of words in those ranges;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `contaminated`: whether matches cover at least one word and at least `min_hit_percent` of all words.

    The search index is sent to the executors in shards of about `shard_words` benchmark words. A single shard
    needs one pass over the documents and no shuffle; matches from additional shards are joined in.

    Null and empty texts have no words and never match. Every document row is returned, regardless of its id.
    Items that share an id count as one; an item with a null id still matches but is omitted from `item_ids`.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")

    def build_result(matches: Column) -> Column:
        return let(
            matches,
            lambda m: let(
                _merge_spans(m["spans"]),
                lambda spans: _build_contamination_result(m, spans, min_hit_percent),
            ),
        )

    with working_space(documents.sparkSession) as retain:
        match_cols = (
            make_text_udf(shard.search, _MATCH_SCHEMA)("text")
            for shard in _build_shards(benchmark, window, shard_words)
        )
        first_match_col = next(match_cols)
        extra_match_dfs = [
            materialize(_find_matches(documents, match_col)) for match_col in match_cols
        ]
        if not extra_match_dfs:
            return with_struct_fields(
                documents, build_result(first_match_col), OUTPUT_COLUMNS
            )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("spans", "item_ids")
        )
        hits = retain(
            reduce(DataFrame.unionByName, extra_match_dfs)
            .groupBy("key")
            .agg(F.struct(*agg_exprs).alias("value"))
        )
    return with_lookup(
        documents,
        document_key(),
        hits,
        lambda extra: build_result(_append_matches(first_match_col, extra)),
        OUTPUT_COLUMNS,
    )


class BenchmarkShard:
    """Search index for a subset of benchmark items, with one matcher per pattern length."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        self.item_ids = pa.array(item_ids, pa.string())
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        # Word ids start at 1. Out-of-vocabulary words map to 0, which never matches.
        self.vocabulary = {
            word: word_id
            for word_id, word in enumerate(encoded.dictionary.to_pylist(), start=1)
        }
        word_ids = encoded.indices.to_numpy() + 1

        items_by_length = defaultdict(list)
        for item, count in enumerate(words.counts.tolist()):
            items_by_length[min(count, window)].append(item)
        self.matchers = []
        for length, items in items_by_length.items():
            rows, offsets = ragged_indices(words.counts[items] - length + 1)
            item_indices = np.array(items)[rows]
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                words.bounds[item_indices] + offsets
            ]
            patterns, pattern_ids, pattern_counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            self.matchers.append(
                (
                    WuManber(patterns),
                    to_list_array(
                        item_indices[np.argsort(pattern_ids)], pattern_counts
                    ),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_words`, the `spans` of all its matches, and the matched `item_ids`."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        vocab_ids = [
            self.vocabulary.get(word, 0)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        word_ids = np.array(vocab_ids, np.int32)[encoded.indices.to_numpy()]

        spans = [[] for _ in texts]
        items = [set() for _ in texts]
        for matcher, items_by_pattern in self.matchers:
            starts, pattern_ids = matcher.find(word_ids)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = starts + matcher.length <= words.bounds[rows + 1]
            rows = rows[within_text]
            starts = starts[within_text]
            pattern_ids = pattern_ids[within_text]
            for row, start in zip(
                rows.tolist(), (starts - words.bounds[rows]).tolist()
            ):
                spans[row].append((start, start + matcher.length))
            for row, pattern_id in set(zip(rows.tolist(), pattern_ids.tolist())):
                items[row].update(items_by_pattern[pattern_id].as_py())
        item_indices = pa.array(
            [item for row_items in items for item in row_items], pa.int64()
        )
        return to_struct_array(
            n_words=words.counts,
            spans=pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            ),
            item_ids=to_list_array(
                self.item_ids.take(item_indices),
                [len(row_items) for row_items in items],
            ),
        )


def _build_shards(
    benchmark: DataFrame, window: int, shard_words: int
) -> Iterator[BenchmarkShard]:
    """Yield one or more shards, each holding at most `shard_words` words plus one chunk."""
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - window + 1, F.lit(1)),
        F.lit(_WINDOWS_PER_CHUNK),
    )
    chunk_array = F.transform(
        starts, lambda start: F.slice("words", start, _WINDOWS_PER_CHUNK + window - 1)
    )
    chunks = (
        benchmark.select(
            F.col("item_id").cast("string"),
            extract_words("text", _WORD_PATTERN).alias("words"),
        )
        .select("item_id", F.explode(chunk_array).alias("piece"))
        .select(
            "item_id",
            F.array_join("piece", " ").alias("text"),
            F.size("piece").alias("size"),
        )
        .filter(F.col("size") > 0)
        .distinct()
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(1024))
    with_offsets = materialize(
        with_prefix_aggregate(
            chunks, "before", F.sum, "size", bucket, ["item_id", "text"]
        )
    )
    for start in range(
        0, (with_offsets.agg(F.max("before")).first()[0] or 0) + 1, shard_words
    ):
        rows = with_offsets.filter(
            F.col("before").between(start, start + shard_words - 1)
        ).collect()
        yield BenchmarkShard(
            [row.item_id for row in rows], [row.text for row in rows], window
        )


def _find_matches(documents: DataFrame, match_col: Column) -> DataFrame:
    matches = documents.select(document_key().alias("key"), match_col.alias("found"))
    return (
        matches.select("key", "found.spans", "found.item_ids")
        .filter(F.size("spans") > 0)
        .distinct()
    )


def _append_matches(matches: Column, extra: Column) -> Column:
    def concat_matches(base: Column) -> Column:
        fields = (
            F.coalesce(F.concat(base[name], extra[name]), base[name]).alias(name)
            for name in ("spans", "item_ids")
        )
        return F.struct(base["n_words"].alias("n_words"), *fields)

    return let(matches, concat_matches)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        inclusive_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts,
            inclusive_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    covered_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return let(F.sort_array(F.array_distinct(covered_positions)), to_spans)


def _build_contamination_result(
    matches: Column, spans: Column, min_hit_percent: int
) -> Column:
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return F.struct(
        matches["n_words"].alias("n_words"),
        spans.alias("hit_spans"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(matches["item_ids"]))).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * matches["n_words"])).alias(
            "contaminated"
        ),
    )
