"""Substring deduplication: remove passages found in an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but the subtree under each prefix is independent. As in
Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011), a prefix
is extended until its subtree fits in memory, small subtrees are packed into groups, and tasks build the groups.

The tree is sparse (see `suffix_tree`) and at most one window deep: longer repeats are chains of overlapping windows,
merged into maximal spans at the end. Hashes select and partition the suffixes; the trees compare the actual words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    document_key,
    join_aggregate,
    let,
    hint_shuffle_hash,
    get_shuffle_partitions,
    with_lookup,
    working_space,
)
from tallyshelf.llm.suffix_tree import anchor_keys, cut_stretches, find_first_doc_ids
from tallyshelf.llm.words import (
    to_list_array,
    to_struct_array,
    split_words,
    make_text_udf,
)
from tallyshelf.sources.scratch import materialize

OUTPUT_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")

_SEGMENTS_SCHEMA = "array<struct<stretch: string, lead: int, starts: array<int>>>"
_RESULT_SCHEMA = """struct<n_words: bigint, n_removed: bigint, removed_spans: array<struct<start: bigint, end: bigint>>,
    kept_text: string>"""
# Lower bound on the target group size when groups are shrunk below the memory limit to increase parallelism.
_MIN_BYTES_THRESHOLD = 1 << 16


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word in a window of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the input, before any removal.
    The other settings affect only performance: a smaller `anchor_words` puts fewer suffixes into the trees but
    makes the prefilter less selective, and `group_bytes` is the approximate text size of a group of subtrees.
    """

    window: int = 50
    anchor_words: int = 16
    group_bytes: int = 4 << 20

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window or self.group_bytes < 1:
            raise ValueError(
                "anchor_words must lie between 1 and the window, and group_bytes be positive"
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add `n_words`, `n_removed`, `removed_spans` (maximal ranges of word positions) and `kept_text`.

        Each span is removed with its trailing whitespace; all other text is unchanged. A null text stays null and
        has no words. Duplicates within a document, or between rows with the same `doc_id`, are kept. Rows with a
        null `doc_id` are never matched against other rows.
        """
        with working_space(documents.sparkSession) as persist_result:
            occurrences = self._shared_stretches(
                documents.select("doc_id", "text").dropna()
            )
            occurrences, leaves = self._partition(occurrences)
            first_doc_ids = _first_holders(leaves, self.window)
            spans = persist_result(
                self._later_spans(
                    occurrences.select("leaf", "key", "starts").join(
                        first_doc_ids, "leaf"
                    )
                )
            )
        remove_spans = partial(make_text_udf(_remove_spans, _RESULT_SCHEMA), "text")
        return with_lookup(
            documents,
            document_key(),
            hint_shuffle_hash(spans),
            remove_spans,
            OUTPUT_COLUMNS,
        )

    def _shared_stretches(self, documents: DataFrame) -> DataFrame:
        """Return the segments whose anchor occurs in at least two documents. Only these can share a window."""
        size_kwargs = {"window": self.window, "anchor_words": self.anchor_words}
        keys = make_text_udf(partial(anchor_keys, **size_kwargs), "array<bigint>")(
            "text"
        )
        anchors = materialize(documents.select("doc_id", keys.alias("keys"))).select(
            "doc_id", F.explode("keys")
        )
        shared_anchors = join_aggregate(
            anchors, anchors.groupBy("col").count().filter("count > 1"), "col"
        )
        shared_keys = materialize(
            shared_anchors.groupBy("doc_id").agg(F.collect_set("col").alias("keys"))
        )
        segments = make_text_udf(
            partial(cut_stretches, **size_kwargs), _SEGMENTS_SCHEMA
        )("text", "keys")
        segmented = documents.join(
            hint_shuffle_hash(shared_keys), "doc_id"
        ).withColumns({"key": document_key(), "cut": segments})
        return materialize(_with_leaf_hash(segmented.select("key", F.inline("cut"))))

    def _partition(self, occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the occurrences and their leaves, with the leaves partitioned into groups of whole subtrees."""
        leaves = materialize(_aggregate_leaves(occurrences))
        total_bytes = _total_bytes(leaves)
        max_bytes = min(
            self.group_bytes,
            max(total_bytes // get_shuffle_partitions(leaves), _MIN_BYTES_THRESHOLD),
        )
        leaves, has_skew = self._with_prefixes(leaves, max_bytes)
        if has_skew:
            # The windows of a segment share a path only up to the end of the anchor. If even the full anchor is a
            # skewed prefix, treat each window as a separate suffix and use the whole window as its prefix.
            leaves = materialize(leaves)
            skewed_occurrences = occurrences.join(
                leaves.filter(F.isnull("prefix")).select("leaf"), "leaf"
            )
            windows = materialize(self._single_windows(skewed_occurrences))
            window_leaves = materialize(
                _aggregate_leaves(windows).withColumn("prefix", F.xxhash64("stretch"))
            )
            total_bytes += _total_bytes(window_leaves)
            occurrences = occurrences.unionByName(windows)
            leaves = leaves.dropna(subset="prefix").unionByName(window_leaves)
        group = F.pmod("prefix", F.lit(2 * total_bytes // max_bytes + 1)).alias("group")
        return occurrences, leaves.select(group, "leaf", "stretch", "lead", "holder")

    def _with_prefixes(
        self, leaves: DataFrame, max_bytes: int
    ) -> tuple[DataFrame, bool]:
        """Add `prefix`, the hash of the shortest prefix (1, 2, 4, ... words) whose subtree fits in `max_bytes`.

        It is null if even the full anchor's subtree is too large. Also return whether any leaf has a null prefix.
        """
        depths = sorted(
            {
                min(1 << power, self.anchor_words)
                for power in range(self.anchor_words.bit_length() + 1)
            }
        )

        def hash_prefixes(words: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(F.slice(words, F.col("lead") + 1, depth))
                    for depth in depths
                )
            )

        prefixed = leaves.withColumns(
            {"prefixes": let(F.split("stretch", " "), hash_prefixes), "level": F.lit(0)}
        )
        prefix = F.get("prefixes", F.col("level"))
        has_skew = False
        for level in range(len(depths)):
            prefix_sizes = (
                prefixed.filter(F.col("level") == level)
                .groupBy(prefix.alias("heavy"))
                .sum("bytes")
            )
            hot_keys = materialize(
                prefix_sizes.filter(F.col("sum(bytes)") > max_bytes).select("heavy")
            )
            has_skew = not hot_keys.isEmpty()
            if not has_skew:
                break
            next_level = F.col("level") + F.isnotnull("heavy").cast("int")
            prefixed = (
                prefixed.join(hot_keys, prefix == F.col("heavy"), "left")
                .withColumn("level", next_level)
                .drop("heavy")
            )
        return prefixed.select(*leaves.columns, prefix.alias("prefix")), has_skew

    def _single_windows(self, occurrences: DataFrame) -> DataFrame:
        split_udf = make_text_udf(
            partial(
                cut_stretches, keys=None, window=self.window, anchor_words=self.window
            ),
            _SEGMENTS_SCHEMA,
        )
        windows = occurrences.select(
            "key", F.col("starts").alias("bases"), split_udf("stretch").alias("windows")
        )
        starts = F.flatten(
            F.transform(
                "bases", lambda base: F.transform("starts", lambda start: base + start)
            )
        )
        return _with_leaf_hash(
            windows.select("key", "bases", F.inline("windows"))
            .withColumn("starts", starts)
            .drop("bases")
        )

    def _later_spans(self, occurrences: DataFrame) -> DataFrame:
        """Return the spans to remove per document. A segment's duplicate windows all overlap, so they form one span."""
        duplicate_offsets = F.transform(
            "firsts",
            lambda first_id, offset: F.when(first_id < F.col("key.doc_id"), offset),
        )
        ranges = occurrences.select(
            "key",
            "starts",
            F.array_min(duplicate_offsets).alias("low"),
            F.array_max(duplicate_offsets).alias("high"),
        )

        def make_span(start: Column) -> Column:
            return F.struct(
                (start + F.col("low")).alias("start"),
                (start + F.col("high") + self.window).alias("end"),
            )

        spans = F.flatten(F.collect_set(F.transform("starts", make_span)))
        return ranges.dropna(subset=["low"]).groupBy("key").agg(spans.alias("value"))


def _first_holders(leaves: DataFrame, window: int) -> DataFrame:
    """Build each group's subtrees and return `firsts` per `leaf`: the smallest `doc_id` containing each window."""

    def process_group(group: pa.Table) -> pa.Table:
        segments, anchor_offsets, doc_ids = (
            group[name].combine_chunks() for name in ("stretch", "lead", "holder")
        )
        first_doc_ids = find_first_doc_ids(
            segments, anchor_offsets.to_numpy(), doc_ids.to_numpy(), window
        )
        return pa.table({"leaf": group["leaf"], "firsts": first_doc_ids})

    groups = leaves.repartition(get_shuffle_partitions(leaves), "group").groupBy(
        "group"
    )
    return groups.applyInArrow(process_group, "leaf binary, firsts array<bigint>")


def _with_leaf_hash(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("leaf", F.unhex(F.sha1("stretch")))


def _aggregate_leaves(occurrences: DataFrame) -> DataFrame:
    """Deduplicate identical segments into one leaf, with their smallest `doc_id` as `holder`."""
    leaves = occurrences.groupBy("leaf", "stretch", "lead").agg(
        F.min("key.doc_id").cast("long").alias("holder")
    )
    return leaves.withColumn("bytes", F.octet_length("stretch"))


def _total_bytes(leaves: DataFrame) -> int:
    return leaves.agg(F.sum("bytes")).first()[0] or 0


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Pad each text with one unused position so that spans of adjacent texts do not merge.
    row_offsets = words.bounds + np.arange(len(words.bounds))
    n_positions = len(words.starts) + len(texts) + 1
    n_opened, n_closed = (
        np.bincount(row_offsets[rows] + bound.to_numpy(), minlength=n_positions)
        for bound in spans.flatten().flatten()
    )
    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(n_opened - n_closed) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    starts = starts - row_offsets[rows]
    ends = ends - row_offsets[rows]

    output_texts = texts.cast(pa.binary()).to_pylist()
    byte_offsets = np.cumsum([0, *(len(text or b"") + 1 for text in output_texts)])
    byte_starts = words.starts[words.bounds[rows] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, byte_offsets[-1])[words.bounds[rows] + ends],
        byte_offsets[rows + 1] - 1,
    )
    for row in np.unique(rows):
        row_spans = slice(*np.searchsorted(rows, [row, row + 1]))
        kept_ranges = zip(
            [byte_offsets[row], *byte_ends[row_spans]],
            [*byte_starts[row_spans], byte_offsets[row + 1] - 1],
        )
        output_texts[row] = b"".join(
            words.data[start:end] for start, end in kept_ranges
        )
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        removed_spans=to_list_array(
            to_struct_array(start=starts, end=ends),
            np.bincount(rows, minlength=len(texts)),
        ),
        kept_text=pa.array(output_texts, pa.binary()).view(pa.string()),
    )
