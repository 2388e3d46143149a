"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, since the bitmaps of its upper nodes are saturated. Spark
therefore first narrows down which documents to compare, in steps that provably produce no false negatives:

1. Prune documents that have too many shingles found in no other document.
2. Deduplicate identical shingle sets.
3. Apply prefix filtering: two similar sets share a shingle among the rarest few of each. Sets with such a shingle
   join the *candidate group* (the `circle` column) of the first of them, so that near-duplicates are compared in a
   few groups rather than once per shingle.
4. Split each group into blocks that fit in memory. A *tile* is one block or a pair of blocks. Each block is first
   compared with a few others; only sets still outside the group's largest component are compared with all blocks.

Within a tile, dual traversal of signature trees generates candidate pairs, which are verified against their sets.
Shingles are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.llm.components import connected_components
from tallyshelf.llm.frames import (
    document_key,
    join_aggregate,
    hint_shuffle_hash,
    get_shuffle_partitions,
    with_lookup,
    working_space,
)
from tallyshelf.llm.signature_tree import SignatureJoin
from tallyshelf.llm.words import (
    ragged_indices,
    to_sorted_distinct_lists,
    span_hashes,
    split_words,
    make_text_udf,
)
from tallyshelf.operators.frames import union_all
from tallyshelf.sources.scratch import materialize

# Fixed overhead per set in a tile, measured in tokens.
_SET_OVERHEAD = 32
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words` words is a single
    shingle. Null or wordless texts have no shingles and are never linked, nor are rows with a null `doc_id`. Rows that
    share a `doc_id` are one graph node. A block holds about `block_tokens` shingles, regardless of candidate group size.
    """

    shingle_words: int = 5
    percent: int = 80
    block_tokens: int = 500_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_tokens) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle and block sizes must be positive, and the percentage between 1 and 100"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component."""
        with working_space(documents.sparkSession) as retain:
            doc_digests, sets = self._distinct_sets(documents)
            members = self._circles(sets)

            # Comparing each block with one earlier block connects a large near-duplicate cluster in linear time.
            tree_tiles = _build_tree_tiles(self._blocks(members))
            roots = connected_components(
                union_all(
                    [
                        _exact_duplicate_edges(doc_digests, sets),
                        self._links(tree_tiles, sets),
                    ]
                )
            )
            unresolved = materialize(self._unsettled(members, roots))
            if not unresolved.isEmpty():
                remaining_tiles = _build_remaining_tiles(self._blocks(unresolved))
                roots = connected_components(
                    union_all([roots, self._links(remaining_tiles, sets)])
                )

            result_struct = F.struct(
                "n_shingles", F.coalesce("root", "node").alias("component_id")
            )
            with_roots = (
                doc_digests.select("key", "node", "n_shingles")
                .distinct()
                .join(roots, "node", "left")
            )
            results = hint_shuffle_hash(
                retain(with_roots.select("key", result_struct.alias("value")))
            )
        return with_lookup(
            documents,
            document_key(),
            results,
            lambda value: value,
            ["n_shingles", "component_id"],
        )

    def links(self, documents: DataFrame) -> DataFrame:
        """Return all edges between distinct sets as `doc_id` and a smaller `other_id`, using each set's smallest id.

        Other documents with the same set are linked to that id in rows flagged `is_copy`. A near-duplicate cluster
        has quadratically many edges; `components` avoids enumerating them.
        """
        with working_space(documents.sparkSession) as retain:
            doc_digests, sets = self._distinct_sets(documents)
            similarity_edges = self._links(
                _build_remaining_tiles(self._blocks(self._circles(sets))),
                sets,
                every_link=True,
            )
            edges = union_all(
                [
                    similarity_edges,
                    _exact_duplicate_edges(doc_digests, sets).withColumn(
                        "is_copy", F.lit(True)
                    ),
                ]
            ).fillna(False)
            return retain(
                edges.filter("node > root")
                .distinct()
                .toDF("doc_id", "other_id", "is_copy")
            )

    def _tokens(self) -> Column:
        return make_text_udf(
            partial(shingle_sets, width=self.shingle_words), "array<bigint>"
        )("text").alias("tokens")

    def _min_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens that a set of this size must share with any matching set."""
        return F.ceil(size.cast("long") * self.percent / 100)

    def _ruled_out(self, documents: DataFrame) -> DataFrame:
        """Return the `doc_id` and set `size` of documents that cannot match, using about a third of the shingles.

        For two matching sets sorted by hash, the first sixth of their common tokens lies in the prefix (`head`) of
        both, and at most `slack` other tokens come before its end. A set can therefore be pruned if more than
        `slack` tokens of its prefix appear in no other prefix.
        """
        size = F.size("tokens")
        slack = size - self._min_overlap(size)
        prefix = F.slice(
            "tokens", 1, (slack + F.ceil(self._min_overlap(size) / 6)).cast("int")
        )
        shingled = documents.select("doc_id", self._tokens())
        with working_space(documents.sparkSession) as retain:
            prefixes = materialize(
                shingled.select(
                    "doc_id",
                    size.alias("size"),
                    slack.alias("slack"),
                    prefix.alias("head"),
                )
            )
            unique_token_counts = (
                prefixes.select("doc_id", F.explode("head").alias("token"))
                .groupBy("token")
                .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
                .filter("holders = 1")
                .groupBy("doc_id")
                .count()
            )
            # Rows with duplicate ids would have their counts combined, so they are never pruned.
            agg_exprs = (F.min(name).alias(name) for name in ("size", "slack"))
            unique_id_docs = (
                prefixes.groupBy("doc_id")
                .agg(F.count("*").alias("rows"), *agg_exprs)
                .filter("rows = 1")
            )
            return retain(
                unique_id_docs.join(unique_token_counts, "doc_id")
                .filter("count > slack")
                .select("doc_id", "size")
            )

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `key`, `node`, `n_shingles` and set `digest`, and the distinct sets left after pruning.

        Each set has a `set_id`, its `tokens`, and its smallest document id as `node`.
        """
        with working_space(documents.sparkSession) as retain:
            pruned = hint_shuffle_hash(self._ruled_out(documents))
            flagged = documents.select("doc_id", "text").join(pruned, "doc_id", "left")
            candidate_text = F.when(F.isnull("size"), F.col("text")).alias("text")
            size = F.size("tokens")
            doc_digests = materialize(
                flagged.select(document_key().alias("key"), "size", candidate_text)
                .select("key", "size", self._tokens())
                .select(
                    "key",
                    F.col("key.doc_id").cast("long").alias("node"),
                    F.coalesce("size", size).cast("long").alias("n_shingles"),
                    F.when(
                        size > 0,
                        F.struct(F.xxhash64("tokens"), F.xxhash64(size, "tokens")),
                    ).alias("digest"),
                    "tokens",
                )
            )
            sets = (
                doc_digests.dropna(subset=["node", "digest"])
                .groupBy("digest", F.col("n_shingles").alias("size"))
                .agg(F.min("node").alias("node"), F.first("tokens").alias("tokens"))
            )
            return retain(doc_digests.drop("tokens")), retain(
                sets.withColumn("set_id", F.monotonically_increasing_id())
            )

    def _circles(self, sets: DataFrame) -> DataFrame:
        """Assign sets to candidate groups (`circle`). Any two matching sets share at least one group."""
        postings = sets.select("set_id", "size", F.explode("tokens").alias("token"))
        shared_postings = join_aggregate(
            postings, postings.groupBy("token").count().filter("count > 1"), "token"
        )
        # The rarest token shared by two matching sets cannot be among either set's `min_overlap - 1` most frequent.
        frequency_rank = F.row_number().over(
            Window.partitionBy("set_id").orderBy(F.desc("count"), "token")
        )
        ranked = shared_postings.select(
            "set_id", "size", "token", frequency_rank.alias("rank")
        )
        rare_postings = materialize(
            ranked.filter(F.col("rank") >= self._min_overlap(F.col("size"))).drop(
                "size"
            )
        )

        token_groups = rare_postings.groupBy("token").agg(
            F.min("set_id").alias("circle"), F.count("*").alias("holders")
        )
        shared_counts = rare_postings.groupBy("set_id").agg(
            F.max("rank").cast("long").alias("shared")
        )
        members = materialize(
            join_aggregate(rare_postings, token_groups.filter("holders > 1"), "token")
            .select("circle", "set_id")
            .distinct()
            .join(
                sets.select("set_id", "node", "size").join(shared_counts, "set_id"),
                "set_id",
            )
        )
        return materialize(self._around_centres(members))

    def _around_centres(self, members: DataFrame) -> DataFrame:
        """Filter to members that could match within their group, adding `cost` and `is_centre`.

        The centre has the fewest unique (`private`) tokens, those found in no other set. That count is a lower bound
        on what any match adds to the union, so a member is dropped if its `shared` tokens fall short even then.
        """
        unique_count = (F.col("size") - F.col("shared")).alias("private")
        centres = members.groupBy("circle").agg(
            F.min(F.struct(unique_count, "set_id")).alias("centre")
        )
        can_match = 100 * F.col("shared") >= self.percent * (
            F.col("size") + F.col("centre.private")
        )
        member_cols = {
            "cost": F.least(F.col("size") + _SET_OVERHEAD, F.lit(self.block_tokens)),
            "is_centre": F.col("set_id") == F.col("centre.set_id"),
            "settled": F.lit(False),
        }
        candidates = join_aggregate(members, centres, "circle").filter(can_match)
        return candidates.withColumns(member_cols).select(
            "circle", "set_id", "node", *member_cols
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group into `blocks`. The first `open_blocks` hold the members that are not `settled`."""

        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("cost")).otherwise(0)) / self.block_tokens
            )

        is_settled = F.col("settled")
        set_hash = F.xxhash64("set_id")
        open_blocks = F.col("open_blocks")
        block_counts = members.groupBy("circle").agg(
            count_blocks(~is_settled).alias("open_blocks"),
            (count_blocks(~is_settled) + count_blocks(is_settled)).alias("blocks"),
        )
        block = F.when(
            is_settled, open_blocks + F.pmod(set_hash, F.col("blocks") - open_blocks)
        ).otherwise(F.pmod(set_hash, open_blocks))
        return join_aggregate(members, block_counts, "circle").withColumn(
            "block", block
        )

    def _unsettled(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return groups of more than two blocks that still span several components, marking the largest as `settled`."""
        group_costs = members.groupBy("circle").agg(F.sum("cost").alias("total"))
        large_groups = materialize(
            group_costs.filter(F.col("total") > 2 * self.block_tokens)
        )
        with_roots = members.join(large_groups, "circle").join(roots, "node", "left")
        with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
        largest_components = (
            with_roots.groupBy("circle", "root")
            .agg(F.sum("cost").alias("cost"))
            .groupBy("circle")
            .agg(F.max(F.struct("cost", "root")).alias("largest"))
        )
        unresolved = join_aggregate(with_roots, largest_components, "circle").filter(
            "largest.cost < total"
        )
        return unresolved.select(
            "circle", "set_id", "cost", F.expr("root = largest.root").alias("settled")
        )

    def _links(
        self, tiles: DataFrame, sets: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Repartition the sets by tile and run the similarity join one tile at a time."""
        block_pair = F.least("block", "partner").alias("low"), F.greatest(
            "block", "partner"
        ).alias("high")
        return (
            tiles.join(sets.select("set_id", "node", "tokens"), "set_id")
            .select("circle", *block_pair, "block", "node", "tokens")
            .repartition(get_shuffle_partitions(sets), "circle", "low", "high")
            .sortWithinPartitions("circle", "low", "high", "block", "node")
            .mapInArrow(
                partial(_join_tiles, percent=self.percent, every_link=every_link),
                "node bigint, root bigint",
            )
        )


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = split_words(texts, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, offsets = ragged_indices(counts)
    starts = words.bounds[rows] + offsets
    return to_sorted_distinct_lists(
        span_hashes(words.hashes(), starts, starts + widths[rows]), counts
    )


def _exact_duplicate_edges(doc_digests: DataFrame, sets: DataFrame) -> DataFrame:
    """Return an edge from each document with a shingle set to the smallest document id with the same set."""
    representatives = sets.select("digest", F.col("node").alias("root"))
    return (
        doc_digests.select("digest", "node")
        .join(representatives, "digest")
        .select("node", "root")
    )


def _build_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself, and with its parent and children in a binary tree of the group's blocks.

    The centre is replicated to every block, since most members are likely to match it.
    """
    block = F.col("block")
    last_block = F.col("blocks") - 1
    assigned_blocks = F.when(
        F.col("is_centre"), F.sequence(F.lit(0), last_block)
    ).otherwise(F.array(block))
    neighbours = F.array(block, F.floor((block - 1) / 2), 2 * block + 1, 2 * block + 2)
    partner = F.explode(
        F.filter(neighbours, lambda neighbour: neighbour.between(0, last_block))
    ).alias("partner")
    return blocks.withColumn("block", F.explode(assigned_blocks)).select(
        "circle", "set_id", "block", partner
    )


def _build_remaining_tiles(blocks: DataFrame) -> DataFrame:
    """Build all block pairs except those of two `settled` blocks, which are already in the same component."""
    n_partners = F.when(F.col("settled"), F.col("open_blocks")).otherwise(
        F.col("blocks")
    )
    return blocks.select(
        "circle",
        "set_id",
        "block",
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, every_link: bool
) -> Iterator[pa.RecordBatch]:
    for edges in batched(
        _iter_tile_edges(batches, percent, every_link), _LINKS_PER_BATCH
    ):
        endpoints = np.array(edges, np.int64)
        yield pa.record_batch(
            {"node": endpoints.max(axis=1), "root": endpoints.min(axis=1)}
        )


def _iter_tile_edges(
    batches: Iterator[pa.RecordBatch], percent: int, every_link: bool
) -> Iterator[tuple[int, int]]:
    """Yield all edges of each tile if `every_link`, else one per matched set to the first set in its local component."""
    for (_, low, high), rows in groupby(_iter_tile_rows(batches), itemgetter(0, 1, 2)):
        *_, blocks, nodes, tokens = zip(*rows)
        split_index = blocks.count(low)
        if low != high and split_index in (0, len(blocks)):
            continue
        join = SignatureJoin(tokens, percent, every_link)
        edges = join.within() if low == high else join.across(split_index)
        if not every_link:
            matched = {member for edge in edges for member in edge}
            edges = ((member, join.group_of(member)) for member in matched)
        yield from ((nodes[src], nodes[dst]) for src, dst in edges)


def _iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *id_columns, tokens = batch.columns
        yield from zip(
            *(column.to_pylist() for column in id_columns),
            tokens.to_numpy(zero_copy_only=False),
        )
