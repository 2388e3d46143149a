"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into numbered blocks. Every output shard
samples how many of its slots go to each source. A source's slots, numbered across all shards, are mapped through a
per-epoch pseudorandom permutation of its block numbers, and the blocks are fetched by joining on that number.
No block is reused until its source is exhausted, and no step needs a whole source in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    document_key,
    join_aggregate,
    extract_words,
    working_space,
)
from tallyshelf.llm.scans import with_prefix_aggregate
from tallyshelf.llm.words import (
    to_list_array,
    ragged_indices,
    mix64,
    split_words,
    make_text_udf,
)
from tallyshelf.operators.ordering import number_rows
from tallyshelf.sources.scratch import materialize

# Takes one row per source, with `source` and `source_size`, and adds its `weight`.
Weights = Callable[[DataFrame], DataFrame]

# Each task samples a batch of this many shards. Every source's blocks are split evenly across batches.
_SHARDS_PER_BATCH = 64
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    - `sources`: `source`, `source_size`, `weight` and `target`, in words;
    - `layout`: `doc_id`, `source`, `size` and the `offset` of each document in its source;
    - `slots`: `shard`, `slot`, and the assigned `source`, `block`, `epoch` and `n_words`.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def blocks(self) -> DataFrame:
        """Return every slot with its ordered `spans`, each with a `doc_id`, `start` word index and `length`."""
        return self._fill(self._pieces(self.layout))

    def text_blocks(self, documents: DataFrame) -> DataFrame:
        """Like `blocks`, but add each span's `text`, extracted from the documents the mix was sampled from."""
        # A materialized key has nullable fields. An implicit cast in the join would make Spark reshuffle the texts.
        key = document_key().cast(self.layout.schema["key"].dataType)
        texts = documents.select(key.alias("key"), "text").dropDuplicates(["key"])
        span_texts = make_text_udf(_extract_word_ranges, "array<string>")(
            "text", F.col("pieces.start"), F.col("pieces.length")
        )
        with_text = F.zip_with(
            "pieces", "texts", lambda span, text: span.withField("text", text)
        )
        spans = (
            self._pieces(self.layout).join(texts, "key").withColumn("texts", span_texts)
        )
        return self._fill(spans.withColumn("pieces", with_text))

    def usage(self) -> DataFrame:
        """Return each document row's `size`, `source_size`, `target` and words `taken`, including repeats."""
        words_taken = (
            self.blocks()
            .select(F.inline("spans"), "source")
            .groupBy(F.struct("source", "offset").alias("place"))
            .agg(F.sum("length").alias("taken"))
        )
        keyed = self.layout.withColumn(
            "place", F.when(F.col("size") > 0, F.struct("source", "offset"))
        )
        joined = join_aggregate(keyed, words_taken, "place", "left").fillna(
            {"taken": 0}
        )
        return _join_on_source(joined, self.sources).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _pieces(self, layout: DataFrame) -> DataFrame:
        """Split each document into `pieces`, one span for each block it overlaps.

        A source's final slot is truncated to meet the target. Its block is listed a second time, as number -1.
        """
        size = F.col("size")
        offset = F.col("offset")
        block_size = F.lit(self.block_words)
        truncated_slots = self.slots.filter("is_cut").select(
            "source", F.col("block").alias("cut_block"), "n_words"
        )
        first_block = _div(offset, block_size)
        last_block = _div(offset + size - 1, block_size)

        def build_span(number: Column, block: Column, n_words: Column) -> Column:
            start = F.greatest(block * block_size - offset, F.lit(0))
            end = F.least(block * block_size + n_words - offset, size)
            fields = (
                "offset",
                "doc_id",
                start.alias("start"),
                (end - start).alias("length"),
            )
            return F.struct(number.alias("number"), *fields)

        full = F.transform(
            F.sequence(first_block, last_block),
            lambda block: build_span(block, block, block_size),
        )
        truncated = build_span(
            F.lit(-1).cast("long"), F.col("cut_block"), F.col("n_words")
        )
        spans = F.filter(
            F.array_append(full, truncated),
            lambda x: (x["length"] > 0) & x["number"].isNotNull(),
        )
        joined = _join_on_source(layout.filter(size > 0), truncated_slots).fillna(
            {"cut_block": 0, "n_words": 0}
        )
        return joined.select("key", "source", spans.alias("pieces"))

    def _fill(self, spans: DataFrame) -> DataFrame:
        block_spans = (
            spans.select("source", F.explode("pieces").alias("piece"))
            .groupBy(F.struct("source", "piece.number").alias("index"))
            .agg(
                F.sort_array(F.collect_list(F.col("piece").dropFields("number"))).alias(
                    "spans"
                )
            )
        )
        join_key = F.struct(
            "source",
            F.when(F.col("is_cut"), -1).otherwise(F.col("block")).alias("number"),
        )
        return (
            self.slots.withColumn("index", join_key)
            .join(block_spans, "index")
            .drop("index", "is_cut")
        )


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None applies to documents with a null source."""
    pairs = (
        (name, float(weight)) for name, weight in weights.items() if name is not None
    )
    by_name = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
    lookup = F.when(F.isnull("source"), weights.get(None)).otherwise(
        by_name.cast("map<string, double>")[F.col("source")]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(lookup, F.lit(default))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling `pattern` over the sources in code point order, with the null source last."""
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("position") - 1) % len(pattern)).cast("int")
    ]
    return lambda sources: number_rows(
        sources, [F.asc_nulls_last("source")]
    ).withColumn("weight", weight)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> Mix:
    """Sample `budget` times the corpus word count from rows of `doc_id`, `source` and `text`, allocated by `weights`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    Each source meets its target to the nearest word, and no document is used more than `max_epochs` times. Blocks have
    `block_words` words, except those that end an epoch or a target. The mix is deterministic given the rows and seed.

    Null is treated as a regular source. A null or empty text has size 0 and is in no block. A source without words or
    without a positive weight has a target of 0. Duplicate rows are separate documents; ids may be null or non-unique.
    """
    if budget < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "the budget must not be negative, and epochs, block and shard sizes must be positive"
        )
    size = F.size(extract_words("text")).cast("long")
    with working_space(documents.sparkSession) as persist:
        sizes = materialize(
            documents.select(
                document_key().alias("key"), "doc_id", "source", size.alias("size")
            )
        )
        sort_key = F.xxhash64("key", F.lit(seed))
        # About sqrt(n) bands keeps both band count and band size small. The layout is independent of the band count.
        band = F.shiftright(sort_key, 63 - sizes.count().bit_length() // 2)
        layout = persist(
            with_prefix_aggregate(
                sizes,
                "offset",
                F.sum,
                "size",
                band,
                [sort_key, "key"],
                within=["source"],
            )
        )

        weighted = materialize(
            weights(
                materialize(
                    sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                )
            )
        )
        sources = persist(compute_capped_targets(weighted, budget, max_epochs))
        return Mix(
            sources,
            layout,
            persist(sample_slots(sources, block_words, shard_blocks, seed)),
            block_words,
        )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, limited to its cap.

    The scale factor grows as sources reach their caps and the remaining budget is redistributed to the others.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        capped = weight * scale > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(capped),
            F.sum(F.when(capped, cap)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                "weight",
                F.least(weight * scale, cap).alias("target"),
            )
        scale = max(
            scale, (budget * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Fill shards of `shard_blocks` slots until every source meets its target. A batch's last shard may be partial."""
    size = F.col("source_size")
    target = F.round("target").cast("long")
    block_size = F.lit(block_words)
    draws = _div(target, size) * _div(size + block_size - 1, block_size) + _div(
        target % size + block_size - 1, block_size
    )
    quotas = sources.filter(target > 0).select(
        "source",
        size,
        target.alias("words"),
        draws.alias("draws"),
        F.xxhash64("source", F.lit(seed)).alias("salt"),
    )
    n_batches = max(
        1,
        -(
            -(quotas.agg(F.sum("draws")).first()[0] or 0)
            // (shard_blocks * _SHARDS_PER_BATCH)
        ),
    )

    # A source with fewer draws than batches is spread evenly across them, starting at a per-source offset.
    n_parts = F.least("draws", F.lit(n_batches))
    part = F.col("part")
    batch_quotas = quotas.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    ).withColumns(
        {
            "batch": _div(part * n_batches + F.pmod("salt", F.lit(n_batches)), n_parts),
            "first": _div(part * F.col("draws"), n_parts),
            "beyond": _div((part + 1) * F.col("draws"), n_parts),
        }
    )
    source_type = sources.schema["source"].dataType.simpleString()
    return batch_quotas.groupBy("batch").applyInArrow(
        lambda batch: _sample_batch(batch, block_words, shard_blocks, seed),
        f"shard bigint, slot bigint, source {source_type}, block bigint, epoch bigint, n_words bigint, is_cut boolean",
    )


def sample_shard_counts(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate `n_slots` to sources by a multinomial draw weighted by remaining quota, resampling any overflow."""
    counts = np.zeros_like(quotas)
    while unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of 0 to size - 1, without building a lookup table.

    A Feistel network permutes the next power of four and is reapplied until the value is in range (cycle walking).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(mix64(keys[pending] + np.uint64(round_index)) + right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _sample_batch(
    quotas: pa.Table, block_words: int, shard_blocks: int, seed: int
) -> pa.Table:
    quotas, batch = quotas.sort_by("source"), quotas["batch"][0].as_py()
    rng = np.random.default_rng([seed % 2**64, batch])
    next_draw = quotas["first"].to_numpy().copy()
    end_draw = quotas["beyond"].to_numpy()
    shards = []
    while remaining := (end_draw - next_draw).sum():
        counts = sample_shard_counts(
            end_draw - next_draw, min(remaining, shard_blocks), rng
        )
        source, position = ragged_indices(counts)
        # Rounding can give a batch extra shards, so leave gaps between the batches' shard ids.
        shard = np.full(len(source), (batch << 20) + len(shards))
        shards.append(
            (shard, rng.permutation(len(source)), source, next_draw[source] + position)
        )
        next_draw += counts
    shard, slot, source, draw = np.concatenate(shards, axis=1)

    size, target, salt = (
        quotas[name].to_numpy()[source] for name in ("source_size", "words", "salt")
    )
    epoch, position = np.divmod(draw, -(-size // block_words))
    # A source's trailing partial block is not permuted, so it comes last in every epoch.
    block = position.copy()
    is_full = position < size // block_words
    keys = mix64(salt.astype(np.uint64)) + mix64(epoch.astype(np.uint64))
    block[is_full] = permute(
        position[is_full], size[is_full] // block_words, keys[is_full]
    )
    available = np.minimum(block_words, size - block * block_words)
    needed = target - epoch * size - position * block_words
    return pa.table(
        {
            "shard": shard,
            "slot": slot,
            "source": quotas["source"].take(source),
            "block": block,
            "epoch": epoch,
            "n_words": np.minimum(available, needed),
            "is_cut": needed < available,
        }
    )


def _extract_word_ranges(
    texts: pa.Array, starts: pa.Array, lengths: pa.Array
) -> pa.Array:
    """Return the substrings of each text that cover the given word ranges."""
    words = split_words(texts)
    counts = starts.value_lengths().to_numpy()
    first = np.repeat(words.bounds[:-1], counts) + starts.flatten().to_numpy()
    last = first + lengths.flatten().to_numpy() - 1
    slices = [
        words.data[start:end]
        for start, end in zip(words.starts[first].tolist(), words.ends[last].tolist())
    ]
    return to_list_array(pa.array(slices, pa.binary()).view(pa.string()), counts)


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Perform a null-safe left join on `source`."""
    keyed = per_source.withColumn("_source", F.struct("source")).drop("source")
    return df.join(keyed, F.struct("source") == F.col("_source"), "left").drop(
        "_source"
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
