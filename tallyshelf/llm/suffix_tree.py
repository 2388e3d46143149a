"""Executor-side routines for substring deduplication: selecting suffixes and finding repeats in a subtree.

Every window of words has an *anchor* (minimizer): the start of its `anchor_words`-gram with the smallest hash, the
leftmost on ties. It depends only on the window's words, so equal windows have their anchors at the same offset, and
only suffixes that start at an anchor need to be in the tree. Such a suffix is represented by a *segment* (the
`stretch` column): the words of all consecutive windows that share the anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyshelf.llm.words import (
    Words,
    to_list_array,
    ragged_indices,
    to_struct_array,
    to_sorted_distinct_lists,
    span_hashes,
    split_words,
)

_NO_DOC_ID = np.iinfo(np.int64).max


class Segments(NamedTuple):
    """Per-segment arrays: the text's `row`, the hash `key` of the anchor n-gram, and word positions in the batch."""

    row: np.ndarray
    key: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


class Subtree:
    """A compact trie over the rows of a matrix, stored as its sorted leaves and their branching depths."""

    def __init__(self, paths: np.ndarray):
        big_endian = np.ascontiguousarray(paths, ">u4")
        self.leaves = np.argsort(
            big_endian.view(f"V{4 * paths.shape[1]}").ravel(), kind="stable"
        )
        matches_previous = big_endian[self.leaves[1:]] == big_endian[self.leaves[:-1]]
        self.fork_depths = np.append(
            -1, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each row, an ID for the first node on its path that is at least `depth` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.fork_depths < depth)
        return node_ids


def find_segments(words: Words, window: int, anchor_words: int) -> Segments:
    """Group the windows of all texts by their anchors."""
    starts = np.arange(max(len(words.starts) - anchor_words + 1, 0))
    keys = span_hashes(words.hashes(), starts, starts + anchor_words).view(np.int64)
    # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
    sliding_min, width = keys >> 32 << 32 | starts, 1
    while step := min(width, window - anchor_words + 1 - width):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step

    rows, offsets = ragged_indices(np.maximum(words.counts - window + 1, 0))
    window_starts = words.bounds[rows] + offsets
    anchors = sliding_min[window_starts] & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.flatnonzero(np.diff(anchors, append=-1))
    return Segments(
        rows[first],
        keys[anchors[first]],
        window_starts[first],
        anchors[first],
        window_starts[last] + window,
    )


def anchor_keys(texts: pa.Array, window: int, anchor_words: int) -> pa.Array:
    """Return the distinct anchor keys of each text."""
    segments = find_segments(split_words(texts), window, anchor_words)
    return to_sorted_distinct_lists(
        segments.key, np.bincount(segments.row, minlength=len(texts))
    )


def cut_stretches(
    texts: pa.Array, keys: pa.Array | None, window: int, anchor_words: int
) -> pa.Array:
    """Return each text's distinct segments: the words (`stretch`), anchor offset (`lead`) and positions (`starts`).

    If `keys` is given (one list per text), drop the segments whose key is in none of the lists.
    """
    words = split_words(texts)
    segments = find_segments(words, window, anchor_words)
    if keys is not None:
        key_mask = pc.is_in(segments.key, keys.flatten()).to_numpy(zero_copy_only=False)
        segments = Segments(*(column[key_mask] for column in segments))

    normalized_text = b" ".join(words.data.split())
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    locations = (
        segments.row,
        offsets[segments.start],
        offsets[segments.end] - 1,
        segments.anchor - segments.start,
    )
    starts_by_segment = {}
    for row, left, right, anchor_offset, start in zip(
        *map(memoryview, (*locations, segments.start - words.bounds[segments.row]))
    ):
        starts_by_segment.setdefault(
            (row, normalized_text[left:right], anchor_offset), []
        ).append(start)
    distinct_segments = to_struct_array(
        stretch=pa.array(
            [segment for _, segment, _ in starts_by_segment], pa.binary()
        ).view(pa.string()),
        lead=pa.array(
            [anchor_offset for _, _, anchor_offset in starts_by_segment], pa.int32()
        ),
        starts=pa.array(starts_by_segment.values(), pa.list_(pa.int32())),
    )
    return to_list_array(
        distinct_segments,
        np.bincount(
            np.array([row for row, _, _ in starts_by_segment], np.int64),
            minlength=len(texts),
        ),
    )


def find_first_doc_ids(
    segments: pa.Array, anchor_offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> pa.Array:
    """Return, for each window of each segment, the smallest document ID among the segments containing that window.

    An internal node at depth d is a right-maximal repeat. It covers a whole window if d is the window length, or
    for those of its leaves that also match on the window's remaining words before the anchor. A second trie over
    this left context, reversed, identifies those leaves.
    """
    words = split_words(segments)
    token_ids = words.spellings().dictionary_encode().indices.to_numpy() + 1
    rows, positions = ragged_indices(words.counts)
    aligned = np.zeros((len(segments), 2 * window), np.int32)
    aligned[rows, window + positions - anchor_offsets[rows]] = token_ids
    suffix_trie = Subtree(aligned[:, window:])
    context_trie = Subtree(aligned[:, window - 1 :: -1])

    window_counts = words.counts - window + 1
    first_doc_ids = np.empty(window_counts.sum(), np.int64)
    output_offsets = np.cumsum(window_counts) - window_counts
    for context_length in range(anchor_offsets.max() + 1):
        leaves = np.flatnonzero(
            (anchor_offsets >= context_length)
            & (anchor_offsets - context_length < window_counts)
        )
        node_keys = suffix_trie.nodes_at(
            window - context_length
        ) << 32 | context_trie.nodes_at(context_length)
        unique_keys, group_ids = np.unique(node_keys[leaves], return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), _NO_DOC_ID)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        first_doc_ids[
            output_offsets[leaves] + anchor_offsets[leaves] - context_length
        ] = min_doc_ids[group_ids]
    return to_list_array(first_doc_ids, window_counts)
