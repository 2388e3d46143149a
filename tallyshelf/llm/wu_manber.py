"""Wu-Manber multi-pattern search for equal-length patterns over sequences of token IDs."""

import numpy as np

from tallyshelf.llm.words import mix64

# The vocabulary is large, so a three-word block is rare enough that shifts are almost always near the maximum.
BLOCK_WORDS = 3
# The text is searched in lanes of this many positions, whose cursors advance together in one vectorized step.
LANE_WORDS = 128


class WuManber:
    """A multi-pattern matcher holding the shift table and suffix buckets for a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = max(12, (16 * len(patterns)).bit_length())

        # A block that ends k words before the end of a pattern allows a shift of at most k.
        self.shifts = np.full(
            1 << self.bits, min(self.length - self.block + 1, 255), np.uint8
        )
        ends = np.arange(1, len(patterns) + 1) * self.length - 1
        for distance in reversed(range(self.shifts[0])):
            self.shifts[self._block_hashes(patterns.ravel(), ends - distance)] = (
                distance
            )

        suffix_hashes = self._block_hashes(patterns.ravel(), ends)
        self.by_suffix = np.argsort(suffix_hashes, kind="stable")
        self.suffixes = suffix_hashes[self.by_suffix]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in `text`, including overlapping matches."""
        ends = self.possible_ends(text)
        suffix_hashes = self._block_hashes(text, ends)
        cursors, bucket_ends = (
            np.searchsorted(self.suffixes, suffix_hashes, side)
            for side in ("left", "right")
        )
        starts = ends - (self.length - 1)
        matches = [np.empty((2, 0), np.int64)]
        # Each iteration checks the next pattern of every remaining bucket, so large buckets need no extra memory.
        while len(starts):
            pattern_ids = self.by_suffix[cursors]
            is_match = (
                text[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
            has_next = cursors + 1 < bucket_ends
            starts = starts[has_next]
            cursors = cursors[has_next] + 1
            bucket_ends = bucket_ends[has_next]
        return tuple(np.concatenate(matches, axis=1))

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions (inclusive) that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(text), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            packed = (packed << np.uint64(21)) + text[ends - offset].astype(np.uint64)
        return (mix64(packed) >> np.uint64(64 - self.bits)).astype(np.int64)
