"""Bitsets of up to 64 small integers, stored in a single long.

Unlike distinct counts, bitsets are mergeable, so they support partial aggregation before a shuffle and
rollups afterwards. They give exact distinct counts of days and IDs without shuffling one row per value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitset_agg(bit_position: Column) -> Column:
    """Aggregate `bit_position` values into a bitset. Values must be between 0 and 63."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_position.cast("int"))
    )


def sum_bit_counts(disjoint_bitsets: Column | str) -> Column:
    """Sum the cardinalities of bitsets that represent disjoint ranges."""
    return F.sum(F.bit_count(disjoint_bitsets))
