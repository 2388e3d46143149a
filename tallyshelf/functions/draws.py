"""Deterministic sampling based on a hash of the row key.

A seeded random generator selects different rows after a repartition or executor loss. Hashing the key
selects the same rows regardless of the run, partitioning or engine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import as_column

SEED = 42

# Thirteen hex digits are 52 bits, which a double represents exactly.
FRACTION_DIGITS = 13


def sampling_digest(*key_columns: Column | str) -> Column:
    """Return the MD5 digest of the seed and key columns joined by '|'. Its sort order is the sampling order."""
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(str(SEED)),
            *(as_column(column).cast("string") for column in key_columns)
        )
    )


def digest_to_fraction(digest: Column | str) -> Column:
    """Map a digest to a uniform value in [0, 1), preserving sort order."""
    prefix_value = F.conv(F.substring(digest, 1, FRACTION_DIGITS), 16, 10).cast("long")
    return prefix_value / 16**FRACTION_DIGITS
