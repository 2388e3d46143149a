"""Deterministic fixed-size sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.draws import digest_to_fraction, sampling_digest
from tallyshelf.sources.scratch import materialize

# Oversampling margin, in standard deviations of the binomially distributed candidate count.
SAFETY_MARGIN = 6.0


def sample_fixed_size(
    df: DataFrame, sample_size: int, row_count: int, margin: float = SAFETY_MARGIN
) -> DataFrame:
    """Return the `sample_size` rows with the smallest ID hashes, out of the `row_count` rows in `df`.

    A sort and limit would send `sample_size` rows from every partition to a single task. Hashes are uniform,
    so a threshold filter yields only slightly more candidates than needed, and only the excess has to be sorted.
    If there are too few candidates, the filter is retried with a higher threshold; the result is exact either way.
    """
    sample_size = min(sample_size, row_count)
    if sample_size <= 0:
        return df.limit(0)
    hashed = df.withColumn("digest", sampling_digest("id"))
    fraction = (sample_size + margin * math.sqrt(sample_size)) / row_count
    while True:
        candidates = materialize(hashed.filter(digest_to_fraction("digest") < fraction))
        excess_count = candidates.count() - sample_size
        if excess_count >= 0 or fraction >= 1:
            break
        fraction *= 2
    excess_rows = candidates.orderBy(F.desc("digest"), F.desc("id")).limit(
        max(excess_count, 0)
    )
    return candidates.join(excess_rows.select("id"), "id", "left_anti").select(
        *df.columns
    )
