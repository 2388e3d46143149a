"""Test helper for measuring a query's shuffle row counts."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Execute `df` and return the row count of its largest shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )
