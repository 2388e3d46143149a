"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names of the operators' intermediate columns, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "value",
    "_key",
    "_value",
    "_record",
    "_band",
    "count",
    "size",
    "tokens",
    "position",
    "row",
    "a.b",
)


def table(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[Sequence],
    num_partitions: int = 3,
) -> DataFrame:
    """Rows under a schema such as 'doc_id bigint, text string'."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema_ddl.split(","))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        num_partitions
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate columns and `output_columns`."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *output_columns)}
    )


def count_result_rows(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in `columns`, asserting that the colliding columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    projected_rows = ([row[name] for name in columns] for row in rows)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in projected_rows
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate random words. The default vocabulary is large enough to avoid accidentally repeated sequences."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def to_ranges(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge positions into the fewest half-open ranges."""
    unique_positions = set(positions)
    starts = sorted(pos for pos in unique_positions if pos - 1 not in unique_positions)
    return tuple(
        zip(
            starts,
            sorted(
                pos + 1 for pos in unique_positions if pos + 1 not in unique_positions
            ),
        )
    )


def make_edge_case_rows(text: str, other_text: str) -> list[tuple]:
    """Return rows covering null and blank text, a duplicate row, an ID with two texts, null IDs and min/max IDs."""
    special_rows = [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r"),
        (9003, "é\u00a0ü 🍰\x00"),
        (None, None),
    ]
    duplicate_rows = [(9004, text), (9004, text), (9005, text), (9005, other_text)]
    return [
        *special_rows,
        *duplicate_rows,
        (None, text),
        (2**63 - 1, other_text),
        (-(2**63), "x"),
    ]
