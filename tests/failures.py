"""Fault injection helpers."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from tallyshelf import Warehouse


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stop_during_swap(table: str, rows_written: int | None = 1) -> Iterator[None]:
    """Fail a partition overwrite of `table` after writing `rows_written` rows, or all rows if None."""
    replace_partitions = Warehouse.replace_partitions

    def replace_and_fail(warehouse: Warehouse, name: str, df: DataFrame) -> None:
        if name != table:
            return replace_partitions(warehouse, name, df)
        replace_partitions(
            warehouse, name, df if rows_written is None else df.limit(rows_written)
        )
        raise InjectedFailure(name)

    with patch.object(Warehouse, "replace_partitions", replace_and_fail):
        yield


def list_data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return the paths of a table's Parquet files. Every write produces new file names."""
    return set(Path(warehouse.location(table).uri).rglob("*.parquet"))


def corrupt_data_files(warehouse: Warehouse, table: str, exclude_pattern: str) -> None:
    """Corrupt a table's files so that a job fails if it reads one whose path does not match `exclude_pattern`.

    The first file is also left intact because Spark infers the schema from it.
    """
    paths_to_corrupt = [
        path
        for path in sorted(map(str, list_data_files(warehouse, table)))[1:]
        if not re.search(exclude_pattern, path)
    ]
    assert paths_to_corrupt
    for path in paths_to_corrupt:
        Path(path).write_bytes(b"spoilt by the test")
