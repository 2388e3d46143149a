"""Table specs and DataFrame schema validation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tallyshelf.errors import SchemaError

# Terms forbidden in declared column names. Promotion uplift is an association, not a proven
# effect, and a shortage in the modelled supply chain is not an actual lost sale.
CAUSAL_CLAIMS = ("causal", "caused", "true_effect", "effect_proven")
LOST_SALES_CLAIMS = ("lost", "missed", "forgone", "foregone")
# Also forbidden in what-if tables, so that scenarios are not mistaken for forecasts.
FORECAST_CLAIMS = ("forecast", "predict", "projected", "outlook")

MODELLED_SUFFIX = "_sim"


class SchemaViolation(NamedTuple):
    """A single mismatch between a DataFrame's schema and its table spec."""

    kind: Literal[
        "unknown_table",
        "missing_column",
        "undeclared_column",
        "column_order",
        "wrong_type",
    ]
    column: str | None = None

    def __str__(self) -> str:
        return " ".join(filter(None, (self.kind.replace("_", " "), self.column)))


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    Attributes:
        name: Logical table name used by jobs.
        columns: Ordered columns as a DDL string: 'name type, name type'.
        format: File format.
        stored_as: Directory name, if it should be more descriptive than `name`.
        partition_by: Partition columns, which come last in the schema.
        by_month: Whether to partition by the month of sale_date. Does not add a column.
        observed: If given, the only columns that are not modelled; all others must end in _sim.
        what_if: Whether the table holds scenario results, in which case column names must not imply a forecast.
    """

    name: str
    columns: str
    format: Literal["parquet", "csv", "json"] = "parquet"
    stored_as: str | None = None
    partition_by: tuple[str, ...] = ()
    by_month: bool = False
    observed: tuple[str, ...] | None = None
    what_if: bool = False

    def __post_init__(self) -> None:
        for column in self.types:
            if any(
                term in column.lower() for term in CAUSAL_CLAIMS + LOST_SALES_CLAIMS
            ):
                raise SchemaError(
                    f"{self.name}: the name {column} claims causality or lost sales"
                )
            if self.what_if and any(term in column.lower() for term in FORECAST_CLAIMS):
                raise SchemaError(
                    f"{self.name}: the name {column} presents a scenario as a forecast"
                )
            if (
                self.observed
                and column not in self.observed
                and not column.endswith(MODELLED_SUFFIX)
            ):
                raise SchemaError(
                    f"{self.name}: modelled column {column} must end in {MODELLED_SUFFIX}"
                )

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to declared type, in schema order."""
        return dict(column.split() for column in self.columns.split(","))

    def schema_for(self, column_names: Iterable[str]) -> str:
        """Build a DDL schema for a text file with these columns. Undeclared columns default to string."""
        return ", ".join(
            f"`{name}` {self.types.get(name, 'string')}" for name in column_names
        )

    def violations(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> list[SchemaViolation]:
        """Return the schema violations in `df`, limited to `columns` if given. Does not read any data."""
        declared_types = self.types
        actual_types = dict(df.dtypes)
        expected_columns = list(columns or declared_types)
        violations = [
            SchemaViolation("missing_column", name)
            for name in expected_columns
            if name not in actual_types
        ]
        violations += [
            SchemaViolation("undeclared_column", name)
            for name in columns or actual_types
            if name not in declared_types
        ]
        if not violations and not columns and df.columns != expected_columns:
            violations.append(SchemaViolation("column_order"))
        common_columns = [
            name
            for name in expected_columns
            if name in actual_types and name in declared_types
        ]
        return violations + [
            SchemaViolation("wrong_type", name)
            for name in common_columns
            if actual_types[name] != declared_types[name]
        ]

    def validate(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Validate and return `df`, limited to `columns` if given. Raise `SchemaError` on any mismatch."""
        self._refuse(self.violations(df, columns))
        return df.select(*columns) if columns else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the schema. Raise `SchemaError` on missing or undeclared columns."""
        self._refuse(
            [
                v
                for v in self.violations(df)
                if v.kind in ("missing_column", "undeclared_column")
            ]
        )
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def _refuse(self, violations: list[SchemaViolation]) -> None:
        if violations:
            raise SchemaError(f"{self.name}: {'; '.join(map(str, violations))}")
