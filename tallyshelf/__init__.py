"""Spark-based demand, inventory, pricing and promotion analytics for a retail chain."""

from tallyshelf.errors import AuditError, MissingTableError, SchemaError
from tallyshelf.session import build_session
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.warehouse import Warehouse

__all__ = [
    "AuditError",
    "Inputs",
    "MissingTableError",
    "SchemaError",
    "Warehouse",
    "build_session",
]
