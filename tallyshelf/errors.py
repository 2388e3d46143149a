"""Exceptions raised by Tallyshelf jobs."""


class TallyshelfError(Exception):
    """Base class for errors caused by invalid data or incorrect usage."""


class SchemaError(TallyshelfError):
    """A table's column names, order or types do not match its declared schema."""


class MissingTableError(SchemaError):
    """A required table is missing or only partially written."""


class AuditError(TallyshelfError):
    """A reconciliation check failed, so the data must not be used downstream."""
