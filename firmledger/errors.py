"""Exceptions that abort a load or prevent a table from being published."""


class WarehouseError(Exception):
    """A job was deliberately aborted to avoid publishing incorrect data."""


class BadHeaderError(WarehouseError):
    """A delimited file's header does not contain each declared column exactly once."""


class InvalidRowsError(WarehouseError):
    """A load in strict mode encountered a missing or malformed value."""


class PrimaryKeyViolationError(WarehouseError):
    """A table's primary key is null or not unique."""


class NotBuiltError(WarehouseError):
    """A required table or layer has not been published."""
