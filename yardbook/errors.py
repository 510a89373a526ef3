"""Exceptions raised by jobs and their process exit codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class MissingInputError(FileNotFoundError):
    """A required input dataset does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        self.columns = tuple(columns)
        super().__init__(f"the input lacks these columns: {', '.join(columns)}")


class StorageError(RuntimeError):
    """A table could not be read, written or published."""


class TableExistsError(StorageError):
    """The target table already exists and the write is not allowed to modify it."""


class BatchRejectedError(StorageError):
    """An entire batch was rejected because it contains values that the target table cannot store."""

    def __init__(self, table: str, offending_rows: Mapping[str, int]):
        self.table = table
        self.offending_rows = dict(offending_rows)
        details = ", ".join(
            f"{column} in {count} row(s)" for column, count in offending_rows.items()
        )
        super().__init__(f"{table} refused the batch; beyond its limits: {details}")


def get_exit_code(error: BaseException | None) -> int:
    """Return 0 for success, 2 for missing input, 3 for storage errors and rejected batches, and 1 otherwise."""
    if error is None:
        return 0
    if isinstance(error, MissingInputError):
        return 2
    return 3 if isinstance(error, StorageError) else 1
