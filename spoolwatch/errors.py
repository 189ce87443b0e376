"""Exceptions raised when data quality checks fail."""


class CheckError(Exception):
    """A data quality check failed; ``outcome`` identifies which one."""

    outcome: str


class FileMissingError(CheckError, FileNotFoundError):
    """A telemetry file listed in the manifest is missing or unreadable."""

    outcome = "FILE_MISSING"

    def __init__(self, file_name: str, reason: str) -> None:
        super().__init__(f"the listed file {file_name} {reason}")
        self.file_name = file_name


class MalformedLineError(CheckError, ValueError):
    """A line in a telemetry file has too few fields or a non-numeric field."""

    outcome = "MALFORMED_LINE"


class SilverMissingError(CheckError, FileNotFoundError):
    """The silver table does not exist or contains no Parquet files."""

    outcome = "SILVER_MISSING"


class SilverEmptyError(CheckError, ValueError):
    """The silver table has files but no rows."""

    outcome = "SILVER_EMPTY"


class GoldEmptyError(CheckError, ValueError):
    """The gold table has no rows."""

    outcome = "GOLD_EMPTY"


class RowCountError(CheckError):
    """The row count of a rewritten table does not match its source."""

    outcome = "ROW_COUNT_MISMATCH"
