"""Result and log messages for sync runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# Format strings for run results and logged errors, and the regex that parses a logged error.
PROCESSED_FORMAT = "Processed %s rows"
FAILED_FORMAT = "Failed: %s"
ERROR_FORMAT = "SQLSTATE: %s | Error: %s"
ERROR_PREFIX_PATTERN = r"\ASQLSTATE: ([0-9A-Z]{5}) \| Error: "


def processed_message(documents: Column) -> Column:
    """Format the message for a successful run, treating a null count as 0."""
    return format_string(PROCESSED_FORMAT, coalesce(documents, lit(0)))


def failed_message(error: Column) -> Column:
    """Format the message for a failed run; null if `error` is null."""
    return when(error.isNotNull(), format_string(FAILED_FORMAT, error))


def sql_state(error: Column) -> Column:
    """Extract the leading five-character SQLSTATE from a logged error; null if it has none."""
    return nullif(regexp_extract(error, ERROR_PREFIX_PATTERN, 1), lit(""))


def error_text(error: Column) -> Column:
    """Strip the SQLSTATE prefix from a logged error."""
    return regexp_replace(error, ERROR_PREFIX_PATTERN, "")
