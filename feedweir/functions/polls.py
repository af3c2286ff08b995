"""Column expressions for classifying poll responses and naming their staged files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, when

from feedweir.functions.documents import is_empty_payload, is_json
from feedweir.functions.times import epoch_seconds

# Poll outcomes, in evaluation order.
UNREACHABLE = "unreachable"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
EMPTY = "empty_payload"
SAVED = "saved"

# File name format with the poll time in epoch seconds, and the regex that extracts that time.
# The built-in poller prefixes the name with the feed and poll ids.
FILE_NAME_FORMAT = "data_%s.json"
TIMESTAMPED_FILE_PATTERN = (
    r"(?:\A|/)(?:feed_[0-9a-f]{8}_poll_-?[0-9]+_)?data_([0-9]{1,11})\.json\z"
)


def is_successful_response(http_status: Column) -> Column:
    """Return whether a response was received with a status other than 4xx or 5xx. Never null."""
    return http_status.isNotNull() & ~http_status.between(400, 599)


def poll_outcome(http_status: Column, body: Column) -> Column:
    return (
        when(http_status.isNull(), UNREACHABLE)
        .when(~is_successful_response(http_status), HTTP_ERROR)
        .when(~is_json(body), INVALID_JSON)
        .when(is_empty_payload(body), EMPTY)
        .otherwise(SAVED)
    )


def poll_file_name(polled_ts: Column) -> Column:
    return format_string(FILE_NAME_FORMAT, epoch_seconds(polled_ts))


def polled_seconds(filename: Column) -> Column:
    """Extract the epoch seconds from a poll file name; null if the name doesn't match."""
    return regexp_extract(filename, TIMESTAMPED_FILE_PATTERN, 1).try_cast("bigint")
