"""Fetch JSON on the executors for a DataFrame of URLs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, when
from pyspark.sql.types import StructType

from feedweir.functions.documents import is_json
from feedweir.functions.polls import is_successful_response
from feedweir.schemas import API_RESPONSES
from feedweir.sources import transfers
from feedweir.sources.exports import publish


@dataclass(frozen=True)
class FetchOptions:
    """Request timeout, concurrency and allowed URL schemes.

    At most `tasks * connections` requests are in flight; `tasks` defaults to the cluster's core
    count. URLs come from input data, so reading local files requires adding "file" to `schemes`.
    """

    timeout_seconds: float = 30.0
    tasks: int | None = None
    connections: int = 8
    schemes: tuple[str, ...] = ("http", "https")


def request_urls(
    endpoints_df: DataFrame,
    url_column: str = "url",
    options: FetchOptions = FetchOptions(),
) -> DataFrame:
    """Request each row's URL and add `http_status`, `request_error` and `body` columns.

    Failed requests don't fail the job. Every action on the result resends the requests, so
    materialize it before use.
    """
    response_fields = [
        API_RESPONSES.schema[field.name] for field in transfers.RESPONSE_FIELDS
    ]
    fetch_partition = partial(
        transfers.get_all,
        url_column=url_column,
        timeout=options.timeout_seconds,
        schemes=options.schemes,
        connections=options.connections,
    )
    num_partitions = (
        options.tasks or endpoints_df.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType([*endpoints_df.schema, *response_fields])
    return endpoints_df.repartition(num_partitions).mapInArrow(fetch_partition, schema)


def normalize_json_responses(responses_df: DataFrame) -> DataFrame:
    """Add `ok` and `error` columns, and set `body` to `[]` for failed requests or invalid JSON."""
    status = col("http_status")
    error = (
        when(status.isNull(), expr("coalesce(nullif(request_error, ''), 'no answer')"))
        .when(~is_successful_response(status), format_string("HTTP status %s", status))
        .when(~is_json(col("body")), "the body is not exactly one JSON value")
    )
    return responses_df.withColumn("error", error).withColumns(
        {"ok": expr("error IS NULL"), "body": expr("if(error IS NULL, body, '[]')")}
    )


def fetch_json(
    endpoints_df: DataFrame,
    responses_dir: str,
    url_column: str = "url",
    options: FetchOptions = FetchOptions(),
) -> DataFrame:
    """Request each URL once, publish normalized responses to `responses_dir` and read them back."""
    return publish(
        normalize_json_responses(request_urls(endpoints_df, url_column, options)),
        responses_dir,
    )
