"""Feed monitoring: poll health and payload changes between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    transform,
    when,
)

from feedweir.functions import polls
from feedweir.functions.documents import is_empty_payload, whole_number
from feedweir.functions.times import epoch_seconds
from feedweir.operators.elements import with_parsed_elements
from feedweir.operators.ordering import SkewAwareWindow

OUTCOME_COLUMNS = {
    polls.UNREACHABLE: "unreachable",
    polls.HTTP_ERROR: "http_errors",
    polls.INVALID_JSON: "invalid_json",
    polls.EMPTY: "empty_payloads",
    polls.SAVED: "saved",
}


def poll_health(responses: DataFrame) -> DataFrame:
    """Return each feed's outcome counts, longest gap between polls and same-second poll count."""
    outcomes = responses.select(
        "url",
        "poll_id",
        epoch_seconds(col("polled_ts")).alias("second"),
        polls.poll_outcome(col("http_status"), col("body")).alias("outcome"),
    )
    return (
        SkewAwareWindow.of(outcomes, ["url"], ["second", "poll_id"])
        .with_previous("previous_second", col("second"))
        .rows()
        .groupBy("url")
        .agg(
            count("*").alias("polls"),
            *[
                count_if(col("outcome") == outcome).alias(name)
                for outcome, name in OUTCOME_COLUMNS.items()
            ],
            expr("max(second - previous_second) AS longest_gap_seconds"),
            expr("count_if(second = previous_second) AS same_second_polls"),
        )
    )


def classify_polls(responses: DataFrame, staged_responses: DataFrame) -> DataFrame:
    """Classify polls as 'failed', 'empty' or 'staged' and add any staged file's name and payload."""
    poll_outcome = polls.poll_outcome(col("http_status"), col("body"))
    outcome = when(poll_outcome == polls.SAVED, "staged").when(
        poll_outcome == polls.EMPTY, "empty"
    )
    classified = responses.withColumn("outcome", outcome.otherwise("failed"))
    return classified.select("poll_id", "url", "polled_ts", "outcome").join(
        staged_responses.select("poll_id", "base_name", "payload"), "poll_id", "left"
    )


def diff_consecutive_payloads(responses: DataFrame) -> DataFrame:
    """Count post ids added and dropped between each feed's consecutive non-empty array payloads."""
    body = col("body")
    post_ids = array_distinct(
        array_compact(transform("elements.fields.postId", whole_number))
    )
    non_empty_responses = responses.where(
        polls.is_successful_response(col("http_status")) & ~is_empty_payload(body)
    )
    # Explode an array of at most one item to drop non-array bodies; a filter would parse twice.
    valid_polls = with_parsed_elements(non_empty_responses, body).select(
        "poll_id",
        "url",
        "polled_ts",
        explode(array_compact(array(post_ids))).alias("ids"),
    )
    return (
        SkewAwareWindow.of(
            valid_polls, ["url"], ["polled_ts", "poll_id"], sized_by=responses
        )
        .with_previous("previous", struct("poll_id", "ids"))
        .rows()
        .withColumn("before", expr("coalesce(previous.ids, array())"))
        .selectExpr(
            "poll_id",
            "url",
            "previous.poll_id AS previous_poll_id",
            "bigint(size(ids)) AS post_ids",
            "bigint(size(array_except(ids, before))) AS added",
            "bigint(size(array_except(before, ids))) AS dropped",
        )
    )
