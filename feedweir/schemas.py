"""Table definitions and their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()

# Raw document processing states, stored in `sync_ind`.
NEW, CLAIMED, DONE, SET_ASIDE = "N", "P", "Y", "Q"

# Values of the run log's `status` column.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

POST_KEY = ["post_id", "user_id"]
USER_COLUMNS = ["user_id", "user_name", "user_city"]
ELEMENT_COLUMNS = ["post_id", "post_title", *USER_COLUMNS]
ARRIVAL_ORDER = ["delivery_id", "pos"]


@dataclass(frozen=True)
class Table:
    """A table's name, schema and special columns.

    `serial` is the auto-increment column: unique, and higher for rows inserted later.
    `clock` is the column that defaults to the current timestamp when omitted from an insert.
    `ranged_by` is the numeric column used for range partitioning, if different from `serial`.
    """

    name: str
    schema: StructType
    serial: str | None = None
    clock: str | None = None
    ranged_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str | None:
        return self.ranged_by or self.serial


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


API_RESPONSES = Table(
    "api_responses",
    build_schema(
        poll_id=LONG,
        url=TEXT,
        polled_ts=TIME,
        http_status=INT,
        request_error=TEXT,
        body=TEXT,
    ),
    serial="poll_id",
    clock="polled_ts",
)

STAGE_FILES = Table(
    "stage_files", build_schema(filename=TEXT, modified_ts=TIME, content=TEXT)
)

POLL_FILES = Table(
    "poll_files", build_schema(poll_id=LONG, url=TEXT, polled_ts=TIME, stage_path=TEXT)
)

RAW_DOCUMENTS = Table(
    "raw_documents",
    build_schema(id=LONG, json_file=TEXT, filename=TEXT, sync_ind=TEXT, insert_ts=TIME),
    serial="id",
    clock="insert_ts",
)

# Current state of each raw document whose state has changed since it was inserted.
DOCUMENT_STATES = Table(
    "document_states", build_schema(id=LONG, sync_ind=TEXT), ranged_by="id"
)

REQUEUE_REQUESTS = Table(
    "requeue_requests", build_schema(request_id=LONG, raw_id=LONG, repaired_json=TEXT)
)

RAW_SNAPSHOT = Table(
    "raw_snapshot", build_schema(id=LONG, filename=TEXT, sync_ind=TEXT)
)

REJECTED_FILES = Table(
    "rejected_files",
    build_schema(
        filename=TEXT,
        size_bytes=LONG,
        modified_ts=TIME,
        reason=TEXT,
        content=BinaryType(),
        rejected_ts=TIME,
    ),
    clock="rejected_ts",
)

STAGED_POSTS = Table(
    "staged_posts",
    build_schema(
        post_id=LONG,
        post_title=TEXT,
        user_id=LONG,
        user_name=TEXT,
        user_city=TEXT,
        delivery_id=LONG,
        pos=INT,
        delivered_ts=TIME,
    ),
)

UNKEYED_POSTS = Table("unkeyed_posts", STAGED_POSTS.schema)

QUARANTINED_ELEMENTS = Table(
    "quarantined_elements",
    build_schema(raw_id=LONG, pos=INT, filename=TEXT, reason=TEXT, element=TEXT),
)

DOCUMENT_FAULTS = Table("document_faults", build_schema(id=LONG, reason=TEXT))

QUARANTINED_DOCUMENTS = Table(
    "quarantined_documents",
    build_schema(id=LONG, json_file=TEXT, filename=TEXT, insert_ts=TIME, reason=TEXT),
)

USERS = Table(
    "feed_users",
    build_schema(user_id=LONG, user_name=TEXT, user_city=TEXT),
    ranged_by="user_id",
)

USER_SNAPSHOTS = Table(
    "user_snapshots",
    build_schema(snapshot_ts=TIME, user_id=LONG, user_name=TEXT, user_city=TEXT),
    clock="snapshot_ts",
)

POSTS = Table(
    "feed_posts",
    build_schema(
        sl_no=LONG, post_id=LONG, post_title=TEXT, user_id=LONG, process_ts=TIME
    ),
    serial="sl_no",
    clock="process_ts",
    ranged_by="post_id",
)

POST_VERSIONS = Table("post_versions", POSTS.schema)

RUN_LOG = Table(
    "run_log",
    build_schema(
        log_id=LONG,
        procedure_name=TEXT,
        run_timestamp=TIME,
        rows_processed=LONG,
        status=TEXT,
        error_message=TEXT,
        affected_post_ids=ArrayType(LONG),
        duration_seconds=DOUBLE,
    ),
    serial="log_id",
    clock="run_timestamp",
)

CORE_TABLES = (RAW_DOCUMENTS, STAGED_POSTS, USERS, POSTS, RUN_LOG)

TABLES = {
    table.name: table
    for table in (
        API_RESPONSES,
        POLL_FILES,
        *CORE_TABLES,
        RAW_SNAPSHOT,
        REJECTED_FILES,
        QUARANTINED_ELEMENTS,
        QUARANTINED_DOCUMENTS,
        DOCUMENT_FAULTS,
        UNKEYED_POSTS,
        POST_VERSIONS,
        USER_SNAPSHOTS,
        REQUEUE_REQUESTS,
    )
}
