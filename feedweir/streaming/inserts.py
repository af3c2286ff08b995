"""Insert-only streams that deduplicate by key across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.pruning import build_pruning_filter
from feedweir.operators.skew import anti_join
from feedweir.operators.users import get_first_seen_users, exclude_existing_users
from feedweir.schemas import LONG, RAW_DOCUMENTS, TEXT, USERS, Table, build_schema
from feedweir.scratch import materialize
from feedweir.sources.warehouse import Transaction, Warehouse
from feedweir.streaming.batches import Schedule, start_exactly_once

# Users inserted by the stream, with the delivery in which each first appeared.
USER_ARRIVALS = Table(
    "user_arrivals",
    build_schema(user_id=LONG, user_name=TEXT, user_city=TEXT, first_delivery_id=LONG),
)

# Raw documents already emitted to the downstream consumer.
RAW_INSERTS = Table("raw_inserts", RAW_DOCUMENTS.schema, ranged_by="id")


def start_first_seen_users(
    staged: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Insert the first-seen record of each new user in a staging stream into the users table."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        users = materialize(get_first_seen_users(batch_df))
        new_users = exclude_existing_users(
            users,
            build_pruning_filter(users, "user_id")(txn.base.rows_near(USERS, users)),
        )
        arrivals = new_users.withColumnRenamed("delivery_id", "first_delivery_id")
        txn.append(USERS, txn.append(USER_ARRIVALS, arrivals).rows)

    stream_df = staged.drop("post_id", "post_title", "delivered_ts")
    return start_exactly_once(
        stream_df, warehouse, "first_seen_users", apply_batch, schedule
    )


def start_raw_inserts(
    documents: DataFrame,
    known_ids: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append each streamed raw document to the change table once, skipping ids in `known_ids`.

    Stored ids are pruned to each batch's id range, which is narrow for a raw table.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        emitted_ids = txn.base.rows_near(RAW_INSERTS, batch_df).select("id")
        existing_ids = build_pruning_filter(batch_df, "id")(
            known_ids.select("id").union(emitted_ids)
        )
        txn.append(
            RAW_INSERTS,
            anti_join(batch_df.dropDuplicates(["id"]), existing_ids, ["id"]),
        )

    return start_exactly_once(
        documents, warehouse, "raw_inserts", apply_batch, schedule
    )
