"""Trigger a sync whenever new documents are committed to the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedweir.defaults import SYNC_PROCEDURE
from feedweir.plans.documents import get_pending_states
from feedweir.plans.sync import SyncRules, sync_documents
from feedweir.schemas import RAW_DOCUMENTS
from feedweir.sources.snapshot import COMMIT_FOLDER
from feedweir.sources.warehouse import Warehouse
from feedweir.streaming.batches import Schedule, start

# These rules make the output tables independent of how documents are batched into runs.
STREAM_RULES = SyncRules(require_keys=True, one_per_key=True)


def read_raw_commit_stream(
    warehouse: Warehouse, max_commits: int | None = None
) -> DataFrame:
    """Stream the raw table's `last_id` as of each commit. Uncommitted rows are never visible.

    Commit markers appear in time order, so Spark's default `maxFileAge` of one week is safe.
    """
    reader = warehouse.spark.readStream.schema("counters map<string, long>")
    if max_commits is not None:
        reader = reader.option("maxFilesPerTrigger", max_commits)
    commit_markers = reader.json(warehouse.root / COMMIT_FOLDER)
    return commit_markers.select(col("counters")[RAW_DOCUMENTS.name].alias("last_id"))


def start_sync(
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
    rules: SyncRules = STREAM_RULES,
    procedure: str = SYNC_PROCEDURE,
    max_commits: int | None = None,
) -> StreamingQuery:
    """Run a sync after a load or requeue commits, unless no documents are pending.

    Each run processes all pending documents up to the batch's highest id. Documents are therefore
    applied in id order regardless of which marker is discovered first, and replayed batches are
    no-ops. A failed run stops the stream without advancing its checkpoint, so a restart retries it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        last_id = batch_df.agg(F.max("last_id")).first()[0]
        if (
            last_id is not None
            and not get_pending_states(warehouse.snapshot(), last_id).isEmpty()
        ):
            result = sync_documents(
                warehouse, rules, procedure=procedure, through_id=last_id
            )
            result.raise_if_failed()

    return start(
        read_raw_commit_stream(warehouse, max_commits),
        warehouse,
        "sync",
        process_batch,
        schedule,
    )
