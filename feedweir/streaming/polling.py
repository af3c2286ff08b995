"""Scheduled feed polling."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from feedweir.plans.polls import FeedPoller, poll_feeds
from feedweir.sources.warehouse import Warehouse
from feedweir.streaming.batches import Schedule, start_periodic_query


def start_polling(
    warehouse: Warehouse,
    poller: FeedPoller,
    stage_dir: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Poll every feed at startup and then at each interval, staging the valid responses."""
    poll = partial(poll_feeds, warehouse, poller, stage_dir)
    return start_periodic_query(warehouse, "polling", poll, schedule)
