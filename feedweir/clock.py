"""Default timestamps for named queries when the caller provides none."""

from __future__ import annotations

from datetime import datetime

from feedweir.functions.times import utc_now

_pinned_times: dict[str, datetime] = {}


def pin_times(
    *, now: datetime, claimed_by: datetime, last_copy: datetime, look_back: datetime
) -> None:
    """Pin these timestamps process-wide so that queries over static tables are reproducible."""
    _pinned_times.update(
        now=now, claimed_by=claimed_by, last_copy=last_copy, look_back=look_back
    )


def resolve_query_time(override: datetime | None, name: str = "now") -> datetime:
    """Return `override` if set, else the timestamp pinned under `name`, else the current UTC time."""
    return override or _pinned_times.get(name) or utc_now()
