"""Small test tables with ties, nulls, duplicates, skewed keys and malformed JSON.

All data, including the malformed JSON, is synthetic. Values are drawn from short lists so
that they collide often, and about a third of each table's rows share one key.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from feedweir import schemas
from tests.helpers import create_arrow_table

INPUT_TABLES = (
    schemas.API_RESPONSES,
    schemas.STAGE_FILES,
    schemas.RAW_SNAPSHOT,
    schemas.USER_SNAPSHOTS,
    schemas.POST_VERSIONS,
    schemas.POLL_FILES,
    schemas.REQUEUE_REQUESTS,
    *schemas.CORE_TABLES,
)

TITLES = [
    None,
    "",
    "red fox",
    "Red Fox",
    " red fox",
    'a "b" \\ c\td\ne',
    "é 🌱",
    "é",
    "ёж x2y",
]
NAMES = [None, "", "All", "ann", "Ann", "bo", "～", "🌱"]
CITIES = [None, "", "Ulm", "ulm", "Ulm ", "Åre"]
SYNC_STATES = ["N", "N", "P", "Y", "Y", "n", ""]
ERRORS = [
    None,
    "",
    "SQLSTATE: 22018 | Error: bad | id\nsecond line",
    "SQLSTATE: 22018 | Error: SQLSTATE: 57014 | Error: nested",
    "SQLSTATE: 5701a | Error: lower case",
    " SQLSTATE: 57014 | Error: padded",
    "SQLSTATE: XX000 | Error: ",
]

# Cutoff timestamps used by the queries, a daylight-saving gap, and a Sunday night.
BOUNDARY_TIMESTAMPS = [
    datetime(2026, 1, 31),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 15),
    datetime(2026, 4, 19, 23, 55),
    datetime(2026, 4, 24),
    datetime(2026, 4, 28),
    datetime(2026, 4, 30, 23),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    0.9,
    1.1,
    300,
    300 - 1e-6,
    600,
    86400,
    -86400,
    6 * 86400,
]

EDGE_CASE_IDS = ["12", "3", 2.5, -2.5, 3.49, 2**53 + 1, -(2**63), None]
EDGE_CASE_IDS += ["", "x1", True, [1], {"a": 1}, 2**63]
EDGE_CASE_JSON_VALUES = [
    "[]",
    " [ ]\n",
    "{}",
    "null",
    '""',
    "0",
    "-0.0",
    "0e3",
    "false",
    "true",
    "7",
    '" "',
]
MALFORMED_JSON_TEXTS = [
    "",
    " \n",
    "[1][2]",
    "[1] x",
    "[1]] x",
    "1],[2",
    "1,2",
    '[{"a":1',
    "<p>",
    "['a']",
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each input table to `folder` as Parquet, empty if absent from `rows_by_table`."""
    for table in INPUT_TABLES:
        arrow_table = create_arrow_table(
            table.schema, rows_by_table.get(table.name, [])
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


class EdgeCaseRowGenerator(Random):
    def time(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def sometimes(self, value: object, probability: float = 0.92) -> object:
        return value if self.random() < probability else None

    def skewed(self, max_value: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(-1, max_value)

    def key(self) -> tuple[int | None, int | None]:
        post_id = self.skewed(60)
        user_id = post_id % 17 if self.random() < 0.93 else self.randint(0, 22)
        return self.sometimes(post_id), self.sometimes(user_id)

    def element(self) -> object:
        if self.random() < 0.04:
            return self.choice([None, "text", 5, [{"postId": 1}], {}, '{"postId": 1}'])
        post_id, user_id = (
            self.choice(EDGE_CASE_IDS) if self.random() < 0.1 else n for n in self.key()
        )
        user = {
            "userId": user_id,
            "name": self.choice(NAMES),
            "city": self.choice(CITIES[:3]),
        }
        return {
            self.choice(["postId"] * 20 + ["postid"]): post_id,
            "title": self.choice([*TITLES, 12, True, [1, "a"], {"a": None}]),
            "user": (
                user if self.random() < 0.95 else self.choice([None, "ann", [user]])
            ),
            **self.choice(
                [{}, {}, {"user.name": 1}, {"a": {"b": {"c": {"": {"e": 1.5}}}}}]
            ),
        }

    def text(self) -> str:
        if self.random() < 0.3:
            return self.choice(
                [*EDGE_CASE_JSON_VALUES, *MALFORMED_JSON_TEXTS, '{"postId": 1}']
            )
        elements = [self.element() for _ in range(self.randint(1, 4))]
        return json.dumps(
            elements, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def filename(self, file_index: int) -> str:
        folder = ("", "feed_1/", "feed 2/day=3/")[file_index % 3]
        templates = [
            "back fill+%41 #{}.json",
            "data_{}.json.old",
            "xdata_{}.json",
            "data_{}.json",
        ]
        return folder + templates[min(file_index % 10, 3)].format(
            1777334100 + file_index
        )

    def profile(self) -> tuple:
        return self.choice(NAMES), self.choice(CITIES)

    def post(self, sl_no: int, process_ts: datetime | None) -> tuple:
        post_id, user_id = self.key()
        return sl_no, post_id, self.choice(TITLES), user_id, process_ts

    def staged_posts(self) -> list[tuple]:
        rows = []
        for delivery_id in range(60):
            delivery_ts, profile = self.time(), self.profile()
            for pos in range(self.choice([1, 3, 12])):
                post_id, user_id = self.key()
                values = post_id, self.choice(TITLES), user_id, *profile
                rows.append((*values, delivery_id, pos, delivery_ts))
        return rows + self.choices(rows, k=30) + rows[:1] * 100

    def log_entry(self, log_id: int) -> tuple:
        ids = [self.sometimes(self.skewed(90)) for _ in range(self.randint(0, 6))]
        duration_seconds = self.choice(
            [0.0, 1.0, 2.0, 3.0, 5.0, 8.0, 90.0, None, math.nan, math.inf]
        )
        return (
            log_id,
            self.choice(["sync_posts", "sync_posts", "Sync_Posts", "sync_posts_1"]),
            self.time(),
            self.sometimes(self.randint(0, 9)),
            self.choice(
                ["STARTED", "STARTED", "SUCCESS", "FAILED", "FAILED", "success"]
            ),
            self.choice(ERRORS),
            self.sometimes(ids),
            duration_seconds,
        )

    def tables(self) -> dict[str, list[tuple]]:
        statuses = [200] * 8 + [None, 304, 399, 400, 599, 600]
        version_keys = sorted({(self.skewed(170), self.time()) for _ in range(200)})
        return {
            "api_responses": [
                (
                    n,
                    f"https://feeds.example/{self.skewed(6)}",
                    self.time(),
                    self.choice(statuses),
                )
                + (None, self.sometimes(self.text()))
                for n in range(-2, 90)
            ],
            "stage_files": [
                (self.filename(n), self.time(), self.text()) for n in range(40, 110)
            ],
            "raw_documents": [
                (3 * n, self.text(), self.filename(self.skewed(70)))
                + (self.choice(SYNC_STATES), self.time())
                for n in range(100)
            ],
            "raw_snapshot": [
                (2 * n, self.filename(1), self.choice(SYNC_STATES)) for n in range(100)
            ],
            "staged_posts": self.staged_posts(),
            "feed_users": [(self.skewed(14), *self.profile()) for _ in range(16)]
            + [(2, "bo", "")] * 2,
            "user_snapshots": [
                (BOUNDARY_TIMESTAMPS[0] - timedelta(days=9), None, None, None)
            ]
            + [
                (self.choice(BOUNDARY_TIMESTAMPS), self.key()[1], *self.profile())
                for _ in range(90)
            ],
            "feed_posts": [
                self.post(n, self.sometimes(self.time())) for n in range(1, 150, 2)
            ],
            "post_versions": [
                self.post(sl_no, process_ts) for sl_no, process_ts in version_keys
            ],
            "run_log": [self.log_entry(n) for n in range(200)],
            "poll_files": [
                (
                    n,
                    "feed",
                    self.time(),
                    self.sometimes(self.filename(self.skewed(120)), 0.8),
                )
                for n in range(200)
            ],
            "requeue_requests": [
                (
                    n,
                    self.sometimes(3 * self.skewed(110)),
                    self.sometimes(self.text(), 0.6),
                )
                for n in range(60)
            ],
        }
