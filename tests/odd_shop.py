"""Generate a small dataset with a high rate of edge cases.

All rows, including the malformed payloads, are synthetic. Values are drawn from short lists so
that nulls, ties, duplicates and boundary timestamps occur together. The data is skewed: one order
accounts for a third of the rows.
"""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta, timezone
from itertools import zip_longest
from math import inf, isfinite, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from eventlake.schemas import (
    ORDER_CREATED,
    ORDER_UPDATED,
    PAYMENT_AUTHORIZED,
    TOPIC_BY_EVENT_TYPE,
    TOPICS,
)
from eventlake.sources.datasets import SCHEMAS
from tests.rows import make_arrow_table

TYPES = [
    *[ORDER_CREATED] * 5,
    *[ORDER_UPDATED] * 9,
    *[PAYMENT_AUTHORIZED] * 5,
    "",
    "Order.Created",
]
ORDER_IDS = [
    *["hot"] * 40,
    *(f"o{n}" for n in range(70)),
    "O1",
    "o1 ",
    "é",
    "é",
    "",
    None,
]
PAYMENT_IDS = [*(f"p{n}" for n in range(250)), "o1", "", None, None]
CUSTOMERS = [*["guest"] * 6, *(f"c{n}" for n in range(10)), "", None]
REGIONS = ["east", "east", "East", "west", "😀", "～", "", None]
STATUSES = [
    "pending",
    "pending",
    "shipped",
    "shipped",
    "delivered",
    "Delivered",
    "",
    None,
]
METHODS = ["card", "card ", "wallet", "", None]
PRODUCTS = ["a", "a", "b", "b", "c", "😀", "～", "", None]
AMOUNTS = [
    *[0.0, -4.25, 10.0, 19.5, 29.5, 0.1001, 1e9] * 12,
    None,
    None,
    None,
    nan,
    inf,
    -inf,
]

# The cutoff dates used by the standard queries, plus a few others.
MONTH_DAYS = [
    (1, 5),
    (1, 6),
    (2, 1),
    (2, 2),
    (3, 1),
    (3, 3),
    (3, 9),
    (3, 23),
    (3, 24),
    (3, 31),
    (4, 16),
]
OFFSET_SECONDS = [0, 0, -0.000001, 0.000001, 900, 3600, 3600.5, 86400, -86400]

MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    '{"event_type": "order.created"',
    "{}",
    "[]",
    "null",
    "42",
]


def write_edge_case_dataset(folder: Path, num_rows: int = 900, seed: int = 7) -> None:
    """Write all dataset tables as Parquet, with about ``num_rows`` rows in the larger ones."""
    generator = _EdgeCaseGenerator(Random(seed))
    tables = {
        "order_events": generator.with_copies(
            generator.positioned(generator.event, num_rows)
        ),
        "raw_messages": generator.with_copies(
            generator.with_resends(generator.positioned(generator.message, num_rows))
        ),
        "broker_records": [
            _to_kafka_record(row)
            for row in generator.positioned(generator.message, num_rows, 40)
        ],
        "outbox_orders": [generator.pending() for _ in range(num_rows // 20)],
        "outbox_updates": [generator.pending() for _ in range(num_rows // 20)],
        "outbox_payments": [generator.pending() for _ in range(num_rows // 20)],
        "product_catalog": [
            ("a", "A", 10.0),
            ("b", None, nan),
            ("", "A", None),
            ("z", "Z", 1.0),
        ],
    }
    tables["archived_events"] = archived = generator.with_copies(
        generator.positioned(generator.event, num_rows)
    )
    tables["archived_status_history"] = generator.with_copies(
        generator.damaged_history(archived)
    )
    tables["archived_gold_totals"] = generator.with_copies(
        _get_gold_increments(archived)[3:]
    )
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )


class _EdgeCaseGenerator:
    def __init__(self, random: Random) -> None:
        self.random = random
        self.pick = random.choice

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=self.pick(OFFSET_SECONDS))

    def item(self) -> dict | None:
        item = {
            "product_id": self.pick(PRODUCTS),
            "name": 'a "b"\n',
            "price": self.pick(AMOUNTS),
        }
        return item if self.random.random() < 0.9 else None

    def event(self) -> dict:
        event_type = self.pick(TYPES)
        event_time = self.near(datetime(2025, *self.pick(MONTH_DAYS), tzinfo=UTC))
        kafka_timestamp = self.near(event_time)
        num_items = self.pick([None, 0, 1, 2, 3, 6])
        return {
            "event_type": event_type,
            "event_time": event_time,
            "order_id": self.pick(ORDER_IDS),
            "customer_id": self.pick(CUSTOMERS),
            "region": self.pick(REGIONS),
            "items": (
                None if num_items is None else [self.item() for _ in range(num_items)]
            ),
            "total_amount": self.pick(AMOUNTS),
            "new_status": self.pick(STATUSES),
            "payment_id": self.pick(PAYMENT_IDS),
            "payment_amount": self.pick(AMOUNTS),
            "payment_method": self.pick(METHODS),
            "topic": self.pick(
                [*[TOPIC_BY_EVENT_TYPE.get(event_type, "other")] * 8, *TOPICS]
            ),
            "kafka_timestamp": kafka_timestamp,
            "ingested_at": self.near(kafka_timestamp),
        }

    def pending(self) -> dict:
        row = self.event()
        row["event_time"] = self.pick([*[row["event_time"]] * 9, None])
        return row | {"amount": row["payment_amount"], "method": row["payment_method"]}

    def message(self) -> dict:
        row = self.pending()
        names = "event_type order_id customer_id region items total_amount new_status payment_id"
        fields = {name: row[name] for name in (*names.split(), "amount", "method")}
        fields |= {
            "event_time": self.spelled(row["event_time"]),
            "trace": {"region": "nested"},
        }
        fields |= {
            "channel": self.pick(METHODS),
            "shipping_fee": self.pick([*AMOUNTS, "2.50"]),
        }
        payload = {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }
        payload_json = json.dumps(
            _to_json_safe(payload), ensure_ascii=self.pick([True, False])
        )
        return row | {
            "message_key": self.pick([row["order_id"], row["order_id"], "hot", None]),
            "message_value": (
                payload_json
                if self.random.random() < 0.9
                else self.pick(MALFORMED_PAYLOADS)
            ),
        }

    def spelled(self, timestamp: datetime | None) -> str:
        if timestamp is None:
            return self.pick(["", "yesterday", "2025-02-30", "1740787200"])
        ist_timestamp = timestamp.astimezone(timezone(timedelta(hours=5, minutes=30)))
        variants = [
            timestamp,
            timestamp,
            ist_timestamp,
            timestamp.replace(tzinfo=None),
            timestamp.date(),
        ]
        return (
            self.pick(variants)
            .isoformat()
            .replace("+00:00", self.pick(["Z", "+00:00"]))
        )

    def positioned(
        self, make_row: Callable[[], dict], count: int, base_offset: int = 0
    ) -> list[dict]:
        """Generate rows with a unique (topic, partition, offset). Offsets have gaps and repeat across partitions."""
        rows_by_position = {}
        for _ in range(count):
            offset = 2**32 + base_offset + self.random.randrange(120)
            row = make_row() | {"partition": self.pick([0, 1, 2, 10]), "offset": offset}
            rows_by_position[row["topic"], row["partition"], offset] = row
        return list(rows_by_position.values())

    def damaged_history(self, events: list[dict]) -> list[dict]:
        """Build SCD Type 2 history with unresolved ties, null IDs, missing rows and corrupt values."""
        updates = sorted(
            (row for row in events if row["event_type"] == ORDER_UPDATED),
            key=lambda row: (repr(row["order_id"]), row["event_time"], row["offset"]),
        )
        versions = []
        for row, next_row in zip_longest(updates, updates[1:], fillvalue={}):
            next_version = (
                next_row if next_row.get("order_id") == row["order_id"] else {}
            )
            end_fields = {
                "end_time": next_version.get("event_time"),
                "end_offset": next_version.get("offset"),
            }
            faults = [
                {"end_offset": None},
                {"end_offset": 0},
                dict.fromkeys(end_fields),
                {"topic": "?"},
            ]
            versions.append(row | end_fields | self.pick([*[{}] * 30, *faults]))
        return [row for row in versions if self.random.random() < 0.95]

    def with_resends(self, rows: list[dict]) -> list[dict]:
        return rows + [row | {"offset": row["offset"] + 10**10} for row in rows[::15]]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + rows[::25]


def _get_gold_increments(events: list[dict]) -> list[tuple]:
    """Return per-event increments for two of the three gold tables."""
    counts = [
        (0, "gold_event_counts_by_type", row["event_type"], 1, None) for row in events
    ]
    created = [row for row in events if row["event_type"] == ORDER_CREATED]
    sums = [
        (1, "gold_orders_by_region", row["region"], 1, row["total_amount"])
        for row in created
    ]
    return counts + sums


def _to_json_safe(value: object) -> object:
    """Encode NaN and infinity as strings, as producers do, because JSON cannot represent them."""
    if isinstance(value, dict):
        return {name: _to_json_safe(member) for name, member in value.items()}
    if isinstance(value, list):
        return [_to_json_safe(element) for element in value]
    return (
        json.dumps(value) if isinstance(value, float) and not isfinite(value) else value
    )


def _to_kafka_record(row: dict) -> dict:
    key, value = (
        None if text is None else text.encode()
        for text in (row["message_key"], row["message_value"])
    )
    return row | {"key": key, "value": value, "timestamp": row["kafka_timestamp"]}
