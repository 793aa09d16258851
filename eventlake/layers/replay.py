"""Repair quarantined messages and replay them into the silver table without reading the broker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from eventlake.layers.silver import (
    EVENT_RULES,
    EVENTS_TABLE,
    QUARANTINE_TABLE,
    parse_messages,
)
from eventlake.operators.quality import QualityRules
from eventlake.schemas import EVENT, PAYLOAD, POSITION_COLUMNS
from eventlake.tables import Batch, Commit, Table, Warehouse
from eventlake.tables.changes import COMMIT

# Fall back to the broker timestamp when the event time is missing or can't be parsed.
BROKER_TIME_REPAIR = {"event_time": "coalesce(event_time, kafka_timestamp)"}

_REPLAYED_COMMIT_KEY = "replayed_commit"


def replay_quarantine(
    warehouse: Warehouse,
    repairs: Mapping[str, str],
    extra_rules: Mapping[str, str] | None = None,
) -> Commit:
    """Repair quarantined messages and move those that pass validation to the silver table.

    ``repairs`` maps column names to SQL expressions for their new values. ``message_value`` is
    repaired before parsing, and typed columns after. A replay interrupted between the append and
    the quarantine cleanup is completed by the next replay.
    """
    events = warehouse.table(EVENTS_TABLE)
    quarantine = warehouse.table(QUARANTINE_TABLE)
    stream_id = f"replay of {quarantine.feed_id}"
    last_batch = Batch(stream_id, events.head().last_batches.get(stream_id, -1))
    if not quarantine.head().includes(last_batch):
        interrupted_replay = events.commits().filter(
            col("metrics")[_REPLAYED_COMMIT_KEY] == last_batch.number
        )
        _release_from_quarantine(
            quarantine, events.changes_of(interrupted_replay.first().number), last_batch
        )

    batch = Batch(stream_id, quarantine.head().number)
    repair_exprs = {name: expr(sql) for name, sql in repairs.items()}
    if invalid_columns := repair_exprs.keys() - {
        *events.schema.names,
        "message_value",
    }.difference(POSITION_COLUMNS):
        raise ValueError(f"the columns {sorted(invalid_columns)} can't be repaired")
    message_value = repair_exprs.pop("message_value", col("message_value"))
    extra_fields = [field for field in events.schema if field.name not in EVENT.names]
    parsed = parse_messages(
        quarantine.read().withColumn("message_value", message_value),
        StructType([*PAYLOAD, *extra_fields]),
    )
    rules = QualityRules([*EVENT_RULES.items(), *(extra_rules or {}).items()])
    recovered = (
        parsed.withColumns(repair_exprs)
        .filter(rules.passes_all())
        .select(*events.schema.names)
    )
    commit = events.append(recovered, batch, {_REPLAYED_COMMIT_KEY: batch.number})
    _release_from_quarantine(quarantine, events.changes_of(commit.number), batch)
    return commit


def _release_from_quarantine(
    quarantine: Table, recovered: DataFrame, batch: Batch
) -> None:
    """Remove the rows recovered by replaying ``batch``, keeping any quarantined after it."""
    positions = recovered.select(
        struct(*POSITION_COLUMNS).alias("recovered")
    ).distinct()
    is_recovered = (struct(*POSITION_COLUMNS) == col("recovered")) & (
        col(COMMIT) <= batch.number
    )
    remaining = quarantine.read(
        lambda df: df.join(positions, is_recovered, "left_anti")
    )
    quarantine.replace(remaining, batch)
