"""Silver layer: parse raw messages once into typed columns and apply named data quality rules."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from eventlake.events import is_event_type
from eventlake.functions.instants import parse_timestamp
from eventlake.operators.json_objects import with_json_object
from eventlake.operators.quality import QualityRules
from eventlake.runtime import cached
from eventlake.schemas import (
    EVENT,
    ORDER_CREATED,
    PAYLOAD,
    POSITION_COLUMNS,
    RAW_MESSAGE,
    TEXT,
    extend_schema,
)
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Commit, Table, TableSpec, Warehouse

EVENTS_TABLE = TableSpec(
    "silver_order_events",
    "Order and payment events with typed columns, one row per raw message that passes the rules.",
    EVENT,
    sort_by=("event_type",),
    properties={"eventlake.layer": "silver"},
)
QUARANTINE_TABLE = TableSpec(
    "silver_quarantine",
    "Raw messages that the quality rules dropped, with the names of the rules they failed.",
    extend_schema(RAW_MESSAGE, failed_rules=ArrayType(TEXT)),
    properties={"eventlake.layer": "silver"},
)

EVENT_RULES = {
    "valid_event_type": "event_type IS NOT NULL",
    "valid_event_time": "event_time IS NOT NULL",
}

# Payload fields that are renamed in the silver table.
FIELD_TO_COLUMN = {"amount": "payment_amount", "method": "payment_method"}


def parse_messages(
    raw_df: DataFrame, payload_schema: StructType = PAYLOAD
) -> DataFrame:
    """Add a typed column for each field in ``payload_schema``. No rows are dropped."""
    columns = {
        FIELD_TO_COLUMN.get(name, name): col("_payload")[name]
        for name in payload_schema.names
    }
    columns["event_time"] = parse_timestamp(columns["event_time"])
    event = struct(*(column.alias(name) for name, column in columns.items()))
    # Use a generator to block predicate pushdown. With a plain projection, Spark would push
    # filters down and re-parse the payload for every predicate on a typed column.
    parsed_df = with_json_object(raw_df, "_payload", "message_value", payload_schema)
    return parsed_df.select(*raw_df.columns, inline(array(event)))


def parse_valid_events(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return messages that pass the standard rules, parsing only ``columns`` and rule inputs."""
    required_columns = {"event_type", "event_time", *columns}
    payload_schema = StructType(
        [f for f in PAYLOAD if FIELD_TO_COLUMN.get(f.name, f.name) in required_columns]
    )
    return parse_messages(raw_df, payload_schema).filter(
        QualityRules(EVENT_RULES).passes_all()
    )


def append_valid_rows(
    table: Table, df: DataFrame, rules: QualityRules, batch: Batch | None = None
) -> Commit:
    """Append rows that pass ``rules``, counting failures for the commit metrics in one pass."""
    observation = Observation()
    valid_df = df.observe(observation, *rules.counts()).filter(rules.passes_all())
    output_columns = [name for name in df.columns if name in table.schema.names]
    return table.append(valid_df.select(*output_columns), batch, observation)


def parse_flow(
    warehouse: Warehouse,
    raw_df: DataFrame,
    *,
    extra_fields: str = "",
    extra_rules: Mapping[str, str] | None = None,
    quarantine: bool = False,
    rebalance: bool = True,
) -> Flow:
    """Build the flow that parses a stream of raw messages into the silver table.

    ``extra_fields`` declares additional payload fields as DDL. They become new columns, which are
    null for existing rows. ``quarantine`` writes rejected messages to the quarantine table.
    ``rebalance`` shuffles each batch into even partitions to balance parsing work and file sizes.
    """
    new_fields = list(StructType.fromDDL(extra_fields)) if extra_fields else []
    if conflicts := {f.name.lower() for f in new_fields} & {
        *EVENT.names,
        *PAYLOAD.names,
        *raw_df.columns,
    }:
        raise ValueError(f"the extra fields {sorted(conflicts)} are declared already")
    events = warehouse.table(
        replace(EVENTS_TABLE, columns=StructType([*EVENT, *new_fields]))
    )
    quarantine_table = warehouse.table(QUARANTINE_TABLE) if quarantine else None
    rules = QualityRules([*EVENT_RULES.items(), *(extra_rules or {}).items()])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        input_df = batch_df.hint("rebalance") if rebalance else batch_df
        parsed_df = parse_messages(input_df, StructType([*PAYLOAD, *new_fields]))
        if quarantine_table is None:
            append_valid_rows(events, parsed_df.drop("message_value"), rules, batch)
            return
        # Parse once for both tables, and cache the raw text only for rejected messages.
        quarantine_record = struct(
            *RAW_MESSAGE.names, rules.failed_names().alias("failed_rules")
        )
        parsed_df = parsed_df.withColumn(
            "_entry", when(~rules.passes_all(), quarantine_record)
        )
        with cached(parsed_df.drop("message_value")) as cached_df:
            append_valid_rows(events, cached_df, rules, batch)
            quarantine_table.append(
                cached_df.filter("_entry IS NOT NULL").select("_entry.*"), batch
            )

    return Flow("silver", raw_df, events, write_batch)


def get_rule_counts(
    events: Table, rule_names: tuple[str, ...] = tuple(EVENT_RULES)
) -> DataFrame:
    """Return pass and fail counts for each rule across all commits of the silver table."""
    totals = []
    for name in rule_names:
        failed = try_element_at("metrics", lit(f"failed_{name}"))
        passed = try_element_at("metrics", lit("input_rows")) - failed
        totals.append(
            struct(
                lit(name).alias("rule_name"),
                zeroifnull(F.sum(passed)).alias("passed_records"),
                zeroifnull(F.sum(failed)).alias("failed_records"),
            )
        )
    return events.commits().agg(array(*totals).alias("rules")).select(inline("rules"))


def order_lines(events: DataFrame) -> DataFrame:
    """Explode order creation events into one row per line item, with 1-based positions."""
    passthrough_columns = [*POSITION_COLUMNS, "order_id", "event_time"]
    return (
        events.filter(is_event_type(ORDER_CREATED))
        .select(*passthrough_columns, posexplode("items").alias("index", "item"))
        .select(
            *passthrough_columns, (col("index") + 1).alias("item_position"), "item.*"
        )
    )
