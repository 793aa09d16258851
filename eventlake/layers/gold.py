"""Gold aggregate tables, maintained by full refresh or incremental updates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from eventlake.events import is_event_type
from eventlake.functions.money import (
    SUBTOTAL_TYPE,
    sum_subtotals,
    money_sum,
    rounded,
    to_subtotal,
)
from eventlake.runtime import run_together
from eventlake.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED, POSITION_COLUMNS
from eventlake.streaming.flow import Flow
from eventlake.tables import Batch, Table, TableSpec, Warehouse


@dataclass(frozen=True)
class Rollup:
    """An aggregate table that counts events per ``by`` value and optionally sums ``amount``."""

    name: str
    comment: str
    by: str
    count_as: str
    event_type: str | None = None
    amount: str | None = None
    sum_as: str | None = None

    @property
    def spec(self) -> TableSpec:
        """The specification of the target table."""
        schema = f"{self.by} string, {self.count_as} bigint"
        if self.amount:
            schema += f", {self.sum_as} double"
        return TableSpec(
            self.name, self.comment, schema, properties={"eventlake.layer": "gold"}
        )

    def applies(self) -> Column:
        """Return a predicate matching the events included in this rollup."""
        return is_event_type(self.event_type) if self.event_type else lit(True)

    def compute(self, events: DataFrame) -> DataFrame:
        """Aggregate ``events`` without deduplicating them. Null keys form their own group."""
        sums = [money_sum(self.amount).alias(self.sum_as)] if self.amount else []
        count = F.count("*").alias(self.count_as)
        return events.filter(self.applies()).groupBy(self.by).agg(count, *sums)

    def refresh(self, warehouse: Warehouse, events: DataFrame) -> Table:
        """Atomically overwrite the target table with the aggregates of ``events``."""
        table = warehouse.table(self.spec)
        table.replace(self.compute(events))
        return table


ORDERS_BY_REGION = Rollup(
    "gold_orders_by_region",
    "Number and revenue of created orders in each region.",
    by="region",
    count_as="order_count",
    event_type=ORDER_CREATED,
    amount="total_amount",
    sum_as="total_revenue",
)
PAYMENTS_BY_METHOD = Rollup(
    "gold_payments_by_method",
    "Number and amount of authorized payments for each payment method.",
    by="payment_method",
    count_as="payment_count",
    event_type=PAYMENT_AUTHORIZED,
    amount="payment_amount",
    sum_as="total_amount",
)
EVENT_COUNTS_BY_TYPE = Rollup(
    "gold_event_counts_by_type",
    "Number of events of each type, known or not, to watch the feed.",
    by="event_type",
    count_as="event_count",
)
ROLLUPS = (ORDERS_BY_REGION, PAYMENTS_BY_METHOD, EVENT_COUNTS_BY_TYPE)

RUNNING_TOTALS = TableSpec(
    "gold_running_totals",
    "Counts and unrounded sums behind the gold aggregate tables.",
    f"table_name string, group_value string, row_count bigint, amount {SUBTOTAL_TYPE}",
)


def totals_flow(
    warehouse: Warehouse, events: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
) -> Flow:
    """Build a flow that incrementally updates the aggregate tables to match a full refresh.

    Each event is read once: a single aggregation adds each batch to the unrounded running totals
    of all rollups. Each table is then overwritten with its own totals, rounded to cents.
    """
    totals_table = warehouse.table(RUNNING_TOTALS)
    tables = {rollup: warehouse.table(rollup.spec) for rollup in rollups}

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        totals = _aggregate_totals(
            _compute_rollup_deltas(batch_df, rollups).unionByName(totals_table.read())
        )
        totals_table.replace(totals, batch)
        stored_totals = totals_table.read()
        run_together(
            warehouse.spark,
            (
                partial(
                    tables[r].replace, _select_rollup_totals(stored_totals, r), batch
                )
                for r in rollups
            ),
        )

    return Flow(
        "gold_totals",
        events.select(*source_columns(rollups)),
        totals_table,
        update_totals,
    )


def source_columns(rollups: Sequence[Rollup] = ROLLUPS) -> list[str]:
    """Return the event columns ``totals_flow`` needs; position columns are for progress logs."""
    rollup_columns = {
        name for rollup in rollups for name in (rollup.by, rollup.amount) if name
    }
    return sorted({"event_type", *POSITION_COLUMNS, *rollup_columns})


def read_stored_totals(
    warehouse: Warehouse, rollups: Sequence[Rollup] = ROLLUPS
) -> DataFrame:
    """Union the aggregate tables as ``table_name``, ``group_value``, ``row_count``, ``amount``."""
    return _union_rollups(
        {rollup: warehouse.table(rollup.spec).read() for rollup in rollups}
    )


def recompute_totals(
    events: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
) -> DataFrame:
    """Compute the expected ``read_stored_totals`` result by fully re-aggregating ``events``."""
    return _union_rollups({rollup: rollup.compute(events) for rollup in rollups})


def _union_rollups(tables: Mapping[Rollup, DataFrame]) -> DataFrame:
    def align_schema(rollup: Rollup) -> DataFrame:
        amount = col(rollup.sum_as) if rollup.amount else lit(None).cast("double")
        return tables[rollup].select(
            lit(rollup.name), rollup.by, rollup.count_as, amount
        )

    combined = reduce(DataFrame.union, map(align_schema, tables))
    return combined.toDF("table_name", "group_value", "row_count", "amount")


def _aggregate_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("table_name", "group_value").agg(
        F.sum("row_count").alias("row_count"),
        sum_subtotals(col("amount")).alias("amount"),
    )


def _compute_rollup_deltas(events: DataFrame, rollups: Sequence[Rollup]) -> DataFrame:
    """Return one delta row per event and matching rollup, in the running totals schema."""
    delta_structs = (
        struct(
            rollup.applies().alias("applies"),
            lit(rollup.name).alias("table_name"),
            col(rollup.by).alias("group_value"),
            expr(rollup.amount or "double(NULL)").alias("amount"),
        )
        for rollup in rollups
    )
    return (
        events.select(inline(array(*delta_structs)))
        .filter("applies")
        .withColumns({"row_count": lit(1), "amount": to_subtotal("amount")})
        .drop("applies")
    )


def _select_rollup_totals(totals: DataFrame, rollup: Rollup) -> DataFrame:
    sums = [rounded(col("amount")).alias(rollup.sum_as)] if rollup.amount else []
    return totals.filter(col("table_name") == rollup.name).select(
        col("group_value").alias(rollup.by),
        col("row_count").alias(rollup.count_as),
        *sums,
    )
