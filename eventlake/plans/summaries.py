"""Row counts and totals of the pipeline's stored tables, used to validate a run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from eventlake.layers import gold
from eventlake.layers.bronze import RAW_TABLE
from eventlake.layers.history import STATUS_HISTORY, is_open
from eventlake.layers.silver import EVENTS_TABLE
from eventlake.plans.pipeline import TABLES
from eventlake.tables import Warehouse
from eventlake.tables.catalog import quoted

_RESULT_NAME_BY_TABLE = {
    gold.ORDERS_BY_REGION.name: "orders",
    gold.PAYMENTS_BY_METHOD.name: "payments",
    gold.EVENT_COUNTS_BY_TYPE.name: "event_counts",
}


def layer_totals(warehouse: Warehouse) -> DataFrame:
    """Summarize the current tables as ``result``, ``label``, ``row_count`` and ``amount``.

    ``bronze`` and ``silver`` are labelled by topic; ``orders``, ``payments`` and ``event_counts``
    by grouping key. ``current_status`` counts open versions by status; ``history`` counts all
    versions.
    """
    history_df = warehouse.table(STATUS_HISTORY.spec).read()
    counts_by_result = {
        "bronze": warehouse.table(RAW_TABLE).read().groupBy("topic").count(),
        "silver": warehouse.table(EVENTS_TABLE).read().groupBy("topic").count(),
        "current_status": history_df.filter(is_open()).groupBy("new_status").count(),
        "history": history_df.agg(lit(None), count("*")),
    }
    gold_df = gold.read_stored_totals(warehouse).replace(
        _RESULT_NAME_BY_TABLE, subset="table_name"
    )
    count_dfs = (
        df.select(lit(name), "*", lit(None)) for name, df in counts_by_result.items()
    )
    summary_df = reduce(DataFrame.union, count_dfs, gold_df)
    return summary_df.toDF("result", "label", "row_count", "amount")


def partition_totals(warehouse: Warehouse) -> DataFrame:
    """Count each layer's rows per Kafka partition to detect lost or duplicated batches."""
    partition_keys = ["topic", "partition"]
    bronze_grouped, silver_grouped, history_grouped = (
        warehouse.table(spec).read().groupBy(partition_keys)
        for spec in (RAW_TABLE, EVENTS_TABLE, STATUS_HISTORY.spec)
    )
    row_count = count("*")
    return (
        bronze_grouped.agg(
            row_count.alias("bronze_rows"), F.max("offset").alias("last_offset")
        )
        .join(
            silver_grouped.agg(row_count.alias("silver_rows")), partition_keys, "left"
        )
        .join(
            history_grouped.agg(
                row_count.alias("history_rows"), count_if(is_open()).alias("open_rows")
            ),
            partition_keys,
            "left",
        )
        .fillna(0, ["silver_rows", "history_rows", "open_rows"])
    )


def catalog_counts(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count``, read through the catalog by fully qualified name."""
    count_dfs = (
        warehouse.spark.table(quoted(warehouse.database, spec.name)).agg(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in TABLES
    )
    return reduce(DataFrame.union, count_dfs)


def refresh_report(warehouse: Warehouse, was_reset: Mapping[str, bool]) -> DataFrame:
    """Return each table's row count after a full refresh and whether it was reset."""
    count_dfs = (
        warehouse.table(spec)
        .read()
        .agg(lit(spec.name), lit(was_reset[spec.name]), count("*"))
        for spec in TABLES
    )
    return reduce(DataFrame.union, count_dfs).toDF(
        "table_name", "was_reset", "row_count"
    )
