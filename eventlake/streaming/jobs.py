"""Registry of optional streaming jobs that the pipeline can run alongside the gold tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from eventlake.analytics import sketches
from eventlake.layers.history import PAYMENT_HISTORY
from eventlake.streaming import cutoff, hot_keys, matching, resends, unpaid, windows
from eventlake.streaming.flow import Flow
from eventlake.tables import TableSpec, Warehouse


class LiveJob(NamedTuple):
    """A flow factory for an event or raw message stream, and its output tables (target last)."""

    flow: Callable[[Warehouse, DataFrame], Flow]
    tables: tuple[TableSpec, ...]
    reads_raw: bool = False


LIVE_JOBS = {
    "hot_keys": LiveJob(hot_keys.hot_keys_flow, (hot_keys.KEY_SKETCHES,)),
    "hourly_counts": LiveJob(
        windows.hourly_counts_flow, (windows.HOURLY_EVENT_COUNTS,)
    ),
    "late_cutoff": LiveJob(
        cutoff.cutoff_flow, (cutoff.OPEN_HOURS, cutoff.LATE_EVENTS, cutoff.CLOSED_HOURS)
    ),
    "order_payment_match": LiveJob(
        matching.match_flow, (matching.WAITING_EVENTS, matching.MATCHES)
    ),
    "order_sketches": LiveJob(
        sketches.order_sketches_flow, (sketches.DAILY_ORDER_SKETCHES,)
    ),
    "payment_history": LiveJob(PAYMENT_HISTORY.flow, (PAYMENT_HISTORY.spec,)),
    "sliding_revenue": LiveJob(
        windows.sliding_revenue_flow, (windows.SLIDING_REVENUE,)
    ),
    "unique_messages": LiveJob(
        resends.unique_messages_flow, (resends.UNIQUE_MESSAGES,), reads_raw=True
    ),
    "unpaid_alerts": LiveJob(
        unpaid.unpaid_alerts_flow, (unpaid.PAYMENT_WATCH, unpaid.UNPAID_ALERTS)
    ),
}
