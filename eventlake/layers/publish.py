"""Producer that serializes pending events as keyed JSON messages and publishes them to topics."""

from collections.abc import Mapping
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, struct, to_json

from eventlake.schemas import TOPIC_BY_EVENT_TYPE
from eventlake.sources.folders import JSON_TIME_OPTIONS


class Destination(Protocol):
    """A message sink: either a broker or a folder that emulates one."""

    def send(self, messages: DataFrame) -> None:
        """Send rows of ``topic``, ``key`` and ``value`` in a single write."""


def encode_events(events_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize the pending events of each type into ``topic``, ``key`` and ``value`` rows.

    The value is JSON containing the event type and the row's columns. The key is the order ID, so
    an order's events are routed to the same partition.
    """

    def encode(event_type: str, events: DataFrame) -> DataFrame:
        payload = struct(lit(event_type).alias("event_type"), "*")
        return events.select(
            lit(TOPIC_BY_EVENT_TYPE[event_type]).alias("topic"),
            col("order_id").alias("key"),
            to_json(payload, JSON_TIME_OPTIONS).alias("value"),
        )

    return reduce(DataFrame.union, (encode(*entry) for entry in events_by_type.items()))


def publish(events_by_type: Mapping[str, DataFrame], destination: Destination) -> int:
    """Send all pending events in one write and return the count. Skip the write if none exist."""
    if all(events.isEmpty() for events in events_by_type.values()):
        return 0
    observation = Observation()
    destination.send(
        encode_events(events_by_type).observe(observation, count("*").alias("messages"))
    )
    return observation.get["messages"]
