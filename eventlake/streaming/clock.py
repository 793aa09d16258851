"""Track a stream's broker time: the maximum Kafka record timestamp read so far.

Producer clocks can run ahead or jump back by years, so event time is not a reliable current time.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros

from eventlake.tables import Batch, Table


class ClockTick(NamedTuple):
    """Broker time before and after a micro-batch; None until a record has been read."""

    previous_micros: int | None
    now_micros: int | None

    @classmethod
    def last(cls, table: Table) -> Self:
        """Load the tick from the metrics of the latest commit to ``table``."""
        metrics = table.head().metrics
        return cls(*(metrics.get(name) for name in cls._fields))

    @classmethod
    def of(cls, table: Table, batch_df: DataFrame, batch: Batch) -> Self:
        """Compute the table's next tick from ``batch_df``; on replay, return the stored tick."""
        last_tick = cls.last(table)
        if table.head().includes(batch):
            return last_tick
        max_micros = greatest(
            unix_micros(F.max("kafka_timestamp")), lit(last_tick.now_micros)
        )
        return cls(last_tick.now_micros, batch_df.agg(max_micros).first()[0])

    def metrics(self) -> dict[str, int | None]:
        """Return the tick as commit metrics for the next batch to resume from."""
        return self._asdict()

    def previous(self) -> Column:
        """Return the broker time before the batch as a timestamp column."""
        return timestamp_micros(lit(self.previous_micros).cast("long"))

    def now(self) -> Column:
        """Return the broker time after the batch as a timestamp column."""
        return timestamp_micros(lit(self.now_micros).cast("long"))
