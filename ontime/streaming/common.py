"""Triggers and running helpers shared by the stream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every ``interval`` (continuous service) or until caught up."""

    interval: str | None = None

    @property
    def until_caught_up(self) -> bool:
        """True for a run that processes what is there and stops."""
        return self.interval is None

    def options(self) -> dict:
        if self.interval:
            return {"processingTime": self.interval}
        return {"availableNow": True}


EVERY_TWO_SECONDS = Trigger("2 seconds")
UNTIL_CAUGHT_UP = Trigger(None)


def start(stream: DataFrame, each_batch, checkpoint: str, trigger: Trigger, name: str | None = None
          ) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint).trigger(**trigger.options()))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id)}"
