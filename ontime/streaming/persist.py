"""Table-writer stream: scored messages in, keyed table of the latest score per flight out.

Per micro-batch: decode the scored messages, set aside the invalid ones,
keep the latest message per key within the batch, and write it as the
batch's folder of the keyed table.  Readers resolve the latest row per key
across batches (greatest ts, then offset, then partition), so re-delivered
or replayed messages leave the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from ontime.functions.messages import SCORED_MESSAGE, VALID, decode_messages
from ontime.operators.latest import latest_per_key
from ontime.operators.partitioning import spread
from ontime.schemas import MESSAGE_ORDER, SCORED_COLUMNS
from ontime.sources.keyed_table import KeyedTable
from ontime.streaming.common import Trigger, UNTIL_CAUGHT_UP, batch_folder, start


def start_persisting(messages: DataFrame, table: KeyedTable, rejects_path: str,
                     trigger: Trigger = UNTIL_CAUGHT_UP, checkpoint: str | None = None,
                     compact_every: int | None = None) -> StreamingQuery:
    """Start the table writer; its checkpoint lives with the table unless given.

    With ``compact_every`` the table is compacted after every that many
    micro-batches, folding the batches already committed; readers then
    resolve only the batches written since.  Each compaction rewrites the
    table, so choose the cadence by table size.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch), SCORED_MESSAGE).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = decoded.where(F.col(VALID)).select(*SCORED_COLUMNS, *MESSAGE_ORDER)
            latest = latest_per_key(valid, "_id", MESSAGE_ORDER, [*SCORED_COLUMNS, *MESSAGE_ORDER])
            stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            table.write_batch(latest, batch_id, stream or "0")
            if compact_every and (int(batch_id) + 1) % int(compact_every) == 0:
                table.compact()
            (decoded.where(~F.col(VALID)).select("partition", "offset", "ts", "value")
             .write.mode("overwrite").parquet(batch_folder(rejects_path, batch_id)))
        finally:
            decoded.unpersist()

    return start(messages, each_batch, checkpoint or table.checkpoint, trigger)
