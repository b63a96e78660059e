"""A keyed table of flight records on plain Parquet: one visible row per key.

Layout under the table's root folder::

    versions/v=<n>-<id>/              snapshots, one row per key
    batches/after=<n>/<stream>-<id>/  rows that a stream wrote while version n was the newest
    _checkpoint/                      the checkpoint of the stream that feeds the table

Every stored row keeps the position of the message it came from (ts, offset,
partition); rows loaded in bulk have none and count as older than any
message.  Readers take the newest snapshot and the batches written since the
last few versions, and keep per key the row with the greatest position.  Some of
these batches are in the snapshot already; reading them again changes nothing.
So streams, compactions and readers can overlap, and a stream can restart
with a new checkpoint.  Bulk writes (``save``, ``upsert``) run one at a time.

Resolution touches only the keys the newer rows mention: the latest row per
key of the new rows is one ``max_by`` aggregate, and the snapshot is split
by a semi and an anti join on those keys, broadcast when their count is
known to be small.  Every write is an ordinary Spark Parquet write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ontime.operators.latest import latest_per_key, merge_by_order, replace_keys
from ontime.schemas import MESSAGE, MESSAGE_ORDER, SCORED
from ontime.sources import fs

# The folders of a clustered table are named by a copy of the column, which keeps its own values in the files.
_FOLDER = "_folder"

# Readers look for batches written since this many versions before the newest.  A batch that was complete one version
# after it began may be missing from the next one, which was already being written, but not from those that follow.
KEPT_VERSIONS = 2

# Bytes a key takes in a broadcast hash table, for the size check before broadcasting keys.
_KEY_BYTES = 96


def _broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        return max(int(value), 0)
    except ValueError:
        units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
        v = value.strip().lower().rstrip("b")
        return int(float(v[:-1]) * units[v[-1]]) if v and v[-1] in units else 0


class KeyedTable:
    """A Parquet table with one visible row per key; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType = SCORED,
                 key: str = "_id", order: Sequence[str] = MESSAGE_ORDER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = tuple(order)
        self.columns = [f.name for f in schema.fields]
        order_fields = {f.name: f for f in MESSAGE.fields}
        self.stored_schema = StructType(list(schema.fields) + [order_fields[c] for c in self.order])
        self.stored = self.columns + list(self.order)

    # ------------------------------------------------------------ layout

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _folders(self) -> list[str]:
        """Names of the snapshot folders, oldest first."""
        return fs.list_dirs(self.spark, f"{self.root}/versions")

    def _complete(self, folder: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/{folder}/_SUCCESS")

    def _newest(self) -> tuple[int, str | None]:
        """Number and folder of the newest complete version."""
        for name in reversed(self._folders()):
            if self._complete(f"versions/{name}"):
                return int(name[2:10]), name
        return 0, None

    def versions(self) -> list[int]:
        """Complete snapshot versions, oldest first."""
        return [int(name[2:10]) for name in self._folders() if self._complete(f"versions/{name}")]

    def batch_ids(self) -> list[str]:
        """Complete batches that the newest version may lack."""
        oldest = self._newest()[0] - KEPT_VERSIONS
        found = []
        for after in fs.list_dirs(self.spark, f"{self.root}/batches"):
            if int(after[6:]) >= oldest:
                found += [f"{after}/{name}" for name in fs.list_dirs(self.spark, f"{self.root}/batches/{after}")]
        return [name for name in found if self._complete(f"batches/{name}")]

    # ------------------------------------------------------------ reading

    def _view(self) -> DataFrame | None:
        """Stored rows (with positions) of the visible table, one per key."""
        while True:
            version, folder = self._newest()
            batches = self.batch_ids()
            if self._newest()[0] == version:  # else the batches were listed for a later version
                break
        read = self.spark.read.schema(self.stored_schema).parquet
        snap = read(f"{self.root}/versions/{folder}") if folder else None
        if not batches:
            return snap
        latest = latest_per_key(read(*(f"{self.root}/batches/{b}" for b in batches)), self.key, self.order, self.stored)
        return latest if snap is None else merge_by_order(snap, latest, self.key, self.order, self.columns)

    def read(self) -> DataFrame:
        """The visible table: one row per key."""
        view = self._view()
        if view is None:
            return self.spark.createDataFrame([], self.schema)
        return view.select(*self.columns)

    def read_version(self, n: int) -> DataFrame:
        """One snapshot version as written (one row per key)."""
        folder = next(name for name in self._folders() if int(name[2:10]) == n)
        return self.spark.read.schema(self.stored_schema).parquet(f"{self.root}/versions/{folder}").select(*self.columns)

    # ------------------------------------------------------------ writing

    def _with_order(self, rows: DataFrame) -> DataFrame:
        """``rows`` in stored form; missing position columns are null (older than any message)."""
        types = {f.name: f.dataType for f in self.stored_schema.fields}
        return rows.select(*self.columns, *[
            F.col(c) if c in rows.columns else F.lit(None).cast(types[c]).alias(c) for c in self.order])

    def write_version(self, rows: DataFrame) -> int:
        """Write ``rows`` (already one per key) as the next version."""
        version = self._newest()[0] + 1
        self._with_order(rows).write.parquet(f"{self.root}/versions/v={version:08d}-{uuid.uuid4().hex[:12]}")
        return version

    def _stage(self, latest: DataFrame) -> tuple[DataFrame, int, str]:
        """Write ``latest`` to a staging folder; return it read back, its row count and the folder."""
        counted = Observation(f"staged-{uuid.uuid4().hex[:8]}")
        staging = f"{self.root}/_staging/{uuid.uuid4().hex[:12]}"
        latest.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(staging)
        return self.spark.read.schema(self.stored_schema).parquet(staging), counted.get["n"], staging

    def _small(self, rows: int) -> bool:
        return rows * _KEY_BYTES <= _broadcast_limit(self.spark)

    def save(self, rows: DataFrame, order: Sequence[str] | None = None) -> int:
        """Bulk-write ``rows`` as a new version; they replace the bulk-written rows of their keys.

        ``order`` names the columns that rank rows of one key within ``rows``
        (for example a source position; by default the row's own values,
        which is at least deterministic).  Rows that came as messages stay.
        """
        order = list(order) if order else [c for c in self.columns if c != self.key]
        extra = [c for c in order if c not in self.columns]
        latest = self._with_order(latest_per_key(rows.select(*self.columns, *extra), self.key, order, self.columns))
        base = self._view()
        if base is None:
            # A new table: the resolved rows are the first version, written once.
            return self.write_version(latest)
        messages = base.where(F.col(self.order[0]).isNotNull()).select(self.key)
        staged, n, staging = self._stage(latest.join(messages, self.key, "left_anti"))
        version = self.write_version(replace_keys(base, staged, self.key, self.stored, broadcast_keys=self._small(n)))
        fs.delete(self.spark, staging)
        return version

    def upsert(self, updates: DataFrame, base: DataFrame | None = None) -> int:
        """Merge positioned updates (with ts, offset, partition) into the table; return the new version.

        ``base``, if given, is the starting point of a new table; its rows
        count as older than every update unless they carry positions.
        """
        latest = latest_per_key(updates.select(*self.stored), self.key, self.order, self.stored)
        base = self._view() if base is None else self._with_order(base)
        if base is None:
            # A new table: the resolved updates are the first version, written once.
            return self.write_version(latest)
        staged, n, staging = self._stage(latest)
        version = self.write_version(merge_by_order(base, staged, self.key, self.order, self.columns, broadcast_keys=self._small(n)))
        fs.delete(self.spark, staging)
        return version

    def write_batch(self, rows: DataFrame, batch_id: int, stream: str = "0") -> None:
        """Write one micro-batch of positioned rows of the stream with this id.

        A batch that is complete already stays as it is.  If several versions
        were written meanwhile, their readers no longer look where this batch
        began, so it is written again after the newest.
        """
        while True:
            version = self._newest()[0]
            path = f"{self.root}/batches/after={version:08d}/{stream}-{int(batch_id):012d}"
            if not fs.exists(self.spark, f"{path}/_SUCCESS"):
                rows.select(*self.stored).write.mode("overwrite").parquet(path)
            if self._newest()[0] < version + KEPT_VERSIONS:
                return

    def compact(self) -> int:
        """Fold the complete stream batches into a new snapshot; returns its version.

        Safe while the stream and readers go on.  With nothing to fold, the
        current version stays.
        """
        version, folder = self._newest()
        if folder and not self.batch_ids():
            return version
        view = self._view()
        return self.write_version(self.read() if view is None else view)


def cluster_table(df: DataFrame, path: str, by: str = "origin", key: str = "_id") -> str:
    """Write ``df`` grouped into one folder per ``by`` value, sorted by ``key`` inside.

    A filter on ``by`` then reads only that value's folder (partition
    pruning), standing in for a secondary index.  Rows are range-partitioned
    on (by, key) rather than hashed on ``by`` alone, so an airport holding a
    large share of the rows is split over several tasks and files instead of
    landing in one.
    """
    (df.withColumn(_FOLDER, F.col(by)).repartitionByRange(F.col(by), F.col(key))
     .sortWithinPartitions(_FOLDER, key)  # the order that the writer needs; with another one it would sort again, by folder only
     .write.mode("errorifexists").partitionBy(_FOLDER).parquet(path))
    return path


def scan_clustered(spark: SparkSession, path: str, schema: StructType = SCORED, value: str | None = None,
                   by: str = "origin") -> DataFrame:
    """Read a table written by ``cluster_table`` with its declared schema and column order.

    With ``value``, only the rows of that ``by`` value, from its folder alone.
    """
    rows = spark.read.schema(StructType([*schema.fields, StructField(_FOLDER, StringType())])).parquet(path)
    if value:  # an empty value shares its folder with null
        rows = rows.where((F.col(_FOLDER) == value) & (F.col(by) == value))
    elif value is not None:
        rows = rows.where(F.col(_FOLDER).isNull() & (F.col(by) == value))
    return rows.select(*[f.name for f in schema.fields])
