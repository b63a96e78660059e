"""Message topics: a Kafka topic, or a folder of Parquet message files.

Messages have the columns partition, offset, ts and value (the JSON text).

* Kafka: read with ``readStream.format("kafka")`` from the earliest offset;
  written with ``write.format("kafka")``.  Needs the Kafka connector on the
  classpath.
* Folder: a directory of Parquet files with the message columns, in
  sub-folders of one publish or one micro-batch each (``chunk=<name>``).
  Streams read it with the file source, which remembers the files it has
  consumed in its checkpoint and so resumes where it stopped; a micro-batch
  has a sub-folder of its own, so a replayed batch publishes nothing twice.  A single Parquet file (for example an exported topic
  table) can be read as a topic by naming its folder and a file pattern.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.schemas import MESSAGE
from ontime.sources import fs


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` (+ optional ``pattern``) for a folder topic; ``kafka`` holds the
    Kafka options (``kafka.bootstrap.servers``, ``subscribe``/``topic``) for a
    Kafka topic.
    """

    path: str | None = None
    pattern: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    partitions: int = 3

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def stored_topic(spark: SparkSession, folder: str, name: str) -> Topic:
    """A stored topic table ``<folder>/<name>.parquet`` as a folder topic.

    The table may be one Parquet file (read through a file pattern on its
    folder) or a directory of part files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return Topic(path=path)
    return Topic(path=folder, pattern=f"{name}.parquet")


def topic_at(spark: SparkSession, path: str) -> Topic:
    """The topic at ``path``: a folder of message files, one Parquet file of messages, or ``kafka://host:port,host:port/name``."""
    if path.startswith("kafka://"):
        servers, _, name = path.removeprefix("kafka://").rpartition("/")
        return Topic(kafka={"kafka.bootstrap.servers": servers, "subscribe": name})
    path = path.rstrip("/")
    if fs.exists(spark, path) and not fs.is_dir(spark, path):
        folder, _, name = path.rpartition("/")
        return Topic(path=folder or ".", pattern=name)
    return Topic(path=path)


def read_topic_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of messages, from the earliest one."""
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**topic.kafka).option("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(
            F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"),
            F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", str(not topic.pattern).lower())
    if topic.pattern:
        reader = reader.option("pathGlobFilter", topic.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path).select(*[f.name for f in MESSAGE.fields])


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything currently on the topic, as a batch DataFrame."""
    if topic.is_kafka:
        return (spark.read.format("kafka").options(**topic.kafka)
                .option("startingOffsets", "earliest").load()
                .select(F.col("partition").cast("int").alias("partition"),
                        F.col("offset").cast("long").alias("offset"),
                        F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value")))
    if not fs.exists(spark, topic.path):
        return spark.createDataFrame([], MESSAGE)
    reader = spark.read.schema(MESSAGE).option("recursiveFileLookup", str(not topic.pattern).lower())
    if topic.pattern:
        reader = reader.option("pathGlobFilter", topic.pattern)
    return reader.parquet(topic.path).select(*[f.name for f in MESSAGE.fields])


def _kafka_sink_options(topic: Topic) -> dict[str, str]:
    opts = dict(topic.kafka)
    if "subscribe" in opts and "topic" not in opts:
        opts["topic"] = opts.pop("subscribe")
    return opts


def write_messages(messages: DataFrame, topic: Topic, chunk: str) -> None:
    """Write positioned messages (partition, offset, ts, value) as one chunk of the topic.

    A chunk appears whole, by one rename, and one that is there already stays
    as it is, so a retried batch reaches stream readers once.  On Kafka only
    the value is sent; the broker assigns positions.
    """
    if topic.is_kafka:
        messages.select("value").write.format("kafka").options(**_kafka_sink_options(topic)).save()
        return
    spark, root = messages.sparkSession, topic.path.rstrip("/")
    if fs.exists(spark, f"{root}/chunk={chunk}"):
        return
    writing = f"{root}/_writing/{uuid.uuid4().hex}"  # readers skip names that begin with _
    messages.select(*[f.name for f in MESSAGE.fields]).write.parquet(writing)
    fs.rename(spark, writing, f"{root}/chunk={chunk}")


def publish_values(values: DataFrame, topic: Topic, value: Column | str = "value") -> str:
    """Publish one message per row of ``values`` (a JSON text column) as a new chunk.

    Positions: partition is spread over ``topic.partitions`` by the task that
    writes the row, offset is unique and increasing within a task, ts is the
    publish time.
    """
    chunk = f"publish-{uuid.uuid4().hex[:12]}"
    col = F.col(value) if isinstance(value, str) else value
    messages = values.select(
        F.pmod(F.spark_partition_id(), F.lit(topic.partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("ts"),
        col.cast("string").alias("value"))
    write_messages(messages, topic, chunk)
    return chunk


def publish_lines(lines: DataFrame, topic: Topic) -> str:
    """Publish each line (file_name, line_no, line), unchanged, as one message.

    All lines of a file go to one partition of the topic, with offsets in the
    order of the file.  Positions are worked out from the number of lines per
    file, so a large file is still written by many tasks.
    """
    partition = F.pmod(F.xxhash64("file_name"), F.lit(topic.partitions)).cast("int")
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("lines")).withColumn("partition", partition)
    earlier = Window.partitionBy("partition").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", "partition", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    if topic.is_kafka:  # the broker keeps messages of one key in the order they are sent
        ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        (ordered.select(F.col("file_name").alias("key"), F.col("line").alias("value"))
         .write.format("kafka").options(**_kafka_sink_options(topic)).save())
        return ""
    chunk = f"publish-{uuid.uuid4().hex[:12]}"
    write_messages(lines.join(files, "file_name").select(
        "partition", (F.col("before") + F.col("line_no") - 1).alias("offset"), F.current_timestamp().alias("ts"),
        F.col("line").alias("value")), topic, chunk)
    return chunk


def batch_publisher(topic: Topic):
    """A function that publishes the positioned messages of a stream's micro-batches, given each batch's number.

    Chunks are named after the stream, which its checkpoint identifies.  A
    stream that starts again with a new checkpoint reads everything again; it
    leaves out the positions that earlier streams have published here.
    """
    earlier: list[list[str]] = []

    def publish(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        stream = f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 0}-"
        if not topic.is_kafka:
            if not earlier:  # listed once: streams that ended write nothing new
                root = topic.path.rstrip("/")
                earlier.append([f"{root}/{name}" for name in fs.list_dirs(spark, root)
                                if name.startswith("chunk=stream-") and not name.startswith(f"chunk={stream}")])
            if earlier[0]:
                first, last = messages.agg(F.min("offset"), F.max("offset")).first()
                published = spark.read.schema(MESSAGE).parquet(*earlier[0]).where(F.col("offset").between(first, last))
                messages = messages.join(published.select("partition", "offset"), ["partition", "offset"], "left_anti")
        write_messages(messages, topic, f"{stream}{int(batch_id):012d}")

    return publish


def start_publishing(records: DataFrame, topic: Topic, checkpoint: str, trigger_options: dict | None = None):
    """Publish each record of a stream as one JSON message, at its position (partition, offset, ts).

    The position is left out of the JSON, and so are nulls.
    """
    position = ("partition", "offset", "ts")
    payload = [c for c in records.columns if c not in position]
    publish = batch_publisher(topic)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(*position, F.to_json(F.struct(*payload)).alias("value")), batch_id)

    return (records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger_options or {"availableNow": True})).start())
