"""Load a stream of sale messages into a table that holds each sale once.

Brokers deliver at least once, and a copy may arrive days after the first delivery, so no window
of remembered keys is long enough. The table itself is the memory. Copies of an event have equal
bytes, so they have the same event date: a batch is compared with the ids stored for its own
dates only, and other partitions are never opened. The ids of a batch are the smaller side, which
Spark sends to the stored ones.

A batch writes to partitions named after it (``load``). If it is run again after a failure, it
leaves its own earlier output out of the comparison and replaces it. So neither the cut into
batches, nor the order of arrival, nor a restart changes the rows. One stream at a time may load
a table.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import new_work_dir
from tidemark.sources.catalog import create_table
from tidemark.streaming.messages import SALES_TOPIC, read_messages, sale_events, single_file_glob

EVENTS_SCHEMA = ("message_key binary, product_name string, amount double, event_time timestamp, event_id binary, "
                 "event_date date, load string")
REJECTED_SCHEMA = "topic string, partition int, offset bigint, reason string, value binary, load string"
EVENT_COLUMNS = ["message_key", "product_name", "amount", "event_time", "event_date"]


def event_id() -> Column:
    """SHA-256 of what makes a message an event: its key and value, or its place in the log if it
    has no key. The key's length keeps it apart from the value."""
    text = lambda *parts: F.concat_ws(":", *parts).cast("binary")
    keyed = F.concat(text(F.lit("key"), F.length("key"), F.lit("")), F.col("key"), F.col("value"))
    return F.unhex(F.sha2(F.when(F.col("key").isNotNull(), keyed).otherwise(text(F.lit("at"), "topic", "partition", "offset")), 256))


class EventTable:
    """Events under ``location/events``, partitioned by date, and rejected messages beside them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def events(self) -> DataFrame:
        """One row for each event."""
        return self._stored("events", EVENTS_SCHEMA).select(*EVENT_COLUMNS)

    def rejected(self) -> DataFrame:
        """Messages that are no event, with the reason; those without a JSON object, a product or a time."""
        return self._stored("rejected", REJECTED_SCHEMA).drop("load")

    def register(self, table: str) -> None:
        """Declare the events as the catalog table ``table``, with the dates loaded so far."""
        schema = self._stored("events", EVENTS_SCHEMA).schema
        create_table(self.spark, table, schema, location=f"{self.location}/events", partitioned_by=["event_date", "load"],
                     comments={"event_id": "hash of the message key and value", "load": "batch that wrote the row"})
        self.spark.catalog.recoverPartitions(table)

    def load(self, messages: DataFrame, checkpoint: str, topic: str = SALES_TOPIC, available_now: bool = True,
             processing_time: str | None = None) -> StreamingQuery:
        """Load a stream of broker messages.

        The checkpoint is required: a restart goes on where it stopped. With ``available_now`` the
        call returns once all present messages are loaded."""
        if not checkpoint:
            raise ValueError("a checkpoint location is required")
        for name, schema, parts in (("events", EVENTS_SCHEMA, ["event_date", "load"]), ("rejected", REJECTED_SCHEMA, ["load"])):
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(f"{self.location}/{name}")

        def write(batch: DataFrame, number: int) -> None:
            # The stream's own id: another checkpoint over the same table numbers its batches anew.
            stream = json.loads(self.spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
            self.write_batch(batch, f"{stream}-{number:012d}")

        writer = messages.where(F.col("topic") == topic).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def write_batch(self, batch: DataFrame, load: str) -> None:
        """Add the events of ``batch`` that the table does not have. ``load`` names the batch."""
        decoded = sale_events(batch.withColumn("event_id", event_id()), carry=["key", "value", "event_id"])
        reason = (F.when(~F.col("valid_json"), "no JSON object").when(F.col("product_name").isNull(), "no product")
                  .when(F.col("event_time").isNull(), "no time"))
        decoded = decoded.withColumn("reason", reason).withColumn("load", F.lit(load)).persist()
        try:
            events = decoded.where("reason IS NULL").select(
                F.col("key").alias("message_key"), "product_name", "amount", "event_time", "event_id",
                F.to_date(F.to_utc_timestamp("event_time", F.current_timezone())).alias("event_date"), "load")
            dates = [r[0] for r in events.select("event_date").distinct().collect()]
            stored = self._stored("events", EVENTS_SCHEMA).where(F.col("event_date").isin(dates) & (F.col("load") != load))
            known = stored.select("event_id").join(events.select("event_id"), "event_id", "left_semi")
            fresh = events.dropDuplicates(["event_id"]).join(known, "event_id", "left_anti")
            self._replace(fresh, "events", EVENTS_SCHEMA, ["event_date", "load"])

            place = ["topic", "partition", "offset"]
            rejected = decoded.where("reason IS NOT NULL").select(*place, "reason", "value", "load")
            before = self._stored("rejected", REJECTED_SCHEMA).where(F.col("load") != load)
            self._replace(rejected.join(before, place, "left_anti"), "rejected", REJECTED_SCHEMA, ["load"])
        finally:
            decoded.unpersist()

    def _replace(self, rows: DataFrame, name: str, schema: str, parts: list[str]) -> None:
        columns = [c.split()[0] for c in schema.split(", ")]
        (rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{self.location}/{name}"))


def sale_events_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sale messages as a stream; the events of the resulting table."""
    base = new_work_dir(spark, "sale_events")
    table = EventTable(spark, f"{base}/table")
    messages = read_messages(spark, "parquet", path=single_file_glob(os.path.join(folder, "sale_messages.parquet")))
    table.load(messages, f"{base}/checkpoint")
    return table.events()
