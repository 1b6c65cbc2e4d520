"""How late sale messages arrive, and what each watermark delay would lose.

A stream drops a message whose event time lies further behind the latest one seen than its watermark
delay allows. This report measures that over the message log, to choose the delay by what it costs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequences import with_maximum_before
from tidemark.sources.parquet import read_table
from tidemark.streaming.messages import sale_events

DELAYS = (10, 30, 60, 300, 900, 3600)
ARRIVAL = ["broker_time", "partition", "offset"]


def message_lateness(messages: DataFrame) -> DataFrame:
    """Sale messages with an event time, in order of arrival at the broker, each with the seconds
    between its event time and the latest one before it (negative for a message that is newer)."""
    readable = messages.where(F.is_valid_utf8(F.col("value").cast("string")))
    events = (sale_events(readable).where(F.col("event_time").isNotNull())
              .select(*ARRIVAL, "amount", F.unix_seconds("event_time").alias("event_second")))
    seen = with_maximum_before(events, ARRIVAL, "event_second", "latest_before")
    return seen.withColumn("lateness", F.coalesce(F.col("latest_before") - F.col("event_second"), F.lit(0)))


def lateness_by_delay(messages: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """Per watermark delay in seconds, the messages that are later than it and the sum of their amounts.
    Always one row per delay, from one pass over the messages."""
    sums = []
    for d in delays:
        late = F.col("lateness") > d
        sums += [F.count_if(late).alias(f"messages_{d}"), F.sum(F.when(late, F.col("amount"))).alias(f"amount_{d}")]
    report = F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.col(f"messages_{d}").alias("late_messages"),
                                F.coalesce(f"amount_{d}", F.lit(0.0)).alias("late_amount")) for d in delays])
    return message_lateness(messages).agg(*sums).select(F.inline(report))


def sale_lateness_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_by_delay(read_table(spark, folder, "sale_messages"))
