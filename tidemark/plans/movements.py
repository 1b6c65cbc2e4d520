"""Daily movements from a type-2 history: how many keys had a status at the start of a day, took it,
lost it, and had it at the end.

Only midnights matter, so a version becomes the range of midnights it covers; versions that cover none
vanish. At most one version of a key covers a midnight, which bounds the rows per key by the
number of days. Each range gives two events, a key entering and a key leaving. Summed per status and
day, they give the stock of every day; no version is repeated for the days it lasts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.scd2 import LIVE, scd2_incremental_load
from tidemark.sources.parquet import read_table

ONE_DAY = _dt.timedelta(days=1)


def status_movements(history: DataFrame, first: _dt.date, last: _dt.date, key: str = "id", status: str = "val") -> DataFrame:
    """Movements between the statuses of a history on the days from ``first`` to ``last``.

    One row per day and status that any key has at the start or the end of the day. NULL is a status
    of its own; a deleted key has none. A key that leaves a status and is back by the end of the day
    did not move."""
    midnight = F.col("effective_from").cast("date")
    since = F.when(midnight.cast("timestamp_ntz") == F.col("effective_from"), midnight).otherwise(F.date_add(midnight, 1))
    # The end of the last day is the midnight after it.
    held = (history.where(F.col("deleted_flg") == LIVE)
            .select(key, F.col(status).alias("status"), F.greatest(since, F.lit(first)).alias("since"),
                    F.least(F.col("effective_to").cast("date"), F.lit(last + ONE_DAY)).alias("until"))
            .where("since <= until"))

    in_order = Window.partitionBy(key).orderBy("since")
    same = lambda neighbour: neighbour("status").over(in_order).eqNullSafe(F.col("status"))
    held = held.withColumns({
        "stayed_on": F.coalesce((F.lag("until").over(in_order) == F.date_sub("since", 1)) & same(F.lag), F.lit(False)),
        "stays_on": F.coalesce((F.lead("since").over(in_order) == F.date_add("until", 1)) & same(F.lead), F.lit(False))})
    moves = held.select("status", F.inline(F.array(
        F.struct(F.date_sub("since", 1).alias("day"), (~F.col("stayed_on")).cast("int").alias("entered"), F.lit(0).alias("left")),
        F.struct(F.col("until").alias("day"), F.lit(0).alias("entered"), (~F.col("stays_on")).cast("int").alias("left")))))

    daily = moves.groupBy("status", "day").agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"))
    days = Window.partitionBy("status").orderBy("day")
    stock = daily.withColumns({
        "at_end": F.sum(F.col("entered") - F.col("left")).over(days.rowsBetween(Window.unboundedPreceding, 0)),
        "next": F.coalesce(F.lead("day").over(days), F.lit(last + ONE_DAY))})
    # Until the next event, the stock stays as it is: those days get rows without movements.
    quiet = F.when((F.col("at_end") > 0) & (F.date_add("day", 1) < F.col("next")), F.sequence(F.date_add("day", 1), F.date_sub("next", 1)))
    moved = stock.select("day", "status", (F.col("at_end") - F.col("entered") + F.col("left")).alias("keys_at_start"),
                         F.col("entered").alias("keys_entered"), F.col("left").alias("keys_left"), F.col("at_end").alias("keys_at_end"))
    still = stock.select(F.explode(quiet).alias("day"), "status", F.col("at_end").alias("keys_at_start"), F.lit(0).cast("bigint").alias("keys_entered"),
                         F.lit(0).cast("bigint").alias("keys_left"), F.col("at_end").alias("keys_at_end"))
    return moved.unionByName(still).where(F.col("day").between(F.lit(first), F.lit(last)) & (F.greatest("keys_at_start", "keys_at_end") > 0))


def scd2_status_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history from all extracts; the movements from the first extract's day to the last's."""
    first, last = read_table(spark, folder, "source_extracts").agg(F.min("extract_at").cast("date"), F.max("extract_at").cast("date")).first()
    history = scd2_incremental_load(spark, folder)
    if first is None:
        # Without extracts there is no day to report.
        first, last = _dt.date(1970, 1, 2), _dt.date(1970, 1, 1)
    return status_movements(history, first, last)
