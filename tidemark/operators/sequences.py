"""Previous and next row per key in a given order, without putting a key's rows in one task.

A plain ``lag``/``lead`` window sends every row of a key to one task and sorts them there;
a key holding a large share of the rows then stalls the job. Here the rows are range
partitioned on (key, order) so that a large key spans several partitions ("segments"),
neighbours are found inside each segment, and only the first and last row of each
(segment, key) are patched from the adjacent segments of the same key. The patch table has
one row per (segment, key) and its window per key sees at most one row per segment, so no
group grows with the data. The segment assignment is written to the shared work folder
once, since range bounds are sampled and must not differ between the two uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], prev_cols: Sequence[str] = (),
                   next_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` (value of ``c`` on the previous row of the key) for ``prev_cols`` and
    ``next_<c>`` (on the next row) for ``next_cols``, in ``order`` within each key, plus
    ``is_first`` (no previous row). ``order`` must be unique within a key.
    """
    from tidemark.sources.parquet import materialize

    keys, order = list(keys), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Segment ids depend on range bounds sampled from the input; written once, both uses
    # below (and any re-run after a lost executor) see the same assignment.
    seg = materialize(df.repartitionByRange(n, *keys, *order).withColumn("__seg", F.spark_partition_id()),
                      "segments")
    w = Window.partitionBy("__seg", *keys).orderBy(*order)
    out = seg.withColumn("__rn", F.row_number().over(w))
    for c in prev_cols:
        out = out.withColumn(f"__lag_{c}", F.lag(c).over(w))
    for c in next_cols:
        out = out.withColumn(f"__lead_{c}", F.lead(c).over(w))
    out = out.withColumn("__last", F.lead(F.lit(1)).over(w).isNull())

    pos = F.struct(*order)
    bounds = seg.groupBy("__seg", *keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in prev_cols] or [F.lit(0)]), pos).alias("__seg_last"),
        F.min_by(F.struct(*[F.col(c) for c in next_cols] or [F.lit(0)]), pos).alias("__seg_first"))
    across = Window.partitionBy(*keys).orderBy("__seg")
    bounds = bounds.select("__seg", *keys,
                           F.lag("__seg_last").over(across).alias("__from_prev"),
                           F.lead("__seg_first").over(across).alias("__from_next"),
                           F.lag(F.lit(1)).over(across).isNull().alias("__first_seg"))
    out = out.join(bounds, ["__seg", *keys], "left")
    first_row = F.col("__rn") == 1
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.when(first_row, F.col("__from_prev")[c]).otherwise(F.col(f"__lag_{c}")))
    for c in next_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("__last"), F.col("__from_next")[c])
                             .otherwise(F.col(f"__lead_{c}")))
    out = out.withColumn("is_first", first_row & F.col("__first_seg"))
    drop = ["__seg", "__rn", "__last", "__from_prev", "__from_next", "__first_seg"] + \
        [f"__lag_{c}" for c in prev_cols] + [f"__lead_{c}" for c in next_cols]
    return out.drop(*drop)


def with_maximum_before(df: DataFrame, order: Sequence[str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value`` of all earlier rows of the whole table, in ``order``; NULL on the first row.

    The rows are range partitioned into segments that follow each other. Each segment is sorted by
    its own task; what came before a segment is the greatest value of the earlier ones, one
    number each. ``order`` should be unique; rows that are equal in it count in any order.
    """
    from tidemark.sources.parquet import materialize

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = materialize(df.repartitionByRange(n, *order).withColumn("__seg", F.spark_partition_id()), "segments")
    earlier = Window.orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.groupBy("__seg").agg(F.max(value).alias("__max")).select("__seg", F.max("__max").over(earlier).alias("__carried"))
    inside = Window.partitionBy("__seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = segments.withColumn("__inside", F.max(value).over(inside)).join(carried, "__seg")
    return rows.withColumn(name, F.greatest("__inside", "__carried")).drop("__seg", "__inside", "__carried")
