"""The nearest event in time, before or after, within the same group.

A join on the group would pair every row of a busy group with every event of it. Here rows and
events are sorted together by group and time and dealt to tasks by ranges, so a busy group is split
over many tasks. Within a range, one pass forwards and one backwards find the last and the next
event. What lies beyond a range's borders comes from a table with one row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.session import scratch_table_path


def with_nearest(rows: DataFrame, events: DataFrame, group: str, time: str, event: str) -> DataFrame:
    """Add to each row the nearest event of its group: ``event`` and ``event_<time>``.

    ``time`` is a whole number on both sides. Ties go to the earlier event, then to the smaller id.
    Both columns are NULL for a row without group or time, or whose group has no event. Events
    without group or time take no part. An event can be nearest to several rows.
    """
    spark = rows.sparkSession
    found = f"event_{time}"
    once = (events.where(F.col(group).isNotNull() & F.col(time).isNotNull())
            .groupBy(group, time).agg(F.min(event).alias("_event")))
    tagged = (rows.select(F.col(group).alias("_group"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"),
                          F.lit(None).cast(once.schema["_event"].dataType).alias("_event"))
              .where("_group is not null and _time is not null"))
    both = tagged.unionByName(once.select(F.col(group).alias("_group"), F.col(time).alias("_time"), "_event"),
                              allowMissingColumns=True)
    path = scratch_table_path(spark, "nearest-event")
    both.write.parquet(f"{path}/input")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the row splits even rows of one group and time.
    (spark.read.parquet(f"{path}/input").withColumn("_spread", F.coalesce(F.xxhash64("_row"), F.lit(0)))
     .repartitionByRange(parts, "_group", "_time", "_spread").withColumn("_part", F.spark_partition_id())
     .write.parquet(f"{path}/ranged"))
    ranged = spark.read.parquet(f"{path}/ranged")
    seen = F.when(F.col("_event").isNotNull(), F.struct("_group", "_time", "_event"))
    order = [F.col("_group"), F.col("_time")]
    forward = Window.partitionBy("_part").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backward = (Window.partitionBy("_part").orderBy(*[c.desc() for c in order])
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Events at the same time as a row count on both sides.
    near = (ranged.withColumn("_before", F.last(seen, True).over(forward))
            .withColumn("_after", F.last(seen, True).over(backward)).where("_row is not null"))
    edges = ranged.groupBy("_part").agg(F.min(seen).alias("_first"), F.max(seen).alias("_last"))
    by_part = Window.orderBy("_part")  # one row for each range
    edges = edges.select(
        "_part", F.last("_last", True).over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", True).over(by_part.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    near = near.join(F.broadcast(edges), "_part")
    own = lambda c: F.when(F.col(f"{c}._group") == F.col("_group"), F.col(c))
    before = F.coalesce(own("_before"), own("_earlier"))
    after = F.coalesce(own("_after"), own("_later"))
    near = near.select("_row", "_time", before.alias("_before"), after.alias("_after"))
    earlier = F.col("_after").isNull() | (F.col("_time") - F.col("_before._time") <= F.col("_after._time") - F.col("_time"))
    best = F.when(F.col("_before").isNotNull() & earlier, F.col("_before")).otherwise(F.col("_after"))
    matched = near.select("_row.*", best["_event"].alias(event), best["_time"].alias(found))
    others = rows.where(F.col(group).isNull() | F.col(time).isNull())
    return matched.unionByName(others, allowMissingColumns=True)
