"""The next row of each row within its group, without putting a group in one task.

``Window.partitionBy(group).orderBy(...)`` with ``lead`` sends a whole group to
one task, so a group holding a third of the data would stall the job. Here rows
are range-partitioned on ``(group, order...)`` instead, which splits a hot group
across partitions. ``lead`` then runs within each range partition, and the last
row of a partition takes the first row of the following non-empty partition,
read from a table with one row per partition (bounded by the partition count,
so it is broadcast). The input is written once to the shared checkpoint folder,
so the upstream plan runs once, and the range-partitioned rows are written again
tagged with their partition, so every later pass sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.session import scratch_table_path


def with_next(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
              num_partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value on the following row of the group.

    Rows are ordered by ``order`` within ``group`` (which must not be NULL);
    the last row of a group gets NULLs.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    path = scratch_table_path(spark, "next-row")
    df.write.parquet(f"{path}/input")
    (spark.read.parquet(f"{path}/input").repartitionByRange(n, *keys)
     .withColumn("_part", F.spark_partition_id()).write.parquet(f"{path}/ranged"))
    stable = spark.read.parquet(f"{path}/ranged")
    in_part = Window.partitionBy("_part").orderBy(*keys)
    fields = [group, *carry]
    with_lead = stable.select("*", F.lead(F.struct(*fields)).over(in_part).alias("_lead"))
    firsts = stable.groupBy("_part").agg(F.min_by(F.struct(*fields), F.struct(*keys)).alias("_first"))
    following = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_follow"))
    joined = with_lead.join(F.broadcast(following), "_part", "left")
    nxt = (F.when(F.col("_lead").isNotNull(),
                  F.when(F.col(f"_lead.{group}") == F.col(group), F.col("_lead")))
           .otherwise(F.when(F.col(f"_follow.{group}") == F.col(group), F.col("_follow"))))
    return joined.select(*df.columns, *[nxt[c].alias(f"next_{c}") for c in carry])
