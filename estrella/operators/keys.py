"""Consecutive surrogate keys without a single-task global sort.

A global ``row_number()`` puts every row through one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the
partitioning. Here the input is first written once, as Parquet, to the shared
checkpoint folder, which cuts the lineage so the upstream plan runs only once.
The written rows are range-partitioned on the natural key (Spark samples the
key from that cheap copy, so even a hot leading column is split by the
following ones), sorted within partitions, and written again with each row's
partition and position recorded as a column. Counts and keys are then computed
from the same recorded rows: a row's key is its position plus the number of rows
in all earlier partitions. The count table has one row per partition, so
broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.session import scratch_table_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def without_key(df: DataFrame, key: str) -> DataFrame:
    """An empty key column, for rows that are only counted and never stored."""
    return df.withColumn(key, F.lit(None).cast("long"))


def surrogate_keys(df: DataFrame, key: str, order_by: Sequence[str], start: int = 1,
                   num_partitions: int | None = None, cheap_input: bool = False) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in ``order_by`` order (NULLs first).

    ``order_by`` should identify rows uniquely; tied rows still get distinct,
    consecutive keys, in the order the written table fixed. ``cheap_input``
    skips the first copy when ``df`` is a plain scan (or a scan with small
    lookups) that costs no more to sample from than its copy would.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    path = scratch_table_path(spark, "surrogate-keys")
    if cheap_input:
        source = df
    else:
        df.write.parquet(f"{path}/input")
        source = spark.read.parquet(f"{path}/input")
    ordered = source.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering)
    return numbered_in_order(ordered, key, start, f"{path}/ordered")


def numbered_in_order(ordered: DataFrame, key: str, start: int = 1, path: str | None = None) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in the order that the rows already have.

    ``ordered`` is sorted as a whole, as by ``ORDER BY``: its partitions follow each other.
    """
    path = path or scratch_table_path(ordered.sparkSession, "ordered-rows")
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    tagged = (ordered.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", _ROW_BITS))
              .withColumn("_pos", F.col("_row") - F.shiftleft("_part", _ROW_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return keyed.select((F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long").alias(key),
                        *[F.col(f"`{c}`") for c in ordered.columns])
