"""Groups of records that are linked directly or through other records.

Records link when they share a value. Every record is first tied to the smallest record with the
same value, which gives as many links as records instead of all pairs. The links are then turned
into stars by two alternating steps: each record hands its larger neighbours to its smallest one,
then its smaller neighbours. When only stars are left, every record points at the smallest of its
group. The number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.session import ensure_checkpoint_dir

SALTS = 64


def with_least(rows: DataFrame, group: str, value: str, added: str) -> DataFrame:
    """Add the smallest ``value`` of each group, without bringing a group together in one task.

    A group is spread over SALTS parts; only the parts' minima meet.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(SALTS)))
    parts = salted.groupBy(group, "_salt").agg(F.min(value).alias("_least"))
    least = parts.select(group, "_salt", F.min("_least").over(Window.partitionBy(group)).alias(added))
    return salted.join(least, [group, "_salt"]).drop("_salt")


def _stored(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step: tie the larger (or the smaller) neighbours of each record to its smallest neighbour."""
    if larger:
        ends = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        ends = with_least(ends.toDF("at", "to"), "at", "to", "least")
        tied = ends.where("to > at").select(F.col("to").alias("high"), F.least("least", "at").alias("low"))
    else:
        ends = with_least(links.toDF("at", "to"), "at", "to", "least")
        tied = (ends.select(F.col("to").alias("high"), F.col("least").alias("low"))
                .union(ends.select(F.col("at").alias("high"), F.col("least").alias("low"))))
    return tied.where("high > low").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every record is tied to a single smaller one, which is tied to none itself."""
    ends = links.select(F.col("high").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("low", F.lit(0), F.lit(1)))
    met = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return met.where("smaller > 1 or smaller = 1 and larger = 1").isEmpty()


def linked_groups(values: DataFrame, record: str, value: str) -> DataFrame:
    """Smallest record of each record's group: ``record``, ``lider``.

    ``values`` holds one row for each record and value; NULL values and records link nothing. Only
    records that are linked to a smaller one are returned; all others lead their own group.
    """
    shared = values.where(F.col(record).isNotNull() & F.col(value).isNotNull()).select(
        F.col(record).alias("high"), F.col(value).alias("value"))
    links = _stored(with_least(shared, "value", "high", "low").where("high > low").select("high", "low").distinct())
    while not _all_stars(links):
        links = _stored(_star(_star(links, larger=True), larger=False))
    return links.select(F.col("high").alias(record), F.col("low").alias("lider"))
