"""Shards of nearly equal bytes, with equal texts kept together.

The largest differencing method balances indivisible groups: it starts with one
partial partition per group and repeatedly combines the two with the largest spread,
the fullest shard of one onto the emptiest of the other. Groups that matter for the
balance are balanced one by one; the many small ones first join parcels by the hash
of their text, so the method sees a bounded number of items at any table size.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.shared_tables import parts_for, settled

# A group with more than this share of all bytes is an item of its own: at most so many exist.
LARGE_GROUPS = 16_384
PARCELS = 4_096
ROWS_PER_RUN = 50_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item by largest differencing; ties go to the earlier item."""
    if not sizes:
        return []
    empty = ((0, None),) * (shards - 1)
    heap = [(-size, i, ((size, i), *empty)) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, first, one = heappop(heap)
        _, _, other = heappop(heap)
        joined = sorted(((a + b, (p, q) if p is not None and q is not None else q if p is None else p)
                         for (a, p), (b, q) in zip(one, reversed(other))), key=lambda x: -x[0])
        least = joined[-1][0]
        heappush(heap, (least - joined[0][0], first, tuple((a - least, p) for a, p in joined)))
    shard_of = [0] * len(sizes)
    for shard, (_, tree) in enumerate(heap[0][2]):
        left = [] if tree is None else [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left.extend(node)
            else:
                shard_of[node] = shard
    return shard_of


def balance_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard, and a gapless slot in it, with nearly equal bytes per shard.

    Returns ``key``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot``.
    Null counts as the empty text. Rows with equal texts go to one shard, so a text whose
    copies hold more than a fair share of all bytes makes its shard larger than the others.
    Slots follow no meaningful order. An empty table gives no rows.
    """
    spark = docs.sparkSession
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = settled(docs.select(
        F.col(key).alias("_key"), (F.octet_length(value).cast("long") + 1).alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), F.xxhash64(value).alias("_group")))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    least = (total["bytes"] or 0) // LARGE_GROUPS
    parcel = F.when(F.col("bytes") <= least, F.pmod(F.hash("_group"), F.lit(PARCELS)))
    items = (groups.withColumn("parcel", parcel)
             .groupBy("parcel", F.when(F.col("parcel").isNull(), F.col("_group")).alias("large"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("parcel", "large").collect())
    chosen = difference([r["bytes"] for r in items], shards)
    # Both tables are bounded by the constants above.
    large = spark.createDataFrame([(r["large"], s) for r, s in zip(items, chosen) if r["parcel"] is None],
                                  "_group long, _own int")
    small = spark.createDataFrame([(r["parcel"], s) for r, s in zip(items, chosen) if r["parcel"] is not None],
                                  "_parcel int, _shared int")
    placed = (rows.withColumn("_parcel", F.pmod(F.hash("_group"), F.lit(PARCELS)))
              .join(F.broadcast(large), "_group", "left").join(F.broadcast(small), "_parcel", "left")
              .withColumn("shard", F.coalesce("_own", "_shared")))
    # Slots: rows are numbered in short runs, and each run starts where the one before it ends.
    placed = placed.withColumn("_run", F.pmod(F.xxhash64("_key", "_group"), F.lit(parts_for(total["n"], ROWS_PER_RUN))))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_run").agg(F.count("*").alias("n"))
              .select("shard", "_run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_run").orderBy("_key", "_group")
    return (placed.withColumn("_at", F.row_number().over(within)).join(starts, ["shard", "_run"])
            .select(F.col("_key").alias(key), "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_at") - 1).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight byte-balanced shards of all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return balance_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
