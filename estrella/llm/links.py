"""Links between similar rows, and the groups that links connect."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.llm.shared_tables import settled

# Rows of one group that a task holds at a time; larger groups are compared block by block.
GROUP_ROWS = 4_096

# Says which of the rows at the given places are linked with one row of the group.
Linked = Callable[[int, np.ndarray], np.ndarray]


def spanning_links(count: int, linked: Linked) -> Iterator[tuple[int, int]]:
    """Links that connect all rows which any links connect, at most one per row.

    Rows that are already connected are not compared again, so a group in which all rows are
    alike costs one comparison per row.
    """
    left = np.arange(count)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            row = waiting.pop()
            hit = linked(row, left)
            for other in left[hit].tolist():
                yield row, other
                waiting.append(other)
            left = left[~hit]


def deal_groups(rows: DataFrame, limit: int) -> DataFrame:
    """Bring the rows of each group (``key``) of two or more together, as ``key``, ``part``, ``id``, ``data``.

    Groups beyond ``limit`` rows are dealt into blocks, and each pair of blocks becomes a part of its
    own: every two rows still meet, and no task holds more than two blocks. The smallest id comes
    first, so that groups with the same rows are linked through the same one.
    """
    size = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    rows = rows.join(size, "key").withColumn("_blocks", F.ceil(F.col("n") / limit).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other))
    return (rows.withColumn("part", F.explode(pairs)).select("key", "part", "id", "data")
            .repartition("key", "part").sortWithinPartitions("key", "part", "id"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that none ends within a group."""
    held: list[pa.RecordBatch] = []
    ends = lambda batch, i: (batch.column("key")[i].as_py(), batch.column("part")[i].as_py())
    for batch in batches:
        if not batch.num_rows:
            continue
        key, part = batch.column("key").to_numpy(), batch.column("part").to_numpy()
        differs = np.flatnonzero((key != key[-1]) | (part != part[-1]))
        last = int(differs[-1]) + 1 if len(differs) else 0
        if last or held and ends(held[-1], -1) != ends(batch, 0):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def link_groups(rows: DataFrame, compare: Callable[[list[bytes]], Linked]) -> DataFrame:
    """Spanning links (``a`` and ``b``, the smaller first) of every group of rows.

    ``rows`` has ``key`` (the group), ``id`` and ``data``; ``compare`` takes the data of some rows
    and returns their comparison.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, part = table.column("key").to_numpy(), table.column("part").to_numpy()
            ids, data = table.column("id").to_numpy(), table.column("data")
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (part[1:] != part[:-1])]))
            found = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(key)]):
                if b - a > 1:
                    linked = compare(data.slice(a, b - a).to_pylist())
                    found += [(ids[a + x], ids[a + y]) for x, y in spanning_links(b - a, linked)]
            pair = np.array(found, np.int64).reshape(-1, 2)
            pair = np.unique(np.sort(pair[pair[:, 0] != pair[:, 1]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["a", "b"])

    return deal_groups(rows, GROUP_ROWS).mapInArrow(run, "a long, b long").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every row is linked with a single smaller one, which has no smaller one itself."""
    ends = links.select("u", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("v", F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    met = ends.groupBy("u").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return met.where("smaller > 1 or smaller = 1 and larger = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of all rows that have links.

    Alternates two steps until only stars are left: every row's larger neighbours are linked with its
    smallest one, then the same for its smaller neighbours and itself. Chains shorten by half or
    more each time, and sums and minima are all that meets in one place.
    """
    links = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while not _all_stars(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = settled(small.select("u", F.col("m").alias("v"))
                        .union(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u != v").distinct())
    tops = links.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(tops)
