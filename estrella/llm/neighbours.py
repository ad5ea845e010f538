"""Exact nearest neighbours by inner product, through a Voronoi join.

A bounded set of pivot vectors divides the data into cells, and each block of vectors of
one cell is summarised by its pivot and the distance of its farthest vector. A query's
products with the pivots give a score that its k best must reach. The blocks are dealt into
parts, and every part meets the queries, in blocks too: a task goes through its part with a
matrix product for each two blocks, leaves out the queries that a block's summary cannot
serve, and keeps the best so far. So queries travel once for each part, not for each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.shared_tables import parts_for

MAX_PIVOTS = 512
BLOCK_ROWS = 2_048
# Rows of the data that meet the queries in one task, and the least number of such parts.
PART_ROWS = 262_144
MIN_PARTS = 32


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(len(column), -1)


def _packed(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors of each cell in blocks of up to BLOCK_ROWS: ``cell``, ``radius``, ``ids``, ``vectors``."""
    norms = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"))
            gap = norms - 2 * x @ pivots.T
            cell = gap.argmin(axis=1)
            far = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)],
                                             names=["id", "v", "cell", "far"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # sorted by cell
            cells = batch.column("cell").to_numpy()
            borders = np.flatnonzero(np.diff(cells)) + 1
            starts = np.unique(np.concatenate([[0], borders, np.arange(0, len(cells), BLOCK_ROWS)]))[:max(1, len(cells))]
            ends = np.append(starts[1:], len(cells))
            x, ids, far = _matrix(batch.column("v")), batch.column("id").to_numpy(), batch.column("far").to_numpy()
            parts = [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(cells[a]) for a, _ in parts], pa.int32()),
                 pa.array([float(far[a:b].max()) for a, b in parts], pa.float64()),
                 pa.array([ids[a:b].astype(np.int64).tobytes() for a, b in parts], pa.binary()),
                 pa.array([x[a:b].tobytes() for a, b in parts], pa.binary())],
                names=["cell", "radius", "ids", "vectors"])

    assigned = rows.mapInArrow(assign, "id long, v array<double>, cell int, far double")
    # Ranges over cell and id also split a cell that holds most of the data.
    return (assigned.repartitionByRange("cell", "id").sortWithinPartitions("cell")
            .mapInArrow(pack, "cell int, radius double, ids binary, vectors binary"))


class _Best:
    """The ``k`` best rows so far for each query of a block."""

    def __init__(self, query_ids: pa.Buffer, queries: pa.Buffer, least: pa.Buffer, k: int):
        self.k, self.ids = k, np.frombuffer(query_ids, np.int64)
        self.queries = np.frombuffer(queries).reshape(len(self.ids), -1)
        self.norms = np.sqrt((self.queries ** 2).sum(axis=1))
        least = np.frombuffer(least)
        self.limit = np.where(np.isfinite(least), least - 1e-9 * np.abs(least) - 1e-6, -np.inf)
        self.at, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, radius: float) -> None:
        """Compare the queries with vectors that lie within ``radius`` of the pivot."""
        most = self.queries @ pivot + self.norms * radius
        rows = np.flatnonzero(most + 1e-9 * np.abs(most) + 1e-6 >= self.limit)
        if not len(rows):
            return
        scores = self.queries[rows] @ vectors.T
        own = np.flatnonzero(np.isin(ids, self.ids[rows]))
        scores[:, own] = np.where(self.ids[rows][:, None] == ids[own], -np.inf, scores[:, own])
        limit = self.limit[rows]
        good = scores >= limit[:, None]
        if len(ids) > self.k and np.count_nonzero(good) > 4 * self.k * len(rows):
            good = scores >= np.maximum(limit, np.partition(scores, -self.k, axis=1)[:, -self.k])[:, None]
        at, found = np.nonzero(good & (scores > -np.inf))
        if not len(at):
            return
        at, found, scores = (np.concatenate([self.at, rows[at]]), np.concatenate([self.found, ids[found]]),
                             np.concatenate([self.scores, scores[at, found]]))
        order = np.lexsort((found, -scores, at))
        at, found, scores = at[order], found[order], scores[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        self.at, self.found, self.scores = (x[place < self.k] for x in (at, found, scores))
        last = place == self.k - 1
        self.limit[at[last]] = np.maximum(self.limit[at[last]], scores[last])

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.at]), pa.array(self.found), pa.array(self.scores.astype(np.int64))],
            names=["query_id", "vec_id", "score"])


def best_products(data: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query and a data row with the same id count as the same row. Vectors that are null, empty or
    hold null or non-finite components take no part, nor do rows without an id; all others must have
    one length. Exact for whole-number components whose products stay below 2**53. A query gets
    fewer than ``k`` rows only when there are fewer.
    """
    clean = lambda df: df.where(usable(F.col(vector)) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    data, queries = clean(data), clean(queries)
    empty = data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n = data.count()
    if not n:
        return empty
    # Pivots are data rows with different ids, so their products are scores that the best must reach.
    wanted = min(MAX_PIVOTS, 8 + int(n ** 0.5))
    picked = (data.where(F.pmod(F.xxhash64("id"), F.lit(n)) <= 4 * wanted).groupBy("id").agg(F.min("v").alias("v"))
              .orderBy(F.xxhash64("id")).limit(wanted).collect() or data.limit(1).collect())
    pivot_ids = np.array([r["id"] for r in picked])
    pivots = np.array([r["v"] for r in picked], dtype=np.float64)
    parts = max(MIN_PARTS, parts_for(n, PART_ROWS))
    blocks = _packed(data, pivots).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries once for every part, with the score that the k best must reach."""
        for batch in batches:
            for query_ids, queries in zip(batch.column("ids"), batch.column("vectors")):
                ids = np.frombuffer(query_ids.as_buffer(), np.int64)
                products = np.frombuffer(queries.as_buffer()).reshape(len(ids), -1) @ pivots.T
                products[ids[:, None] == pivot_ids] = -np.inf
                least = np.sort(products, axis=1)[:, -k] if len(pivot_ids) >= k else np.full(len(ids), -np.inf)
                for part in range(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([query_ids.as_py()], pa.binary()),
                         pa.array([queries.as_py()], pa.binary()), pa.array([least.tobytes()], pa.binary())],
                        names=["part", "query_ids", "queries", "least"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, asked = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                cell, radius = batch.column("cell")[i].as_py(), batch.column("radius")[i].as_py()
                ids, vectors, *question = (batch.column(c)[i].as_buffer()
                                           for c in ("ids", "vectors", "query_ids", "queries", "least"))
                if asked is None or not all(a.equals(b) for a, b in zip(asked, question)):
                    if best is not None:
                        yield best.rows()
                    # Copied, so that the batch is not kept.
                    asked = [pa.py_buffer(q.to_pybytes()) for q in question]
                    best = _Best(*asked, k)
                ids = np.frombuffer(ids, np.int64)
                best.meet(ids, np.frombuffer(vectors).reshape(len(ids), -1), pivots[cell], radius)
        if best is not None:
            yield best.rows()

    # Blocks of one query come in a row, as the left side of a merge join is read in order. Spark does
    # not know that the queries are repeated for every part, and would else broadcast them.
    asked = _packed(queries, pivots[:1]).select("ids", "vectors").mapInArrow(
        ask, "part int, query_ids binary, queries binary, least binary")
    found = (asked.hint("merge").join(blocks, "part").select("cell", "radius", "ids", "vectors", "query_ids", "queries", "least")
             .mapInArrow(solve, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers: the floor of each one times ``scale``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    rows = rows.select("vec_id", whole_components(F.col("embedding")).alias("embedding"))
    return best_products(rows, rows.where(F.col("vec_id") % 50 == 0))
