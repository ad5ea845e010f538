"""Hard negatives for contrastive training, mined through a multiway hyperplane tree.

For an anchor and one of its positives, a hard negative has another label and a score (inner
product) just below the positive's. So the search is for rows in a window of scores. One more
coordinate makes all vectors equally long; a window of scores is then an annulus, a ring of
distances around the anchor.

The tree divides rows by the nearest of several split points, again and again. Each split
point stores the range of its distances to the rows of every sibling's subtree. A subtree is
left out when, for any split point, that range cannot meet the annulus. Rows of the leaves
that remain are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.llm.neighbours import usable
from estrella.llm.shared_tables import parts_for, settled

SPLIT_POINTS = 16
# Bound of the sample that chooses split points, and the fewest sampled rows that are divided again.
SAMPLE_ROWS = 4_096
LEAST_DIVIDED = 128
# Anchors that one task scores together, and rows that are scored with them at a time.
ANCHORS_TOGETHER = 2_048
ROWS_AT_ONCE = 1_024
# Rows of a leaf are spread over so many stripes at most, each about this large if there are fewer.
MAX_STRIPES = 64
STRIPE_ROWS = 20_000


@dataclass
class Node:
    """One division: split points, what lies below each, and ranges of distances [point, subtree]."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)  # number of a node, or ~number of a leaf
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def lengthened(x: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more coordinate, which makes the square of every length ``square``."""
    rest = np.sqrt(np.maximum(square - (x ** 2).sum(axis=1), 0))
    return np.hstack([x, rest[:, None]])


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (x ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(square, 0))


def grow(sample: np.ndarray) -> tuple[list[Node], int]:
    """Nodes of a tree over sampled vectors, the root first, and the number of leaves."""
    nodes, leaves, todo = [], 0, [(np.arange(len(sample)), None)]
    while todo:
        rows, above = todo.pop()
        x = sample[rows]
        # Each split point is the row farthest from those before it.
        chosen, gap = [0], distances(x, x[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and gap.max() > 1e-6:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(x, x[chosen[-1:]])[:, 0])
        node = Node(x[chosen])
        if above is not None:
            nodes[above[0]].below[above[1]] = len(nodes)
        near = distances(x, node.points).argmin(axis=1)
        for place in range(len(chosen)):
            inside = rows[near == place]
            if LEAST_DIVIDED <= len(inside) < len(rows):
                node.below.append(0)
                todo.append((inside, (len(nodes), place)))
            else:
                node.below.append(~leaves)
                leaves += 1
        nodes.append(node)
    return nodes, leaves


def descend(nodes: list[Node], x: np.ndarray, seen=None) -> np.ndarray:
    """Leaf of every vector; ``seen`` is told each node's distances and choices on the way."""
    leaf, todo = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
    while todo:
        number, rows = todo.pop()
        if not len(rows):
            continue
        node = nodes[number]
        gap = distances(x[rows], node.points)
        near = gap.argmin(axis=1)
        if seen:
            seen(number, near, gap)
        for place, below in enumerate(node.below):
            inside = rows[near == place]
            if below < 0:
                leaf[inside] = ~below
            else:
                todo.append((below, inside))
    return leaf


def leaves_to_search(nodes: list[Node], leaves: int, x: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Which leaves may hold rows between two distances from each vector."""
    use, todo = np.zeros((len(x), leaves), bool), [(0, np.arange(len(x)))]
    while todo:
        number, rows = todo.pop()
        if not len(rows):
            continue
        node = nodes[number]
        gap = distances(x[rows], node.points)
        margin = 1e-6 * (1 + gap)
        most = gap + outer[rows, None] + margin
        least = np.maximum(gap - outer[rows, None], inner[rows, None] - gap) - margin
        for place, below in enumerate(node.below):
            may = ((node.low[:, place] <= most) & (node.high[:, place] >= least)).all(axis=1)
            if below < 0:
                use[rows[may], ~below] = True
            else:
                todo.append((below, rows[may]))
    return use


@dataclass
class HyperplaneTree:
    """An index: every row with its ``leaf``, and the tree that the leaves belong to."""

    rows: DataFrame  # id, label, v, leaf, stripe
    nodes: list[Node]
    leaves: int
    square: float  # of the longest vector
    stripes: int
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels and vectors


def _clean(rows: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """Usable rows as ``id``, ``label`` and ``v``, the vector's doubles as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = [np.asarray(x, np.float64).tobytes() for x in batch.column("v").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(v, pa.binary())], names=["id", "label", "v"])

    kept = rows.where(usable(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull())
    return kept.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                       F.col(vector).cast("array<double>").alias("v")).mapInArrow(pack, "id long, label long, v binary")


def _placed(rows: DataFrame, nodes: list[Node], square: float) -> DataFrame:
    """Add the ``leaf`` of every vector."""
    names = [*rows.columns, "leaf"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = descend(nodes, lengthened(_vectors(batch.column("v")), square))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=names)

    return rows.mapInArrow(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", leaf int")


def build_tree(rows: DataFrame) -> HyperplaneTree | None:
    """Index cleaned rows. A bounded sample chooses the split points; ranges cover every row."""
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                square = (_vectors(batch.column("v")) ** 2).sum(axis=1).max()
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([square])], names=["n", "square"])

    rows = settled(rows)
    n, square = rows.mapInArrow(lengths, "n long, square double").agg(F.sum("n"), F.max("square")).first()
    if not n:
        return None
    near = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= min(1.0, 2 * SAMPLE_ROWS / n) * (1 << 30)
    found = rows.where(near).orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect() or rows.limit(1).collect()
    sample = np.stack([np.frombuffer(r["v"], np.float64) for r in found])
    nodes, leaves = grow(lengthened(sample, square))
    stripes = min(MAX_STRIPES, parts_for(n, STRIPE_ROWS))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = [np.full((len(x.points),) * 2, np.inf) for x in nodes]
        high = [np.full((len(x.points),) * 2, -np.inf) for x in nodes]

        def seen(node: int, near: np.ndarray, gap: np.ndarray) -> None:
            for place in np.unique(near):
                some = gap[near == place]
                low[node][:, place] = np.minimum(low[node][:, place], some.min(axis=0))
                high[node][:, place] = np.maximum(high[node][:, place], some.max(axis=0))

        for batch in batches:
            if batch.num_rows:
                descend(nodes, lengthened(_vectors(batch.column("v")), square), seen)
        found = [(number, i, j, a[i, j], b[i, j]) for number, (a, b) in enumerate(zip(low, high))
                 for i, j in np.argwhere(np.isfinite(a)).tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, [pa.int32()] * 3 + [pa.float64()] * 2)],
            names=["node", "point", "subtree", "low", "high"])

    for node in nodes:
        node.low, node.high = np.full((len(node.points),) * 2, np.inf), np.full((len(node.points),) * 2, -np.inf)
    # At most SPLIT_POINTS ** 2 rows for each node; the sample bounds the number of nodes.
    for r in (rows.mapInArrow(ranges, "node int, point int, subtree int, low double, high double")
              .groupBy("node", "point", "subtree").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()):
        nodes[r["node"]].low[r["point"], r["subtree"]] = r["low"]
        nodes[r["node"]].high[r["point"], r["subtree"]] = r["high"]
    return HyperplaneTree(_placed(rows, nodes, square).withColumn("stripe", F.pmod(F.xxhash64("id"), F.lit(stripes)).cast("int")),
                          nodes, leaves, square, stripes,
                          (np.array([r["id"] for r in found]), np.array([r["label"] for r in found]), sample))


class _Best:
    """The k best rows so far in every window of some anchors."""

    def __init__(self, k: int, same: bool):
        self.k, self.same, self.parts, self.ready = k, same, [], False

    def ask(self, batch: pa.RecordBatch) -> None:
        self.parts.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), _vectors(batch.column("v")),
                           _vectors(batch.column("low")), _vectors(batch.column("high"))))

    def offer(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        if not self.ready:
            self.id, self.label, self.q, self.low, self.high = map(np.concatenate, zip(*self.parts))
            self.least = np.full(self.low.shape, -np.inf)
            self.found = [tuple(np.zeros(0, t) for t in (np.int64, np.float64, np.int64)) for _ in self.low.T]
            self.ready = True
        for start in range(0, len(ids), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            score = self.q @ x[part].T
            other = self.label[:, None] != labels[part] if not self.same else self.label[:, None] == labels[part]
            score[~other | (self.id[:, None] == ids[part])] = np.nan
            hundred = 100 * score
            for w in range(len(self.found)):
                at, column = np.nonzero((hundred >= self.low[:, w, None]) & (hundred <= self.high[:, w, None])
                                        & (score >= self.least[:, w, None]))
                if len(at):
                    self._keep(w, at, score[at, column], ids[part][column])

    def _keep(self, w: int, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        at, score, ids = (np.concatenate(pair) for pair in zip(self.found[w], (at, score, ids)))
        order = np.lexsort((ids, -score, at))
        at, score, ids = at[order], score[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        self.least[at[place == self.k - 1], w] = score[place == self.k - 1]
        self.found[w] = tuple(c[place < self.k] for c in (at, score, ids))

    def rows(self) -> Iterator[pa.RecordBatch]:
        for w, (at, score, ids) in enumerate(self.found if self.ready else []):
            yield pa.RecordBatch.from_arrays([pa.array(self.id[at]), pa.array(np.full(len(at), w, np.int32)),
                                              pa.array(ids), pa.array(score)], names=["id", "window", "match", "score"])


def best_in_windows(tree: HyperplaneTree, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each of an anchor's windows: ``id``, ``window``, ``rank``, ``match``, ``score``.

    ``asked`` has ``id``, ``label``, ``v``, and ``low`` and ``high``: the windows' bounds as doubles in
    bytes, on 100 times the score, so that bounds in whole percent stay exact.
    """
    nodes, leaves, square, stripes = tree.nodes, tree.leaves, tree.square, tree.stripes

    def radius(q: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((q ** 2).sum(axis=1) + square - 2 * score, 0))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _vectors(batch.column("v"))
            low, high = _vectors(batch.column("low")) / 100, _vectors(batch.column("high")) / 100
            inner, outer = radius(q, high.max(axis=1)), radius(q, low.min(axis=1))
            use = leaves_to_search(nodes, leaves, np.hstack([q, np.zeros((len(q), 1))]), inner, outer)
            block = batch.column("block").to_numpy()
            for b in np.unique(block):
                wanted = np.flatnonzero(use[block == b].any(axis=0)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(wanted), b)), pa.array(wanted)], names=["block", "leaf"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, _Best(k, same_label)
        for batch in batches:  # sorted by block and stripe, anchors first
            keys = batch.column("block").to_numpy() * stripes + batch.column("stripe").to_numpy()
            anchor = batch.column("anchor").to_numpy(zero_copy_only=False)
            turn = np.flatnonzero(np.diff(keys * 2 + anchor)) + 1
            for a, b in zip([0, *turn.tolist()], [*turn.tolist(), len(keys)]):
                if a == b:
                    continue
                if keys[a] != group:
                    yield from best.rows()
                    group, best = keys[a], _Best(k, same_label)
                part = batch.slice(a, b - a)
                if anchor[a]:
                    best.ask(part)
                else:
                    best.offer(part.column("id").to_numpy(), part.column("label").to_numpy(), _vectors(part.column("v")))
        yield from best.rows()

    # Anchors of neighbouring leaves form a block, so that they mostly need the same leaves. A leaf's
    # anchors are spread over its share of the blocks by their hash.
    asked = settled(_placed(asked, nodes, square))
    before = F.sum("n").over(Window.orderBy("leaf")) - F.col("n")
    counts = asked.groupBy("leaf").agg(F.count("*").alias("n")).select("leaf", "n", before.alias("before"))
    place = F.col("before") + F.pmod(F.xxhash64("id"), F.col("n"))
    asked = (asked.join(F.broadcast(counts), "leaf")  # one row for each leaf
             .withColumn("block", F.floor(place / ANCHORS_TOGETHER)).drop("leaf", "n", "before"))
    pairs = asked.mapInArrow(search, "block long, leaf int").distinct()
    spread = F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe")
    none = F.lit(None).cast("binary")
    data = (tree.rows.join(pairs.select("block", "leaf", spread), ["leaf", "stripe"])
            .select("block", "stripe", F.lit(False).alias("anchor"), "id", "label", "v", none.alias("low"), none.alias("high")))
    anchors = asked.select("block", spread, F.lit(True).alias("anchor"), "id", "label", "v", "low", "high")
    found = (anchors.union(data).repartition("block", "stripe")
             .sortWithinPartitions("block", "stripe", F.desc("anchor"))
             .mapInArrow(solve, "id long, window int, match long, score double"))
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100, id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor, for each of its best positives.

    An anchor's positives are the ``positives`` best other rows of its label. For each one, the
    ``negatives`` best rows of other labels are returned whose score lies between ``least_percent``
    and ``most_percent`` of the positive's. Higher scores come first, ties go to the smaller id.
    Labels are whole numbers. Rows without an id or a label take no part, nor do vectors that are
    null, empty or hold null or non-finite components; all others must have one length. A row with the
    anchor's id is the anchor itself; other repeated rows count each time, repeated anchors once.
    Exact for whole-number components. Positives with a negative score have no window.
    """
    spark = rows.sparkSession
    asked = _clean(anchors, id, vector, label).dropDuplicates(["id"])
    tree = build_tree(_clean(rows, id, vector, label))
    if tree is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    sample_ids, sample_labels, sample = tree.sample

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sampled rows of the anchor's label give a score that its best positives reach."""
        for batch in batches:
            low = []
            for some in range(0, batch.num_rows, 256):
                part = batch.slice(some, 256)
                score = _vectors(part.column("v")) @ sample.T
                own = part.column("id").to_numpy()[:, None] == sample_ids
                score[own | (part.column("label").to_numpy()[:, None] != sample_labels)] = -np.inf
                if len(sample) >= positives:
                    low += (100 * np.partition(score, -positives, axis=1)[:, -positives]).tolist()
                else:
                    low += [-np.inf] * part.num_rows
            bounds = [pa.array([np.float64(x).tobytes() for x in side], pa.binary()) for side in (low, [np.inf] * len(low))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *bounds], names=["id", "label", "v", "low", "high"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One window for each positive; missing ones get a window that holds nothing."""
        for batch in batches:
            low, high = [], []
            for scores in batch.column("scores").to_pylist():
                s = np.array(scores + [np.nan] * (positives - len(scores)))
                s[~(s >= 0)] = np.nan
                low.append(np.where(np.isnan(s), np.inf, least_percent * s).tobytes())
                high.append(np.where(np.isnan(s), -np.inf, most_percent * s).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(low, pa.binary()), pa.array(high, pa.binary())],
                                             names=["id", "label", "v", "low", "high"])

    schema = "id long, label long, v binary, low binary, high binary"
    asked = settled(asked)
    best = settled(best_in_windows(tree, asked.mapInArrow(reachable, schema), positives, same_label=True)
                   .select("id", "rank", F.col("match").alias("positive_id"), F.col("score").alias("positive_score")))
    of_anchor = best.groupBy("id").agg(F.transform(  # at most ``positives`` entries
        F.array_sort(F.collect_list(F.struct("rank", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    second = asked.join(of_anchor, "id").select("id", "label", "v", "scores").mapInArrow(windows, schema)
    found = best_in_windows(tree, second, negatives, same_label=False)
    return (found.select("id", (F.col("window") + 1).alias("place"), "rank", "match", "score")
            .join(best.withColumnRenamed("rank", "place"), ["id", "place"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("match").alias("negative_id"),
                    F.col("positive_score").cast("long").alias("positive_score"),
                    F.col("score").cast("long").alias("negative_score")))
