"""Prefix trie of conversations: which openings are shared, and how many tokens sharing saves.

A node is a distinct sequence of first turns. Its number is a running hash of the turns, so all
conversations with the same opening arrive at the same node without being compared.

Totals of subtrees are found by time-forward processing. Nodes are sorted by reverse level order,
and every node sends its totals to its parent through a priority queue, which returns them when
the parent's turn comes; what does not fit into memory waits in the task's own temporary files.
Nodes with many members are few. All others lie in subtrees below them, and each subtree is one
shard, worked through by one task (very deep ones in several bands). The totals of shard roots
then go to the few nodes above in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.llm.shared_tables import settled
from estrella.llm.text_blocks import blocks

# Nodes with more than this share of all turns among their members are at most so many.
MOST_SHARED = 10_000
LEAST_SHARED = 100
# Turns of a subtree that are worked through at once, counted downwards.
BAND_TURNS = 10_000
QUEUED_ROWS = 200_000
IDS_TOGETHER = 50_000

_PRIME = (1 << 127) - 1
_BASE = 0x5BD1E9955BD1E9955BD1E9955BD1E995 % _PRIME
ROOT = bytes(16)
NOBODY = hashlib.sha256(b"").hexdigest()


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn as ``conv``, ``turn``, ``digest`` of role and text, and ``n_words``."""
    source = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches):
            roles = [role.encode() for role in piece.column("role").to_pylist()]
            digests = []
            for i, role in enumerate(roles):
                said = hashlib.sha256(b"%d:%s" % (len(role), role))
                said.update(block.data[block.bounds[i]:block.bounds[i + 1]].tobytes())
                digests.append(said.digest()[:16])
            words = np.bincount(block.text_of(block.words()[0]), minlength=block.count).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.array(digests, pa.binary()), pa.array(words)],
                                             names=["conv", "turn", "digest", "n_words"])

    kind = source.schema["turn"].dataType.simpleString()
    return source.mapInArrow(run, f"conv long, turn {kind}, digest binary, n_words long")


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big") + 1


def _paths(turns: DataFrame) -> DataFrame:
    """One row for each turn with its node: ``conv``, ``depth``, ``key``, ``above``, ``n_words``, ``ends``.

    Turns are dealt by ranges of conversation and turn, so a long conversation passes through several
    tasks. A first pass hashes what each task holds of its last conversation; the second starts from there.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("digest")]
    ranged = settled(turns.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                     .select("conv", "digest", "n_words", F.spark_partition_id().alias("part")))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = part = None
        n = state = 0
        for batch in batches:
            for conv, digest in zip(batch.column("conv").to_pylist(), batch.column("digest").to_pylist()):
                if conv != last:
                    first, last, n, state = (conv if first is None else first), conv, 0, 0
                n, state = n + 1, (state * _BASE + _number(digest)) % _PRIME
            part = batch.column("part")[0].as_py() if batch.num_rows else part
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "n": n, "state": state.to_bytes(16, "big")}],
                                             pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()),
                                                        ("n", pa.int64()), ("state", pa.binary())]))

    starts, ahead, conv, n, state = {}, {}, None, 0, 0
    found = ranged.mapInArrow(summary, "part int, first long, last long, n long, state binary").orderBy("part").collect()
    for i, s in enumerate(found):  # one row for each partition
        starts[s["part"]] = (conv, n, state)
        ahead[s["part"]] = found[i + 1]["first"] if i + 1 < len(found) else None
        own = int.from_bytes(s["state"], "big")
        if s["first"] == s["last"] == conv:
            n, state = n + s["n"], (state * pow(_BASE, s["n"], _PRIME) + own) % _PRIME
        else:
            n, state = s["n"], own
        conv = s["last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = part = held = None
        n = state = 0
        names = ["conv", "depth", "key", "above", "n_words", "ends"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        for batch in batches:
            if batch.num_rows and part is None:
                part = batch.column("part")[0].as_py()
                conv, n, state = starts[part]
            rows = []
            for c, digest, words in zip(*(batch.column(x).to_pylist() for x in ("conv", "digest", "n_words"))):
                if c != conv:
                    conv, n, state = c, 0, 0
                above = state
                n, state = n + 1, (state * _BASE + _number(digest)) % _PRIME
                if held:
                    rows.append((*held, held[0] != c))
                held = (c, n, state.to_bytes(16, "big"), above.to_bytes(16, "big"), words)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
        if held:
            last = (*held, held[0] != ahead[part])
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(last, types)], names=names)

    return settled(ranged.mapInArrow(run, "conv long, depth long, key binary, above binary, n_words long, ends boolean"))


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node: ``key``, ``ends_sha256``.

    Ids are first written one after the other in ranges, so that a node at which very many
    conversations end costs its task few rows.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
        keys = batch.column("key").to_pylist()
        start = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start] or i - start == IDS_TOGETHER:
                yield keys[start], start, i
                start = i

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("conv").to_pylist()
            rows = [(key, ids[a], ",".join(map(str, ids[a:b])).encode()) for key, a, b in runs(batch)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.binary()))],
                                                 names=["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = said = None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    said.update(b",")
                else:
                    if said:
                        done.append((key, said.hexdigest()))
                    key, said = k, hashlib.sha256()
                said.update(ids)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["key", "ends_sha256"])
        if said:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([said.hexdigest()])], names=["key", "ends_sha256"])

    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (paths.where("ends").select("key", "conv").repartitionByRange(parts, "key", "conv").sortWithinPartitions("key", "conv")
            .mapInArrow(write, "key binary, first long, ids binary").repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


class SpillingQueue:
    """A priority queue of ``(level, key, ...)`` rows that keeps at most QUEUED_ROWS of them in memory."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.runs: list[tuple] = []  # first row of every sorted file, with the file

    def push(self, row: tuple) -> None:
        heappush(self.rows, row)
        if len(self.rows) > QUEUED_ROWS:
            file = tempfile.TemporaryFile()  # ends with the task
            for queued in sorted(self.rows):
                pickle.dump(queued, file)
            file.seek(0)
            self.rows = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take(self, level: int, key: bytes) -> Iterator[tuple]:
        """Remove and return the rows of one place; earlier places must have been taken."""
        while self.rows and self.rows[0][:2] == (level, key):
            yield heappop(self.rows)
        while self.runs and self.runs[0][0][:2] == (level, key):
            row, _, file = heappop(self.runs)
            self._advance(file)
            yield row


def _forward(nodes: DataFrame, sent: DataFrame | None, shard: str | None) -> DataFrame:
    """Add totals of their subtrees to nodes: ``n_children``, ``n_leaves`` and ``saved_tokens``.

    ``inside`` says that a node's parent is among the nodes of its shard. ``sent`` holds totals from
    subtrees that were worked through before, under the key of the parent that they belong to.
    """
    totals = ["n_children", "n_leaves", "saved_tokens"]
    rows = nodes.select("*", *[F.lit(None).cast("long").alias(c) for c in totals])
    if sent is not None:
        rows = rows.unionByName(sent, allowMissingColumns=True)
    names = nodes.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            done = []
            column = lambda name: batch.column(name).to_pylist()
            for depth, key, above, inside, convs, words, children, leaves, saved in zip(
                    *map(column, ("depth", "key", "above", "inside", "n_convs", "n_words", *totals))):
                if children is not None:
                    queue.push((-depth, key, children, leaves, saved))
                    continue
                children = leaves = 0
                saved = (convs - 1) * words
                for _, _, c, n, s in queue.take(-depth, key):
                    children, leaves, saved = children + c, leaves + n, saved + s
                leaves = leaves or 1
                done.append((children, leaves, saved))
                if inside:
                    queue.push((1 - depth, above, 1, leaves, saved))
            kept = batch.filter(batch.column("n_children").is_null())
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in names), *(pa.array(c, pa.int64()) for c in (zip(*done) if done else [[]] * 3))],
                names=[*names, *totals])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.repartition(shard) if shard else rows.repartition(1)
    return settled(dealt.sortWithinPartitions(F.desc("depth"), "key", F.col("n_children").asc_nulls_last()).mapInArrow(run, fields))


def _sent(done: DataFrame, *keep: str) -> DataFrame:
    """Totals of nodes, added up for their parents."""
    return done.groupBy(F.col("above").alias("key"), (F.col("depth") - 1).alias("depth"), *keep).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct opening of conversations, the empty one (the root) included.

    Turns follow each other by ``turn``, null first, equal ones by a digest of what they say; a
    repeated row is a further turn. Null roles and texts count as empty. Conversation ids are whole
    numbers; rows without one take no part. ``conversations`` may name conversations that have no
    turns. Without any conversation the result is empty.

    Returns ``conv_id``, the node's smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    conversations that begin with the opening; ``n_children``; ``n_leaves``, childless nodes in the
    subtree; ``saved_tokens``, the words that need no second reading when members share their
    openings, over the subtree; and ``ends_sha256``, a digest of the members that end here.
    """
    paths = _paths(_turns(turns, conversation, turn, role, text))
    first = paths.where("depth = 1").select("conv", F.lit(False).alias("ends"))
    if conversations is not None:
        every = conversations.select(F.col(conversation).cast("long").alias("conv")).where("conv is not null").distinct()
        first = first.union(every.join(first, "conv", "left_anti").withColumn("ends", F.lit(True)))
    root = first.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("key"),
                        F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("n_words"), "ends")
    paths = paths.union(root)
    nodes = settled(paths.groupBy("key").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("above").alias("above"),
        F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"))
        .join(_ends(paths), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))))
    members, deepest = nodes.agg(F.sum("n_convs"), F.max("depth")).first()

    # The turns of all members add up to all turns, so these nodes are MOST_SHARED or fewer, and the root.
    shared = (F.col("n_convs") > max(LEAST_SHARED, (members or 0) // MOST_SHARED)) | (F.col("depth") == 0)
    upper = nodes.where(shared)
    names = upper.select(F.col("key").alias("above"), F.col("conv").alias("parent_conv_id"))
    # Each conversation leaves the shared nodes at one node; that one is the root of its shard.
    shards = (paths.join(F.broadcast(upper.select("key")), "key", "left_anti")
              .groupBy("conv").agg(F.min_by("key", "depth").alias("shard")))
    lower = settled(nodes.where(~shared).join(shards, "conv"))
    roots, others = lower.where("key = shard"), lower.where("key != shard")
    lower = settled(roots.join(F.broadcast(names), "above").unionByName(
        others.join(nodes.select(F.col("key").alias("above"), F.col("conv").alias("parent_conv_id")), "above")))

    done, sent = [], None
    for band in range((deepest or 0) // BAND_TURNS, -1, -1):
        part = lower.where(F.col("depth").between(band * BAND_TURNS, (band + 1) * BAND_TURNS - 1))
        part = part.withColumn("inside", (F.col("key") != F.col("shard")) & (F.col("depth") > band * BAND_TURNS))
        done.append(_forward(part, sent, "shard"))
        sent = _sent(done[-1].where("not inside and key != shard"), "shard")
    below = done[0]
    for part in done[1:]:
        below = below.union(part)
    top = upper.join(F.broadcast(names), "above", "left").withColumn("inside", F.col("depth") > 0)
    top = _forward(top, _sent(below.where("key = shard")), None)
    columns = [F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    return below.select(*columns).union(top.select(*columns))
