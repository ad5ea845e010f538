"""Format reply trees as conversations for chat training.

Messages point to the message they answer. Self-joins that double their reach find,
for every message, its root, its depth and the score of the path down to it; every
message that nobody answers ends a path. The best paths of each tree are chosen and
each is written as one conversation, with marks around turns and control strings inside
texts escaped, so that the conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrella.llm.shared_tables import settled
from estrella.operators.keys import surrogate_keys

TURN_START, TURN_END = "<|turn|>", "<|end|>"
# Control strings of common chat templates, without their first character; in texts, a backslash
# goes in between. Backslashes that already stand there are kept, so one step back restores the text.
_CONTROL = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_TO_ESCAPE = rf"([<\[])(\\*)(?={_CONTROL})"
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(re.escape(TURN_START) + "(.*?)\n(.*?)" + re.escape(TURN_END) + "\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\$2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def escaped_role(role: Column) -> Column:
    """Role on one line, without control strings."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the escaped text's start and end, of each turn of a formatted conversation."""
    return [(unescape_role(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(formatted)]


def _paths(links: DataFrame, best: int | None) -> DataFrame:
    """Messages of every chosen path: ``path`` (its last message), ``rank``, ``_id`` and ``_depth``.

    ``links`` has ``_id``, ``_up`` (null at a root) and ``_score``.
    """
    # steps[k] leads from a message to the one 2**k above it, with the score of what lies between.
    at = settled(links.select("_id", "_up", F.col("_score").alias("_sum"), F.lit(1).alias("_depth"),
                              F.col("_id").alias("_root")))
    steps, waiting = [], at.where("_up is not null").count()
    while waiting:
        steps.append(at.where("_up is not null").select("_id", "_up", F.col("_depth").alias("_far")))
        above = at.select(F.col("_id").alias("_up"), F.col("_up").alias("_next"), F.col("_sum").alias("_more"),
                          F.col("_depth").alias("_far"), F.col("_root").alias("_top"))
        at = settled(at.join(above, "_up", "left").select(
            "_id", F.col("_next").alias("_up"), (F.col("_sum") + F.coalesce("_more", F.lit(0.0))).alias("_sum"),
            (F.col("_depth") + F.coalesce("_far", F.lit(0))).alias("_depth"),
            F.coalesce("_top", "_root").alias("_root")))
        waiting, before = at.where("_up is not null").count(), waiting
        if waiting == before:  # only messages that answer each other in a circle are left
            break
    at = at.where("_up is null")
    answered = links.select(F.col("_up").alias("_id")).where("_id is not null").distinct()
    order = Window.partitionBy("_root").orderBy(F.desc("_sum"), F.desc("_depth"), "_id")
    ends = at.join(answered, "_id", "left_anti").withColumn("rank", F.row_number().over(order))
    ends = settled(ends.select(F.col("_id").alias("path"), "_root", "rank", "_depth"))
    # In a tree with one path, every message is on it.
    single = ends.groupBy("_root").agg(F.count("*").alias("n"), F.first("path").alias("path")).where("n = 1")
    found = at.join(single, "_root").select("path", F.lit(1).alias("rank"), "_id", "_depth")
    forked = ends.join(single, "_root", "left_anti").where(F.lit(True) if best is None else F.col("rank") <= best)
    if forked.isEmpty():
        return found
    on_path = forked.select("path", "rank", F.col("path").alias("_id"), "_depth")
    for step in reversed(steps):
        above = on_path.join(step, "_id").select("path", "rank", F.col("_up").alias("_id"),
                                                 (F.col("_depth") - F.col("_far")).alias("_depth"))
        on_path = settled(on_path.union(above))
    return found.union(on_path)


def formatted_turns(messages: DataFrame, id: str = "id", parent: str = "parent", role: str = "role",
                    text: str = "text", score: str | None = None, best: int | None = None) -> DataFrame:
    """One row per turn of each conversation that :func:`format_conversations` makes, for any length.

    Returns ``path``, ``rank``, ``turn`` from 1, ``head`` (mark and role), ``body`` (escaped text) and
    ``learn`` (whether the text is under the loss mask). Heads and bodies in the order of their turns,
    each body followed by the end mark and a line feed, are the formatted conversation.
    """
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    links = messages.select(F.col(id).alias("_id"), F.col(parent).alias("_parent"), value.alias("_score"))
    known = links.select(F.col("_id").alias("_parent"), F.col("_id").alias("_up"))
    links = settled(links.join(known, "_parent", "left").select("_id", "_up", "_score"))
    turns = messages.select(
        F.col(id).alias("_id"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    turns = turns.select("_id", (F.col("role") == "assistant").alias("learn"),
                         F.concat(F.lit(TURN_START), escaped_role(F.col("role")), F.lit("\n")).alias("head"),
                         escaped(F.col("text")).alias("body"))
    return _paths(links, best).join(turns, "_id").select("path", "rank", F.col("_depth").alias("turn"), "head", "body", "learn")


def format_conversations(messages: DataFrame, id: str = "id", parent: str = "parent", role: str = "role",
                         text: str = "text", score: str | None = None, best: int | None = None) -> DataFrame:
    """One formatted conversation per root-to-leaf path.

    Returns ``path`` (id of the path's last message), ``rank`` within its tree (highest total
    score first; then the longest, then the smaller id), ``n_turns``, ``formatted`` and
    ``loss_spans``: start and end, in code points, of each assistant text under the loss mask.
    ``best`` keeps the first ranks of each tree. Ids must be unique and not null. A message whose
    parent is null or missing starts a tree; messages that answer each other in a circle belong to
    none. Null roles and texts are empty. A conversation must fit in one row.
    """
    paths = (formatted_turns(messages, id, parent, role, text, score, best).groupBy("path", "rank")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "head", "body", "learn"))).alias("_turns")))
    whole = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(TURN_END) + 1).alias("at"),
                        F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return paths.select("path", "rank", F.size("_turns").cast("long").alias("n_turns"), whole.alias("formatted"),
                        F.aggregate("_turns", start, add, lambda done: done["spans"]).alias("loss_spans"))


def threads(rows: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """Messages of plain threads, each the answer to the one before it.

    Equal turn numbers are ordered by role and text; rows without a thread form one thread.
    """
    rows = rows.select(F.col(thread).alias("thread"), F.col(turn).alias("_turn"), F.col(role).alias("role"),
                       F.col(text).alias("text"))
    # Numbered over all threads, so that a long thread is sorted by many tasks.
    rows = surrogate_keys(rows, "_n", ["thread", "_turn", "role", "text"], cheap_input=True)
    first = rows.groupBy(F.col("thread").alias("_thread")).agg(F.min("_n").alias("_first"))
    message = lambda n: F.struct("thread", n.alias("n"))
    return (rows.join(first, F.col("thread").eqNullSafe(F.col("_thread")))
            .select(message(F.col("_n")).alias("id"), F.when(F.col("_n") > F.col("_first"), message(F.col("_n") - 1)).alias("parent"),
                    "role", "text"))


class _Digest:
    """Running sizes and digests of one conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.whole, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learn: bool) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.whole.update(f"{role}\n{text}\n".encode())
            if learn:
                self.loss_chars += len(text)
                self.learnt.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.whole.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format threads of turns and read them back: sizes and digests of turns and of learnt text.

    Two runs, or another implementation, can be compared without storing the conversations.
    """
    made = (formatted_turns(threads(rows)).select(F.col("path.thread").alias("conv_id"), "turn", "head", "body", "learn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn"))
    kind = made.schema["conv_id"].dataType.simpleString()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns pass one by one, so a conversation may be longer than memory."""
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        digest: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, head, body, learn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "body", "learn"))):
                if digest is None or digest.conv_id != conv_id:
                    done += [digest.row()] if digest else []
                    digest = _Digest(conv_id)
                digest.add(head + body + TURN_END + "\n", learn)
            own = batch.schema.field("conv_id").type
            types = [own, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(digest.row(), types)], names=names)

    return made.mapInArrow(read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
