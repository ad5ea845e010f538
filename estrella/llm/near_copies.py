"""Near copies among documents, found through shared MinHash coordinates.

Two documents are linked when their sets of five-word shingles overlap by at least a set
share. A signature holds the least shingle under each of COORDINATES hash functions; two
linked documents agree on most of them. Documents are posted under each coordinate and
value. Pairs that agree on m coordinates must share one of the first COORDINATES - m + 1,
so only this prefix is posted; the other coordinates are counted when a shared posting brings two documents together. Documents that postings
connect are then compared on their full sets, and only links confirmed there count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.links import Linked, components, link_groups
from estrella.llm.shared_tables import settled
from estrella.llm.text_blocks import TextBlock, blocks, mix, shingle_hashes

WORDS = 5
MIN_SIMILAR_PERCENT = 85
COORDINATES = 32
# Largest accepted share of links, among those just at the least similarity, that signatures miss.
MISSED = 1e-6

_rng = np.random.default_rng(2024)
_TURN = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_FACTOR = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates on which all but MISSED of the pairs of this similarity agree."""
    share, missed = percent / 100, 0.0
    for n in range(COORDINATES):
        missed += math.comb(COORDINATES, n) * share ** n * (1 - share) ** (COORDINATES - n)
        if missed > MISSED:
            return max(1, n)
    return COORDINATES


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending in each, and where each text's begin.

    A text of fewer than WORDS words has its whole word sequence as one shingle; one without
    words has none.
    """
    block = block.lowered()
    starts, ends = block.words()
    owner = block.text_of(starts)
    words = block.hashes(starts, ends)
    count = np.bincount(owner, minlength=block.count)
    first = np.cumsum(count) - count
    grams = shingle_hashes(words, WORDS)
    whole = owner[:len(grams)] == owner[WORDS - 1:]
    grams, owner = grams[whole], owner[:len(whole)][whole]
    size = np.maximum(count - WORDS + 1, 0)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for width in range(1, WORDS):
            of = count[short] == width
            extra[of] = shingle_hashes(words, width)[first[short[of]]] + np.uint64(width)
        grams = np.insert(grams, (np.cumsum(size) - size)[short], extra)
        size[short] = 1
    begin = np.concatenate([[0], np.cumsum(size)])
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[begin[:-1][size > 0]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[begin]


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: ``_key``, ``_text_hash``, ``n_shingles``, ``_set`` (equal for equal sets), ``_signature``."""
    value = F.col(text).cast("string")
    source = docs.select(F.col(key).cast("long").alias("_key"), F.xxhash64(value).alias("_text_hash"), value.alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            grams, begin = shingle_sets(block)
            size = np.diff(begin)
            some = np.flatnonzero(size)
            signature = np.zeros((block.count, COORDINATES), np.uint32)
            same = np.zeros(block.count, np.uint64)
            if len(some):
                for i in range(COORDINATES):
                    least = np.minimum.reduceat((grams ^ _TURN[i]) * _FACTOR[i], begin[:-1][some])
                    signature[some, i] = least >> np.uint64(32)
                same[some] = mix(np.add.reduceat(mix(grams), begin[:-1][some]) + size[some].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:2], pa.array(size.astype(np.int64)), pa.array(same.view(np.int64)),
                 pa.array([row.tobytes() for row in signature], pa.binary())],
                names=["_key", "_text_hash", "n_shingles", "_set", "_signature"])

    return source.mapInArrow(run, "_key long, _text_hash long, n_shingles long, _set long, _signature binary")


def _postings(sets: DataFrame, prefix: int) -> DataFrame:
    """Each set under the coordinate and value pairs of its prefix."""
    place = np.arange(1, prefix + 1, dtype=np.uint64) << np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column("data").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            keys = mix((signature[:, :prefix].astype(np.uint64) + place).ravel())
            ids = np.repeat(batch.column("id").to_numpy(), prefix)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids)], names=["key", "id"])

    return sets.select("id", "data").mapInArrow(run, "key long, id long")


def agreeing(signatures: list[bytes], matches: int) -> Linked:
    """Rows whose signatures agree on at least ``matches`` coordinates."""
    matrix = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES)
    return lambda row, others: (matrix[others] == matrix[row]).sum(axis=1) >= matches


def overlapping(sets: list[bytes], percent: int) -> Linked:
    """Rows whose shingle sets overlap by at least ``percent`` of their union."""
    size = np.array([len(s) // 8 for s in sets])
    begin = np.cumsum(size) - size
    _, member = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    marked = np.zeros(int(member.max(initial=0)) + 1, np.int32)

    def linked(row: int, others: np.ndarray) -> np.ndarray:
        own = member[begin[row]:begin[row] + size[row]]
        marked[own] = 1
        hit = np.zeros(len(others), bool)
        # Sets of too different size cannot overlap enough.
        near = np.flatnonzero((100 * size[others] >= percent * size[row])
                              & (percent * size[others] <= 100 * size[row]))
        for some in np.array_split(near, len(near) * max(1, int(size[row])) // (1 << 20) + 1):
            if len(some):
                sizes = size[others[some]]
                first = np.cumsum(sizes) - sizes
                at = np.repeat(begin[others[some]] - first, sizes) + np.arange(sizes.sum())
                both = np.add.reduceat(marked[member[at]], first)
                hit[some] = 100 * both >= percent * (sizes + size[row] - both)
        marked[own] = 0
        return hit

    return linked


def _full_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``id`` and shingle set (``data``) of the wanted sets, read from one document of each."""
    value = F.col(text).cast("string")
    source = docs.select(F.col(key).cast("long").alias("_key"), F.xxhash64(value).alias("_text_hash"), value.alias("_text"))
    same = source["_key"].eqNullSafe(wanted["_first"]) & (source["_text_hash"] == wanted["_first_text"])
    rows = source.join(wanted, same).select("key", "id", "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            grams, begin = shingle_sets(block)
            sets = [grams[a:b].tobytes() for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.array(sets, pa.binary())], names=["key", "id", "data"])

    return rows.mapInArrow(run, "key long, id long, data binary")


def _labelled(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Per row: ``_key``, ``_text_hash``, ``n_shingles``, ``component_id``, and ``_best_text``.

    The last is the text hash of the one document that stands for the row's group, whose key is
    ``component_id``. Rows without words stand for themselves.
    """
    matches = least_matches(percent)
    rows = settled(_sketches(docs, key, text))
    first = F.min(F.struct(F.col("_key").isNull().alias("none"), "_key", "_text_hash"))
    sets = settled(rows.where("n_shingles > 0").groupBy(F.col("_set").alias("id"))
                   .agg(F.first("_signature").alias("data"), first.alias("_doc"))
                   .select("id", "data", F.col("_doc._key").alias("_first"), F.col("_doc._text_hash").alias("_first_text")))
    posted = _postings(sets, COORDINATES - matches + 1)
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    near = components(link_groups(posted.join(shared, "key").join(sets.select("id", "data"), "id")
                                  .select("key", "id", "data"), partial(agreeing, matches=matches)))
    wanted = near.select(F.col("component").alias("key"), "id").join(sets.drop("data"), "id")
    groups = components(link_groups(settled(_full_sets(docs, settled(wanted), key, text)), partial(overlapping, percent=percent)))
    labelled = (sets.select("id", "_first", "_first_text").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    best = F.min(F.struct(F.col("_first").isNull().alias("none"), "_first", "_first_text"))
    least = labelled.groupBy("component").agg(best.alias("_best"))
    labels = labelled.join(least, "component").select(
        F.col("id").alias("_set"), F.col("_best._first").alias("component_id"), F.col("_best._first_text").alias("_best_text"))
    known = rows.where("n_shingles > 0").join(labels, "_set")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("_key")).withColumn("_best_text", F.col("_text_hash"))
    names = ["_key", "_text_hash", "n_shingles", "component_id", "_best_text"]
    return known.select(*names).union(alone.select(*names))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = MIN_SIMILAR_PERCENT) -> DataFrame:
    """Group documents that a chain of links connects; ``percent`` is the least similarity of a link.

    Returns one row per document: ``key``, ``n_shingles``, ``component_id`` (the smallest key of its
    group) and ``kept`` (whether its key is that one). Words are lower-cased in A-Z. Texts that are
    null or hold no words are linked with nothing. Rows with equal sets count as one in the search,
    so many copies of a text cost no more than one. Rows that share a key share its ``kept``; a null
    key is kept only when its whole group has none.
    """
    return _labelled(docs, key, text, percent).select(
        F.col("_key").alias(key), "n_shingles", "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = MIN_SIMILAR_PERCENT) -> DataFrame:
    """The documents that stay when each group keeps exactly one row; all columns as they were.

    The row with the smallest key stays, also where keys repeat or are null. Texts that are null or
    hold no words all stay.
    """
    same = F.col("_key").eqNullSafe(F.col("component_id")) & (F.col("_text_hash") == F.col("_best_text"))
    # Rows that go, and those that stay once though they stand several times.
    marks = settled(_labelled(docs, key, text, percent).where("n_shingles > 0")
                    .groupBy(F.col("_key").alias("_gone"), F.col("_text_hash").alias("_gone_text"))
                    .agg(F.first(same).alias("_stays"), F.count("*").alias("n")).where("not _stays or n > 1"))
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # so that no name clashes
    plain = (plain.withColumn("_key", F.col(f"c{names.index(key)}").cast("long"))
             .withColumn("_text_hash", F.xxhash64(F.col(f"c{names.index(text)}").cast("string"))))
    marked = lambda m: plain["_key"].eqNullSafe(m["_gone"]) & (plain["_text_hash"] == m["_gone_text"])
    several = marks.where("_stays")
    once = plain.join(several, marked(several), "left_semi").dropDuplicates(["_key", "_text_hash"])
    return plain.join(marks, marked(marks), "left_anti").union(once).select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(names)])


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
