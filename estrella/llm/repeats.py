"""Long passages that stand more than once, within a document or across documents.

A byte is repeated when a string of LENGTH bytes that covers it also starts elsewhere. All
such strings are found without comparing documents with each other:

1. Every window of LENGTH bytes picks its least hashed gram as its anchor. Equal windows pick
   the same one, so only windows whose anchors are equal need to meet. Windows in a row with one
   anchor form a stretch. Anchors that occur once are dropped here, which leaves little text.
2. Equal stretches count as one. The different stretches of each anchor go to one task, which
   sorts their suffixes, in symbols of a few bytes that are aligned at the anchor. Neighbours in
   that order that agree long enough hold the same passage, up to a few bytes at either end,
   which are then compared exactly.
3. The repeated parts of the stretches are put back into the documents that hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.links import deal_groups, whole_groups
from estrella.llm.shared_tables import settled, without
from estrella.llm.suffixes import suffix_order
from estrella.llm.text_blocks import TextBlock, blocks, mix, pieces

LENGTH = 400
# Windows are made of this many symbols, less the one that their ends share.
SYMBOLS = 16
# Bytes of stretches whose suffixes are sorted together.
SORTED_BYTES = 1 << 19
# Different stretches of one anchor that a task takes at a time; beyond, they are dealt into blocks.
GROUP_STRETCHES = 2_048

_SPANS = "array<struct<start:long,stop:long>>"


def _gram(length: int) -> int:
    """Bytes of an anchor: the largest power of two within a fifth of a window."""
    return 1 << max(0, (length // 5).bit_length() - 1)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram at each position, and the anchor's position for each window start."""
    gram = _gram(length)
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < gram:
        hashed = hashed[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashed[width:] ^ (hashed[width:] >> np.uint64(29)))
        width *= 2
    hashed = mix(hashed)
    # The position breaks ties and is read back from the minimum.
    least = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
    span, choices = 1, length - gram + 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < choices:
        least = np.minimum(least[:len(least) - (choices - span)], least[choices - span:])
    return hashed, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(block: TextBlock, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text, first and last byte, anchor offset, and both hashes."""
    if len(block.data) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "stop", "lead", "key", "id")}
    hashed, anchor = _anchors(block.data, length)
    valid = np.zeros(len(anchor) + 1, np.int32)
    sized = np.diff(block.bounds) >= length
    np.add.at(valid, block.bounds[:-1][sized], 1)
    np.add.at(valid, block.bounds[1:][sized] - length + 1, -1)
    inside = np.cumsum(valid)[:-1] > 0
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    done = inside.copy()
    done[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
    stop = np.flatnonzero(done) + length
    lead = anchor[first] - first
    text = block.text_of(first)
    same = mix(block.hashes(first, stop) + lead.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return {"text": text, "start": first - block.bounds[text], "stop": stop - block.bounds[text], "lead": lead,
            "key": hashed[anchor[first]].view(np.int64), "id": same.view(np.int64)}


def repeated_windows(parts: list[bytes], leads: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Runs of windows that occur in more than one of the parts: part, first start, last start + 1.

    Every part holds windows of one anchor, which lies ``lead`` bytes after its start.
    """
    size = max(1, length // SYMBOLS)
    whole = length // size - 1  # symbols that every window holds in full
    block = TextBlock(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    begin, end = block.bounds[:-1], block.bounds[1:]
    first = begin + leads % size
    count = (end - first) // size
    owner = np.repeat(np.arange(len(parts)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = first[owner] + size * offset
    _, symbol = np.unique(block.hashes(at, at + size), return_inverse=True)
    # One string of all parts, with a lower symbol after each and the lowest at the end.
    place = np.arange(len(at)) + owner
    text = np.ones(len(at) + len(parts) + 1, np.int64)
    text[place], text[-1] = symbol + 2, 0
    back = np.full(len(text), -1)
    back[place] = np.arange(len(at))
    order = suffix_order(text)
    order = order[back[order] >= 0]
    ranked = back[order]
    fits = count[owner[ranked]] - offset[ranked] >= whole
    order, ranked = order[fits], ranked[fits]
    if len(order) < 2:
        return []
    alike = np.ones(len(order) - 1, bool)
    for step in range(whole):
        alike &= text[order[1:] + step] == text[order[:-1] + step]
    group = np.concatenate([[0], np.cumsum(~alike)])
    many = np.bincount(group)[group] > 1
    group, ranked = group[many].astype(np.uint64), ranked[many]
    # Each group agrees on its full symbols; windows add up to ``size`` bytes before and after them.
    position, part = at[ranked], owner[ranked]
    hit = np.zeros(len(block.data) + 1, bool)
    rest = length - whole * size
    for before in range(size):
        start = position - before
        fits = (start >= begin[part]) & (start + length <= end[part])
        start, own = start[fits], group[fits]
        middle = position[fits]
        tail = middle + whole * size
        keys = mix(mix(own + np.uint64(1)) + block.hashes(start, middle)) + block.hashes(tail, tail + (rest - before))
        by_key = np.argsort(keys)
        equal = keys[by_key[1:]] == keys[by_key[:-1]]
        hit[start[by_key[1:][equal]]] = True
        hit[start[by_key[:-1][equal]]] = True
    runs, stops = block.spans(hit[:-1])
    of = block.text_of(runs)
    return list(zip(of.tolist(), (runs - begin[of]).tolist(), (stops - begin[of]).tolist()))


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Repeated parts (``start``, ``stop``) of stretches (``id``, ``data``) that share an anchor (``key``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(held: dict[int, bytes]) -> pa.RecordBatch:
            ids = np.array(list(held), np.int64)
            leads = np.array([int.from_bytes(d[:4], "little") for d in held.values()], np.int64)
            found = repeated_windows([d[4:] for d in held.values()], leads, length)
            part, start, stop = np.array(found, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(start), pa.array(stop + length - 1)],
                                              names=["id", "start", "stop"])

        held: dict[int, bytes] = {}  # a stretch that came in several parts of its group counts once
        size = 0
        for table in whole_groups(batches):
            key, part = table.column("key").to_numpy(), table.column("part").to_numpy()
            borders = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
            for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(key)]):
                group = table.slice(a, b - a)
                held.update(zip(group.column("id").to_pylist(), group.column("data").to_pylist()))
                size += group.column("data").nbytes if b - a == table.num_rows else sum(map(len, group.column("data").to_pylist()))
                if size > SORTED_BYTES:
                    yield solve(held)
                    held, size = {}, 0
        if held:
            yield solve(held)

    return deal_groups(rows, GROUP_STRETCHES).mapInArrow(run, "id long, start long, stop long")


def _cut_out(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The bytes of the wanted stretches, each after its anchor offset, read from one document."""
    value = F.col(text).cast("string")
    source = docs.select(F.col(key).cast("string").alias("_key"), F.xxhash64(value).alias("_hash"), value.alias("_text"))
    first = (source.groupBy(F.col("_hash").alias("_own")).agg(F.min(F.struct(F.col("_key").alias("k"))).alias("_first")))
    wanted = (wanted.groupBy(F.col("hash").alias("_own")).agg(F.collect_list(F.struct("key", "id", "start", "stop", "lead")).alias("_parts"))
              .join(first, "_own"))
    rows = source.join(wanted, (source["_hash"] == wanted["_own"]) & source["_key"].eqNullSafe(wanted["_first.k"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("_text"), batch.column("_parts")):
                raw, parts = text.as_py().encode("utf-8"), parts.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["key"] for p in parts], pa.int64()), pa.array([p["id"] for p in parts], pa.int64()),
                     pa.array([p["lead"].to_bytes(4, "little") + raw[p["start"]:p["stop"]] for p in parts], pa.binary())],
                    names=["key", "id", "data"])

    return rows.select("_text", "_parts").mapInArrow(run, "key long, id long, data binary")


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``repeats``: byte ranges of each text that strings of ``length`` bytes cover which also start elsewhere.

    Ranges may overlap or touch; texts without any have null. Null counts as the empty text. Texts are
    UTF-8 bytes, and no string reaches across documents. Rows with equal texts repeat each other. ``key``
    only picks the row that a text is read from. An existing column ``repeats`` is replaced.
    """
    value = F.col(text).cast("string")
    docs = without(docs, "repeats")
    source = docs.select(F.xxhash64(value).alias("hash"), value.alias("_text")).where(F.octet_length("_text") >= length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            found = stretches(block, length)
            owner = piece.column("hash").to_numpy()[found.pop("text")]
            yield pa.RecordBatch.from_arrays([pa.array(owner), *map(pa.array, found.values())], names=["hash", *found])

    # Reading the texts twice costs less than storing every stretch, since few are met again.
    found = source.mapInArrow(find, "hash long, start long, stop long, lead long, key long, id long")
    often = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    found = settled(found.join(often, "key"), free_shuffles=True)
    each = settled(found.groupBy("key", "id").agg(*[F.first(c).alias(c) for c in ("hash", "start", "stop", "lead")],
                                                  F.count("*").alias("n")))
    several = each.groupBy("key").agg(F.count("*").alias("different")).where("different > 1").select("key")
    parts = _compare(settled(_cut_out(docs, each.join(several, "key"), key, text), free_shuffles=True), length)
    # A stretch that stands more than once is repeated as a whole.
    parts = parts.union(each.where("n > 1").select("id", F.lit(0).cast("long"), F.col("stop") - F.col("start")))
    parts = parts.select("id", F.col("start").alias("_from"), F.col("stop").alias("_to"))
    spans = (found.join(parts, "id").groupBy(F.col("hash").alias("_hash"))
             .agg(F.collect_set(F.struct((F.col("start") + F.col("_from")).alias("start"),
                                         (F.col("start") + F.col("_to")).alias("stop"))).alias("repeats")))
    return docs.withColumn("_hash", F.xxhash64(value)).join(spans, "_hash", "left").drop("_hash")


def _kept(text: str | None, repeats: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes in all, bytes removed, runs removed, and the bytes that stay."""
    raw = (text or "").encode("utf-8")
    kept, at, removed, runs = [], 0, 0, 0
    for start, stop in sorted((r["start"], r["stop"]) for r in repeats or ()):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
            at = start
        removed += max(0, stop - at)
        at = max(at, stop)
    kept.append(raw[at:])
    return len(raw), removed, runs, b"".join(kept)


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without their repeated passages; those that lose all their text go.

    Columns stay as they are. A character that a cut leaves in part is removed with it.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # so that no name clashes
    body = f"c{names.index(text)}"
    found = with_repeats(plain.withColumn(body, F.col(body).cast("string")), f"c{names.index(key)}", body, length)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields if f.name != "repeats")

    # One pass over whole rows: a function of the text alone would run for the filter and again for the result.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, body):
                texts, repeats = rows.column(body), rows.column("repeats")
                # One text's ranges at a time become Python objects.
                left = pa.array((t.as_py() if not r.is_valid else _kept(t.as_py(), r.as_py())[3].decode("utf-8", "ignore")
                                 for t, r in zip(texts, repeats)), pa.string())
                rows = rows.set_column(rows.schema.get_field_index(body), body, left).drop_columns(["repeats"])
                yield rows.filter(pc.or_(repeats.is_null(), pc.fill_null(pc.greater(pc.binary_length(left), 0), False)))

    return found.mapInArrow(cut, fields).toDF(*names)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its long repeated passages: how much they hold, a digest of the rest, and the rest.

    The digest covers all bytes that stay; ``text`` leaves out those that form no character after a cut. Null stays null.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("text")
                rows = [_kept(t.as_py(), r.as_py()) for t, r in zip(texts, piece.column("repeats"))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                     pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows], pa.string()),
                     pa.array([r[3].decode("utf-8", "ignore") if t.is_valid else None for t, r in zip(texts, rows)], pa.string())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return with_repeats(docs).select("doc_id", "text", "repeats").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
