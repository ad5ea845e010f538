"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a fixed pattern; each piece is merged on its own by the ranks of
a vocabulary file, lowest rank first and leftmost first among equals. The merge loop
keeps its candidates in a queue of one bucket per rank. Two levels of bitmaps say
which buckets hold entries, so the next rank is found with two find-first-set steps
and a piece of n bytes costs about n steps, however long it is. Entries of pairs that
have changed since they were queued are skipped when they come up. Short pieces are
merged many at a time: they share one queue, and a bucket's merges are array operations.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.shared_tables import without
from estrella.llm.text_blocks import pieces

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 150_000
LONGEST_CACHED = 64
# Sharing a queue pays from so many pieces on; from the second figure on they are merged at once.
SHARED_FROM = 4_000
SHARED_MOST = 40_000
# Bound of the texts that are looked through together for new pieces. More is faster, but all their
# pieces are held at once; where the ids are kept too, less leaves room for them.
GATHERED_BYTES = 8 << 20
GATHERED_WITH_IDS = 1 << 20
_LOW = 8
_MASK = (1 << _LOW) - 1


# Contractions, then letters, numbers or other marks with at most one space before, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranges(kind: str) -> str:
    """The characters up to U+FFFF with a Unicode property, as ranges of a character class."""
    import regex

    runs = chain(regex.finditer(kind + "+", "".join(map(chr, range(0xD800)))),
                 regex.finditer(kind + "+", "".join(map(chr, range(0xE000, 0x10000)))))
    return "".join(f"\\u{ord(run.group()[0]):04x}-\\u{ord(run.group()[-1]):04x}" for run in runs)


@functools.cache
def splitters() -> tuple:
    """Functions that split a text by ``SPLIT``: one for texts up to U+FFFF, one for any text.

    The first writes the properties out as ranges, which the standard library tests faster.
    """
    import regex

    letter, number, space = _ranges(r"\p{L}"), _ranges(r"\p{N}"), _ranges(r"\p{White_Space}")
    narrow = re.compile(f" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+"
                        f"|[{space}]+(?![^{space}])|[{space}]+")
    return narrow.findall, regex.compile(SPLIT).findall


class BytePairs(dict):
    """A vocabulary; as a mapping, it holds the ids of pieces met so far (bounded)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.filled = [0] * ((len(self.tokens) >> _LOW) + 1)
        self.narrow, self.wide = splitters()

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.merge(piece.encode("utf-8"))
        if len(piece) <= LONGEST_CACHED:
            if len(self) < 2 * CACHED_PIECES:
                self[piece] = ids
        return ids

    @functools.cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """Every way to join two tokens into a third: numbers of the pairs, ascending, and the third's rank."""
        width, find = len(self.tokens) + 1, self.ranks.get
        found = {left * width + right: rank for token, rank in self.ranks.items() for k in range(1, len(token))
                 if (left := find(token[:k])) is not None and (right := find(token[k:])) is not None}
        pairs = np.fromiter(found, np.int64, len(found))
        order = np.argsort(pairs)
        return (np.append(pairs[order], width * width),
                np.append(np.fromiter(found.values(), np.int32, len(found))[order], np.int32(-1)))

    def merge_many(self, pieces: list[str]) -> None:
        """Merge short pieces in one queue and remember their ids.

        Pieces stand side by side with a mark between them that joins with nothing. All valid
        positions of the lowest rank merge at once. That equals merging them one by one unless a
        merge makes a pair of lower rank; pieces in which that happens are merged alone.
        """
        pairs, ranks = self.joins
        width = len(self.tokens) + 1
        raw = [piece.encode("utf-8") for piece in pieces]
        ends = np.cumsum([len(x) + 1 for x in raw]) - 1
        byte_rank = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        token = byte_rank[np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)]
        token[ends] = width - 1
        n = len(token)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        alive = np.ones(n, bool)

        def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Rank of each pair, -1 for pairs that do not join."""
            pair = left.astype(np.int64) * width + right
            at = pairs.searchsorted(pair)
            return np.where(pairs[at] == pair, ranks[at], np.int32(-1))

        rank_at = np.append(joined(token[:-1], token[1:]), np.int32(-1))
        order = np.argsort(rank_at, kind="stable")
        order = order[np.searchsorted(rank_at[order], 0):]
        starts = np.flatnonzero(np.diff(rank_at[order], prepend=-1))
        buckets = {int(rank_at[some[0]]): some.tolist() for some in np.split(order, starts[1:]) if len(some)}
        low, high = [0] * len(self.filled), 0
        for rank in buckets:
            low[rank >> _LOW] |= 1 << (rank & _MASK)
            high |= 1 << (rank >> _LOW)
        alone = []
        while high:
            h = (high & -high).bit_length() - 1
            word = low[h]
            rank = h << _LOW | (word & -word).bit_length() - 1
            low[h] = word = word & (word - 1)
            if not word:
                high &= high - 1
            at = np.array(sorted(set(buckets.pop(rank))))
            at = at[rank_at[at] == rank]
            gone = after[at]
            if (gone[:-1] == at[1:]).any():  # of overlapping pairs, the leftmost merges
                last, kept = -1, []
                for i, following in zip(at.tolist(), gone.tolist()):
                    if i != last:
                        kept.append(i)
                        last = following
                at = np.array(kept)
                gone = after[at]
            end = after[gone]
            token[at], after[at], before[end] = rank, end, at
            rank_at[gone], alive[gone] = -1, False
            changed = np.concatenate([before[at], at])
            new = rank_at[changed] = joined(token[changed], token[after[changed] % n])
            for i, r in zip(changed.tolist(), new.tolist()):
                if r < 0:
                    continue
                if r in buckets:
                    buckets[r].append(i)
                else:
                    buckets[r] = [i]
                    low[r >> _LOW] |= 1 << (r & _MASK)
                    high |= 1 << (r >> _LOW)
                if r < rank:
                    alone.append(i)
        alive[ends] = False
        ids, stops = token[alive].tolist(), np.cumsum(alive)[ends].tolist()
        start = 0
        for piece, stop in zip(pieces, stops):
            self[piece] = tuple(ids[start:stop])
            start = stop
        for i in set(np.searchsorted(ends, alone).tolist()):
            self[pieces[i]] = self.merge(raw[i])

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece.

        ``buckets`` queues positions under the rank of the pair that starts there; bit r of
        ``low[h]`` says that bucket h * 256 + r holds some, and bit h of ``high`` that
        ``low[h]`` is not zero. Parts are linked by where they end and where the part
        before them starts.
        """
        find = self.ranks.get
        whole = find(piece)
        if whole is not None:
            return (whole,)
        low, high, buckets = self.filled, 0, {}
        n = len(piece)
        after = list(range(1, n + 2))
        before = list(range(-1, n))
        pair = [find(piece[i:i + 2]) for i in range(n - 1)]
        pair += [None, None]
        for i, rank in enumerate(pair):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    low[rank >> _LOW] |= 1 << (rank & _MASK)
                    high |= 1 << (rank >> _LOW)
        while high:
            h = (high & -high).bit_length() - 1
            word = low[h]
            rank = h << _LOW | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                low[h] = word = word & (word - 1)
                if not word:
                    high &= high - 1
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = None
            if end < n:
                before[end] = i
                pair[i] = find(piece[i:after[end]])
            else:
                pair[i] = None
            left = before[i]
            if left >= 0:
                pair[left] = find(piece[left:end])
            for start in (left, i):
                if start >= 0 and (rank := pair[start]) is not None:
                    if rank in buckets:
                        heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        low[rank >> _LOW] |= 1 << (rank & _MASK)
                        high |= 1 << (rank >> _LOW)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return tuple(ids)

    def split(self, text: str) -> list[str]:
        narrow = len(text.encode("utf-16-le")) == 2 * len(text)
        return self.narrow(text) if narrow else self.wide(text)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text; new pieces of many texts are merged together."""
        split, new = [], set()
        for number, text in enumerate(texts, 1):
            if not split and len(self) > CACHED_PIECES:
                self.clear()
            split.append(self.split(text))
            new.update(piece for piece in set(split[-1]) if piece not in self)
            if len(new) >= SHARED_MOST or number == len(texts):
                short = [piece for piece in new if len(piece) <= LONGEST_CACHED]
                if len(short) >= SHARED_FROM:
                    self.merge_many(short)
                for found in split:
                    yield list(chain.from_iterable(map(self.__getitem__, found)))
                split, new = [], set()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a rank file, read once per process."""
    return BytePairs(path)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _per_text(docs: DataFrame, text: str, added: str, path: str, make, gathered: int) -> DataFrame:
    """Replace the text column, and any column named as an added one, by what ``make`` tells of each text.

    ``make`` gets the vocabulary, the text and its ids.
    """
    new = [part.split()[0] for part in added.split(", ")]
    source = without(docs.withColumn("_text", F.col(text).cast("string")), text, *new)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    types = [pa.int64() if part.split()[1] == "long" else pa.list_(pa.int32()) if "array" in part else
             pa.bool_() if "boolean" in part else pa.string() for part in added.split(", ")]
    names = [*source.columns[:-1], *new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(path)
        for batch in batches:
            for piece in pieces(batch, "_text", gathered):
                texts = [x or "" for x in piece.column("_text").to_pylist()]
                made = [make(pairs, x, ids) for x, ids in zip(texts, pairs.encode_all(texts))]
                columns = zip(*made) if made else [[] for _ in types]
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:-1], *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return source.mapInArrow(run, fields + added)


def encode_texts(docs: DataFrame, text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Replace each text by its token ids.

    Returns the other columns, ``token_ids``, ``n_tokens`` and ``exact``, which says that
    decoding the ids gave the text back. Null counts as the empty text and has no ids. Texts
    are encoded where they lie, each on its own; no rows move between tasks.
    """
    path = rank_file or default_rank_file()

    def make(pairs: BytePairs, value: str, ids: list[int]) -> tuple:
        return ids, len(ids), pairs.decode(ids) == value.encode("utf-8")

    return _per_text(docs, text, "token_ids array<int>, n_tokens long, exact boolean", path, make, GATHERED_WITH_IDS)


def token_digests(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes.

    Compares encodings between runs or libraries without storing the ids.
    """
    path = rank_file or default_rank_file()

    def make(pairs: BytePairs, value: str, ids: list[int]) -> tuple:
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(pairs.decode(ids)).hexdigest())

    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return _per_text(docs, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", path, make, GATHERED_BYTES)
