import zlib
from collections import Counter, defaultdict

from estrella.llm.sharding import balance_shards, difference, document_shards

SCHEMA = "doc_id long, text string, shard string"


def test_differencing_splits_evenly():
    sizes = [8, 7, 6, 5, 4, 3, 3]
    total = Counter()
    for size, shard in zip(sizes, difference(sizes, 3)):
        total[shard] += size
    assert sorted(total.values()) == [12, 12, 12]


def test_documents(spark, sf001):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_shards(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    total, slots, shard_of = Counter(), defaultdict(list), {}
    for r in rows:
        raw = docs[r["doc_id"]].encode()
        assert r["size"] == len(raw) + 1 and r["text_crc32"] == zlib.crc32(raw)
        assert shard_of.setdefault(raw, r["shard"]) == r["shard"]
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) < 0.01 * sum(total.values())


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "y"), (None, "a" * 5000, None), (2, "b", "x"), (2, "b", "x"), (3, "ñ", None)]
    out = balance_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    assert sorted(r["size"] for r in out) == [1, 1, 2, 2, 3, 5001]
    assert {r["shard"] for r in out if r["size"] < 5000} != {r["shard"] for r in out if r["size"] > 5000}
    assert balance_shards(spark.createDataFrame([], SCHEMA)).count() == 0
