import math

import numpy as np

from estrella.llm.neighbours import best_products, embedding_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _best(rows, queries, k=5):
    out = set()
    for q, v in queries:
        found = sorted((-int(np.dot(v, x)), i) for i, x in rows if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(found)}
    return out


def test_embeddings(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    rows = [(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in table]
    got = {tuple(r) for r in embedding_neighbours(spark, sf01).collect()}
    assert got == _best(rows, [r for r in rows if r[0] % 50 == 0])


def test_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(400)] + [(i, [3, 3, 3, 3]) for i in range(400, 700)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (None, [9.0] * 4)]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x")
                                   for i, v in rows + odd], SCHEMA)
    got = {tuple(r) for r in best_products(table, table.where("vec_id % 20 = 0")).collect()}
    assert got == _best(rows, [r for r in rows if r[0] % 20 == 0])
    few = table.where("vec_id < 3")
    assert best_products(few, few).count() == 6
    assert best_products(table.limit(0), table).count() == 0


def test_large_negative_products(spark):
    rows = [(0, [-3000.0, -1.0])] + [(i, [1000.0 * i, 1.0]) for i in range(1, 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert {tuple(r) for r in best_products(table, table).collect()} == _best(rows, rows)


def test_queries_are_not_broadcast(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 10, 8).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in rows], SCHEMA)
    best = best_products(table, table.where("vec_id % 100 = 0"))
    assert {tuple(r) for r in best.collect()} == _best(rows, [r for r in rows if r[0] % 100 == 0])
    # The queries are repeated for every part of the data, which Spark's size estimates do not see.
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()
