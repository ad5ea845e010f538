import numpy as np

from estrella.llm import hard_negatives as hn
from estrella.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, match string"


def _mined(rows, anchors, k=5):
    out = set()
    for a, v, label in anchors:
        scored = sorted((-int(np.dot(v, x)), i, other) for i, x, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fit = [(-s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, n + 1, i, -p, s) for n, (s, i) in enumerate(fit[:k])}
    return out


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "STRIPE_ROWS", 200)
    monkeypatch.setattr(hn, "ANCHORS_TOGETHER", 20)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 10, 6).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(i, [5, 5, 5, 5, 5, 5], i % 4) for i in range(900, 1300)]  # a very common vector
    odd = [(2000, None, 1), (2001, [1.0, None] * 3, 1), (2002, [float("nan")] * 6, 1), (2003, [9.0] * 6, None), (None, [9.0] * 6, 1)]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x")
                                   for i, v, label in rows + odd], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 25 = 0 or vec_id is null")).collect()]
    want = _mined(rows, [r for r in rows if r[0] % 25 == 0])
    assert want and len(got) == len(want) and set(got) == want


def test_few_rows(spark):
    rows = [(0, [4.0, 0.0], 1), (1, [4.0, 1.0], 1), (2, [4.0, -9.0], 2), (3, [3.0, 0.0], 2), (4, [-4.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(table, table).collect()} == _mined(rows, rows)
    assert mine_hard_negatives(table.limit(0), table).count() == 0
    assert mine_hard_negatives(table, table.limit(0)).count() == 0


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(2)
    centres = np.eye(12) * 100
    x = (centres[:, None] + rng.normal(size=(12, 80, 12))).reshape(-1, 12)
    square = (x ** 2).sum(axis=1).max()
    nodes, leaves = hn.grow(hn.lengthened(x, square))
    for node in nodes:
        node.low = np.full((len(node.points),) * 2, np.inf)
        node.high = -node.low

    def seen(number, near, gap):
        for place in np.unique(near):
            some, node = gap[near == place], nodes[number]
            node.low[:, place] = np.minimum(node.low[:, place], some.min(axis=0))
            node.high[:, place] = np.maximum(node.high[:, place], some.max(axis=0))

    leaf = hn.descend(nodes, hn.lengthened(x, square), seen)
    q = np.hstack([x[:1], [[0.0]]])
    near = np.sqrt((x[0] ** 2).sum() + square - 2 * x @ x[0])
    use = hn.leaves_to_search(nodes, leaves, q, np.array([0.0]), np.array([np.sort(near)[20]]))[0]
    assert set(leaf[near <= np.sort(near)[20]]) <= set(np.flatnonzero(use))
    assert use.sum() < leaves / 2
