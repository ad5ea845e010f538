"""Generic operators against brute-force versions on small inputs with a hot group."""

import random

from pyspark.sql import functions as F

from estrella.functions.numeric import round_ratio, share_text
from estrella.functions.text import normalize_description
from estrella.operators.keys import surrogate_keys
from estrella.operators.sequence import with_next


def test_surrogate_keys_are_consecutive_in_key_order(spark):
    rng = random.Random(7)
    # A hot leading key (a third of the rows) and scattered others, shuffled.
    rows = [(7, i) for i in range(300)] + [(rng.randint(0, 10_000), i) for i in range(600)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a long, b long").repartition(13)
    keyed = surrogate_keys(df, "k", ["a", "b"], num_partitions=9).collect()
    got = [(r["a"], r["b"], r["k"]) for r in keyed]
    expected = [(a, b, i + 1) for i, (a, b) in enumerate(sorted(rows))]
    assert sorted(got) == expected


def test_surrogate_keys_from_zero_and_empty_input(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a long")
    assert [r["k"] for r in surrogate_keys(df, "k", ["a"], start=0).orderBy("a").collect()] == [0, 1, 2]
    assert surrogate_keys(df.limit(0), "k", ["a"]).count() == 0


def test_with_next_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        g = 42 if i % 3 == 0 else rng.randint(1, 40)  # group 42 holds a third of the rows
        rows.append((g, rng.randint(0, 500), i))
    df = spark.createDataFrame(rows, "g long, t long, id long").repartition(7)
    got = {r["id"]: r["next_t"] for r in with_next(df, "g", ["t", "id"], ["t"], num_partitions=11).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted((t, i) for gg, t, i in rows if gg == g)
        for (t, i), nxt in zip(seq, seq[1:] + [None]):
            expected[i] = None if nxt is None else nxt[0]
    assert got == expected


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (2, 3), (0, 5), (1, 0), (None, 2)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert [None if v is None else str(v) for v in got] == ["0.13", "-0.13", "0.01", "0.67", "0.00",
                                                          None, None]
    share = [r[0] for r in df.where("d > 0 and n >= 0").select(share_text(F.col("n"), F.col("d"))).collect()]
    assert share == ["12.50%", "0.50%", "66.67%", "0.00%"]


def test_normalize_description_merges_variants(spark):
    # Made-up descriptions: case, blanks and decomposed accents of one phrase.
    variants = ["Trancón en la vía", "  TRANCÓN   en la VÍA ", "Tranco\u0301n en la vi\u0301a",
                "trancón\ten la vía"]
    df = spark.createDataFrame([(v,) for v in variants] + [(None,), ("",)], "d string")
    got = [r[0] for r in df.select(normalize_description(F.col("d"))).collect()]
    assert got[:4] == ["trancón en la vía"] * 4
    assert got[4] is None and got[5] == ""
