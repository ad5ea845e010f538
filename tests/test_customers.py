"""Customer history and customer master records."""
import datetime as dt
import random

import pytest

from estrella.operators.components import linked_groups
from estrella.operators.history import OutOfOrder, merge_history, read_history
from estrella.sources.sinks import TableStore

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def _extract(spark, *rows):
    return spark.createDataFrame(rows, "id long, nombre string, ciudad long")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_keeps_versions_and_can_be_rerun(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    first = _extract(spark, (1, "a", None), (2, "b", 5), (3, "c", 6))
    second = _extract(spark, (1, "a", None), (2, "B", 5), (4, "d", None))
    merge_history(store, "h", first, "id", DAYS[0])
    before = _rows(read_history(store, "h"))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:  # all is written, but never made current
        m.setattr(TableStore, "publish", stop)
        with pytest.raises(InterruptedError):
            merge_history(store, "h", second, "id", DAYS[1])
    assert _rows(read_history(store, "h")) == before
    want = sorted([(1, "a", None, DAYS[0], None), (2, "b", 5, DAYS[0], DAYS[1]), (2, "B", 5, DAYS[1], None),
                   (3, "c", 6, DAYS[0], DAYS[1]), (4, "d", None, DAYS[1], None)], key=str)
    for _ in range(2):
        assert _rows(merge_history(store, "h", second, "id", DAYS[1])) == want
    with pytest.raises(OutOfOrder):
        merge_history(store, "h", first, "id", DAYS[0])
    # A customer that returns gets a new version.
    back = _rows(merge_history(store, "h", first, "id", DAYS[2]))
    assert (3, "c", 6, DAYS[0], DAYS[1]) in back and (3, "c", 6, DAYS[2], None) in back
    assert sum(r[4] is None for r in back) == 3


def test_groups_equal_a_brute_force_union(spark):
    rng = random.Random(3)
    values = [(i, f"v{rng.randrange(400)}") for i in range(300) for _ in range(2)]
    values += [(1000 + i, f"chain{i + j}") for i in range(60) for j in (0, 1)]       # one long chain
    values += [(2000 + i, "everyone's") for i in range(500)]                           # a value that many share
    values += [(1, None), (2, None), (None, "v1"), (None, "v2")]
    rng.shuffle(values)
    leader = {i: i for i, _ in values if i is not None}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    seen = {}
    for i, v in values:
        if i is not None and v is not None:
            a, b = find(i), find(seen.setdefault(v, i))
            leader[max(a, b)] = min(a, b)
    table = spark.createDataFrame(values, "id long, valor string")
    got = {tuple(r) for r in linked_groups(table, "id", "valor").collect()}
    assert got == {(i, find(i)) for i in leader if find(i) != i}
    assert linked_groups(table.limit(0), "id", "valor").count() == 0
