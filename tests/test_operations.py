"""Nearest events, busy couriers and predicted incident types."""
import datetime as dt
import random
from collections import Counter, defaultdict

from estrella.operators.nearest import with_nearest
from estrella.plans.incident_types import predict_types
from estrella.plans.operations import courier_utilization_daily


def test_nearest_event_equals_brute_force(spark):
    rng = random.Random(8)
    group = lambda: rng.choice([1, 1, 1, 2, 3, 4, None])  # one group holds most rows
    rows = [(i, group(), rng.choice([rng.randrange(60), None])) for i in range(400)] + [(900, 7, 5)]
    events = [(100 + i, rng.choice([1, 2, 3]), rng.choice([rng.randrange(0, 60, 7), None])) for i in range(60)]
    events += events[:9]  # copies
    got = {tuple(r) for r in with_nearest(spark.createDataFrame(rows, "id long, grupo long, t long"),
                                          spark.createDataFrame(events, "evento long, grupo long, t long"),
                                          "grupo", "t", "evento").collect()}
    want = set()
    for i, g, t in rows:
        near = min(((abs(t - u), u, e) for e, h, u in events if h == g and u is not None), default=None) if g and t is not None else None
        want.add((i, g, t, near and near[2], near and near[1]))
    assert got == want


def test_courier_time_equals_a_count_per_second(spark):
    day, rng = 86400, random.Random(2)
    services = [(1, 10, 20), (1, 20, 30), (1, 15, 16), (1, day - 5, day + 5), (2, 5, 3 * day + 1), (3, 7, 7), (3, 9, 8),
                (None, 1, 2), (4, None, 9), (4, 9, None), (5, 0, day)]
    services += [(6, a := rng.randrange(2 * day), a + rng.randrange(1, 900)) for _ in range(40)]
    got = {tuple(r) for r in courier_utilization_daily(
        spark.createDataFrame(services, "mensajero_id long, asignado_s long, entregado_s long")).collect()}
    running, touched = defaultdict(Counter), defaultdict(int)
    for m, a, b in services:
        if None not in (m, a, b) and a < b:
            for s in range(a, b):
                running[m, s // day][s] += 1
            for d in range(a // day, (b - 1) // day + 1):
                touched[m, d] += 1
    assert got == {(m, dt.date(1970, 1, 1) + dt.timedelta(d), touched[m, d], len(c), max(c.values()))
                   for (m, d), c in running.items()}


def test_types_of_common_descriptions_are_found(spark, sf01):
    from estrella.functions.text import normalize_description

    table = spark.read.parquet(f"{sf01}/novedad_servicio.parquet")
    rows = predict_types(table).withColumn("texto", normalize_description(table["descripcion"])).collect()
    assert len(rows) == table.count()
    by_text = defaultdict(list)
    for r in rows:
        assert (r["tipo_predicho"] is None) == (not r["texto"])
        if r["texto"] and r["tipo_novedad_id"] is not None:
            by_text[r["texto"]].append(r)
    common = [r for same in by_text.values() if len(same) >= 10 and len({r["tipo_novedad_id"] for r in same}) == 1 for r in same]
    assert sum(r["tipo_predicho"] == r["tipo_novedad_id"] for r in common) >= 0.95 * len(common)


def test_own_type_is_never_used(spark):
    # Made-up incidents. The third text is unlike all others, so its own type would give it away.
    rows = [(1, 1, "Rueda  rota"), (2, 1, "rueda rota "), (3, 2, "nadie en casa"), (4, None, "rueda pinchada"),
            (5, None, " \n"), (6, 1, None)]
    schema = "id long, tipo_novedad_id long, descripcion string"
    found = lambda rows: {r["id"]: r["tipo_predicho"] for r in predict_types(spark.createDataFrame(rows, schema)).collect()}
    assert found(rows) == {1: 1, 2: 1, 3: 1, 4: 1, 5: None, 6: None}
    assert found([(1, 4, "solo")]) == {1: None}
    assert found([(1, 4, "solo"), (2, None, "otro")]) == {1: None, 2: 4}
