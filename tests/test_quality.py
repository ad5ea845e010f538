"""Quality checks find seeded defects; approximate counts stay within their bounds."""

import math

from pyspark.sql import functions as F

from estrella.plans import checks, insights, jobs
from estrella.plans.warehouse import CourierWarehouse
from fixture_data import sources


def test_constraint_check_clean_warehouse_has_no_violations(spark, sf001):
    result = jobs.warehouse_constraint_check(spark, sf001).collect()
    assert len({(r["tabla"], r["regla"]) for r in result}) == len(result)
    assert {r["tabla"] for r in result} == set(checks.CONTRACTS)
    assert all(r["violaciones"] == 0 for r in result)


def test_constraint_check_finds_seeded_defects(spark):
    wh = CourierWarehouse(spark, sources(spark), load_date="2024-03-01")
    tables = wh.tables()
    cli = tables["dim_cliente"]
    # Made-up defects: a repeated key, a NULL natural key and an over-long name.
    bad = cli.limit(1).withColumn("nombre", F.lit("x" * 300)).withColumn("cliente_id", F.lit(None).cast("long"))
    tables["dim_cliente"] = cli.unionByName(bad)
    snap = tables["hecho_entrega_acumulado"]
    tables["hecho_entrega_acumulado"] = snap.withColumn(
        "key_dim_mensajero", F.when(F.col("servicio_id") == 101, F.lit(999)).otherwise(F.col("key_dim_mensajero")))
    got = {(r["tabla"], r["regla"]): r["violaciones"] for r in checks.warehouse_constraint_check(tables).collect()}
    assert got[("dim_cliente", "pk")] == 2
    assert got[("dim_cliente", "not_null:cliente_id")] == 1
    assert got[("dim_cliente", "length:nombre")] == 1
    assert got[("hecho_entrega_acumulado", "fk:key_dim_mensajero")] == 1
    assert got[("hecho_entrega_acumulado", "fk:key_dim_fecha")] == 0


def test_hand_fixture_profiles(spark):
    src = sources(spark)
    wh = CourierWarehouse(spark, src, load_date="2024-03-01")
    rep = {r["estado_id"]: r["servicios"] for r in checks.repeated_states(src["estado_servicio"], src["servicio"]).collect()}
    assert rep == {2: 1, 3: 1}
    trace = checks.busiest_entity_trace(src["estado_servicio"]).collect()
    assert len(trace) == 8 and {r["servicio_id"] for r in trace} == {102}
    viol = checks.sequence_violations(wh.snapshot).collect()
    assert [(r["servicio_id"], r["paso"], r["siguiente"]) for r in viol] == [(105, "iniciado", "asignado")]


def _exact_sorted(values):
    return sorted(values)


def test_phase_quantiles_within_rank_error(spark, sf01):
    approx = {r["fase"]: r for r in jobs.phase_quantiles_approx(spark, sf01).collect()}
    body = jobs._body(spark, sf01)
    for fase, row in approx.items():
        vals = sorted(v for (v,) in body.select(
            insights.nonzero_seconds(F.col(f"tiempo_{fase}"))).collect() if v is not None)
        n = len(vals)
        assert row["servicios"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= row[col] <= vals[hi - 1], (fase, q)


def test_distinct_estimates_within_bounds(spark, sf01):
    servicio = spark.read.parquet(f"{sf01}/servicio.parquet")
    exact = {r[0]: r[1] for r in servicio.where("mensajero_id is not null").groupBy("mensajero_id")
             .agg(F.count_distinct("cliente_id")).collect()}
    for r in jobs.courier_distinct_customers_approx(spark, sf01).collect():
        e = exact[r["mensajero_id"]]
        assert abs(r["clientes_aprox"] - e) <= (1 if e < 20 else 0.05 * e)
    log = spark.read.parquet(f"{sf01}/estado_servicio.parquet")
    exact = {r[0]: r[1] for r in log.where("fecha is not null").groupBy("fecha")
             .agg(F.count_distinct("servicio_id")).collect()}
    for r in jobs.daily_distinct_services_approx(spark, sf01).collect():
        e = exact[r["fecha"]]
        assert abs(r["servicios_aprox"] - e) <= (1 if e < 50 else 0.02 * e)
