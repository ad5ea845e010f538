"""The warehouse and its reports on the hand-made fixture, value by value."""

from decimal import Decimal

import pytest

from estrella.plans import reports
from estrella.plans.warehouse import CourierWarehouse
from fixture_data import sources


@pytest.fixture(scope="module")
def wh(spark):
    return CourierWarehouse(spark, sources(spark), load_date="2024-03-01")


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_snapshot(wh):
    snap = {r["servicio_id"]: r for r in wh.snapshot.collect()}
    assert sorted(snap) == [101, 102, 103, 104, 105, 106, 107, 108]
    expected = {  # service: date key, hour key, five durations, incidents
        101: (380, 9, "00:10:00", "00:00:00", "00:20:00", "00:30:00", "00:05:00", 0),
        102: (380, 13, "00:05:00", "00:20:00", "00:10:00", "00:40:00", "00:00:00", 2),
        103: (399, 24, "100:01:01", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
        104: (400, 6, "00:00:00", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
        105: (401, 19, "00:15:00", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
        106: (None, None, "00:00:00", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
        107: (None, 7, "00:00:00", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
        108: (403, 10, "00:30:00", "00:00:00", "00:00:00", "00:00:00", "00:00:00", 0),
    }
    for sid, exp in expected.items():
        r = snap[sid]
        got = (r["key_dim_fecha"], r["key_dim_hora"], r["tiempo_asignacion"], r["tiempo_total_novedades"],
               r["tiempo_recogida"], r["tiempo_entrega"], r["tiempo_cierre"], r["cantidad_novedades"])
        assert got == exp, sid
    assert snap[101]["hora_iniciado"] == "08:00:00"
    assert snap[104]["key_dim_mensajero"] is None
    keys = sorted((r["servicio_id"], r["key_hecho_entrega_acumulado"]) for r in snap.values())
    assert [k for _, k in keys] == list(range(1, 9))


def test_service_facts(wh):
    for fact, measure in [(wh.hourly(), "cantidad_servicios"), (wh.daily(), "cantidad_servicios_dia")]:
        assert sorted(_rows(fact, "servicio_id", measure)) == [(101, 1), (102, 1), (103, 1), (105, 1)]


def test_incident_fact(wh):
    assert wh.incident().count() == 9
    assert wh.incident("own").count() == 3


def test_demand_reports(wh):
    assert _rows(reports.monthly_demand(wh.daily(), wh.dim_fecha), "anio", "mes", "total_servicios",
                 "porcentaje_anual") == [(2024, "Enero", 2, "50.00%"), (2024, "Febrero", 2, "50.00%")]
    assert _rows(reports.weekday_demand(wh.daily(), wh.dim_fecha), "dia", "total_servicios",
                 "porcentaje_total", "promedio_servicios_por_dia") == [
        ("Lunes", 3, "75.00%", Decimal("1.00")), ("Sábado", 1, "25.00%", Decimal("1.00"))]
    hours = _rows(reports.hourly_load(wh.hourly(), wh.dim_hora), "hora", "periodo_dia",
                  "total_servicios", "porcentaje_servicios")
    assert sorted(hours) == [(8, "Mañana", 1, "25.00%"), (12, "Tarde", 1, "25.00%"),
                             (18, "Noche", 1, "25.00%"), (23, "Noche", 1, "25.00%")]
    assert _rows(reports.customer_monthly(wh.hourly(), wh.dim_fecha, wh.dim_cliente),
                 "cliente_id", "anio", "mes", "total_servicios") == [
        (1, 2024, "Enero", 2), (1, 2024, "Febrero", 1), (2, 2024, "Febrero", 1)]
    assert _rows(reports.weekday_reconciliation(wh.daily(), wh.dim_fecha),
                 "dia_semana", "total_servicios") == [(0, 3), (5, 1)]


def test_courier_scorecard(wh):
    rows = {r["mensajero_id"]: r for r in reports.courier_scorecard(wh.snapshot, wh.dim_mensajero).collect()}
    a = rows[10]
    assert (a["total_servicios"], a["promedio_minutos_asignacion"], a["promedio_minutos_recogida"],
            a["promedio_minutos_entrega"], a["promedio_minutos_cierre"], a["servicios_con_novedades"],
            a["servicios_completados"], a["porcentaje_completados"]) == (5, 15.0, 15.0, 35.0, 5.0, 1, 3,
                                                                      Decimal("60.00"))
    b = rows[11]
    assert b["total_servicios"] == 2 and b["promedio_minutos_recogida"] is None
    assert b["promedio_minutos_asignacion"] == pytest.approx((360061 + 900) / 2 / 60)
    assert b["porcentaje_completados"] == Decimal("0.00")


def test_top_branch(wh):
    assert sorted(_rows(reports.top_branch_per_customer(wh.hourly(), wh.dim_cliente, wh.dim_sede),
                        "cliente_id", "sede_id", "servicios_en_sede", "total_servicios_cliente",
                        "porcentaje_del_total")) == [(1, 1, 3, 3, "100.00%"), (2, 2, 1, 1, "100.00%")]


def test_cycle_time(wh):
    r = reports.cycle_time(wh.snapshot).collect()[0]
    assert tuple(r) == (3, Decimal("82.50"), Decimal("1.38"), Decimal("0.06"), Decimal("1.08"),
                        Decimal("1.67"))


def test_phase_bottleneck(wh):
    got = [tuple(r) for r in reports.phase_bottleneck(wh.snapshot).collect()]
    dec = Decimal
    assert got == [
        ("Asignación", 5, dec("1212.20"), dec("20.20"), dec("5.00"), dec("6001.02"), dec("15.00")),
        ("Entrega", 2, dec("35.00"), dec("0.58"), dec("30.00"), dec("40.00"), dec("35.00")),
        ("Recogida", 2, dec("15.00"), dec("0.25"), dec("10.00"), dec("20.00"), dec("15.00")),
        ("Cierre", 1, dec("5.00"), dec("0.08"), dec("5.00"), dec("5.00"), dec("5.00"))]


def test_incident_frequency(wh):
    assert _rows(reports.incident_frequency(wh.incident(), wh.dim_novedad), "novedad",
                 "cantidad_presentaciones") == [("Lluvia", 7), ("Trancón", 2)]
    assert _rows(reports.incident_frequency(wh.incident("own"), wh.dim_novedad), "novedad",
                 "cantidad_presentaciones") == [("Lluvia", 2), ("Trancón", 1)]


def test_incident_impact_iqr(wh):
    got = [tuple(r) for r in reports.incident_impact_iqr(wh.snapshot).collect()]
    dec = Decimal
    assert got == [("Con Novedades", 1, dec("0.92"), dec("0.92"), dec("0.92"), dec("0.92")),
                   ("Sin Novedades", 3, dec("0.61"), dec("0.25"), dec("1.08"), dec("0.50"))]


def test_empty_log_keeps_schema_and_four_phases(spark):
    src = sources(spark)
    src["estado_servicio"] = src["estado_servicio"].limit(0)
    wh = CourierWarehouse(spark, src, load_date="2024-03-01")
    assert wh.snapshot.count() == 0
    assert len(wh.snapshot.columns) == 27
    assert [r["servicios_con_tiempo"] for r in reports.phase_bottleneck(wh.snapshot).collect()] == [0] * 4
