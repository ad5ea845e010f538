"""Forecasts, delivery promises and rolling profiles, held against what the data show."""
import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from estrella.plans import forecasts, jobs, profiles


def test_forecast_beats_the_same_day_four_weeks_earlier(spark, sf01):
    rows = jobs.city_demand_forecast(spark, sf01).collect()
    before = {(r["ciudad_id"], r["fecha"]): r["servicios"] for r in
              jobs.city_demand_forecast(spark, sf01, first_day=dt.date(2024, 11, 3)).collect()}
    cities = spark.read.parquet(f"{sf01}/ciudad.parquet").count()
    assert len(rows) == len({(r["ciudad_id"], r["fecha"]) for r in rows}) == 28 * cities
    assert all(r["pronostico"] >= 0 for r in rows)
    error = sum((r["pronostico"] - r["servicios"]) ** 2 for r in rows)
    naive = sum((before[r["ciudad_id"], r["fecha"] - dt.timedelta(28)] - r["servicios"]) ** 2 for r in rows)
    assert error <= naive


def test_later_services_never_change_a_forecast(spark):
    start = (dt.date(2024, 12, 1) - dt.date(1970, 1, 1)).days
    made = lambda days: spark.createDataFrame([(1, (start + d) * 86400) for d in days], "sede_id long, iniciado_s long")
    sede = spark.createDataFrame([(1, 5)], "sede_id long, ciudad_id long")
    ciudad = spark.createDataFrame([(5,), (6,)], "ciudad_id long")
    run = lambda days: {(r["ciudad_id"], r["fecha"]): r["pronostico"]
                        for r in forecasts.city_demand_forecast(made(days), sede, ciudad).collect()}
    assert run(range(-60, 0)) == run([*range(-60, 0), *range(0, 28), 0, 0]) != run(range(-10, 0))
    assert set(run([]).values()) == {0.0}


def test_promises_hold_and_are_not_too_long(spark, sf01):
    rows = jobs.delivery_time_promise(spark, sf01).collect()
    known = sorted((r["real_segundos"], r["promesa_segundos"]) for r in rows if r["real_segundos"] is not None)
    assert all(r["promesa_segundos"] >= 0 for r in rows)
    assert sum(p >= real for real, p in known) >= 0.87 * len(known)
    cost = lambda pairs: sum(0.9 * (real - p) if real > p else 0.1 * (p - real) for real, p in pairs)
    single = min(cost([(real, p) for real, _ in known]) for p, _ in known[int(0.88 * len(known)):int(0.92 * len(known)):4])
    assert cost(known) <= 1.05 * single


def test_a_promise_never_rests_on_the_service_itself(spark):
    found = lambda rows: {r["servicio_id"]: r["promesa_segundos"] for r in forecasts.delivery_time_promise(
        spark.createDataFrame(rows, "servicio_id long, iniciado_s long, entregado_s long")).collect()}
    assert found([(1, 0, 50), (2, 0, None), (3, 0, -5), (4, None, 9)]) == {1: None, 2: 50.0, 3: 50.0}
    assert found([(1, 0, 50), (2, 0, 70)]) == {1: 70.0, 2: 50.0}


def test_rolling_profile_is_close_to_exact_figures(spark, scratch_dir):
    first = dt.date(2024, 3, 1)
    # Days with gaps, copies, rows without a time, and one busy day.
    rows = [(i, i % (90 if day else 3000), first + dt.timedelta(day), f"0{i % 8}:00:00" if i % 10 else None,
             dt.datetime.combine(first + dt.timedelta(day), dt.time(9, i % 60)))
            for day, n in ((0, 6000), (1, 40), (3, 300), (9, 1)) for i in range(day * 10_000, day * 10_000 + n)]
    table = spark.createDataFrame(rows + rows[:50], "id long, servicio_id long, fecha date, hora string, registrado timestamp_ntz")
    by_day = F.to_date("registrado")
    for day in (0, 1, 3, 9, 1):  # one date at a time, one of them twice
        profiles.add_profiles(table.where(by_day == first + dt.timedelta(day)), scratch_dir)
    got = {r["fecha"]: r for r in profiles.rolling_profile(spark, scratch_dir, 3).collect()}
    span = defaultdict(list)
    for id, service, date, hour, written in rows:
        delay = None if hour is None else int((written - dt.datetime.combine(date, dt.time.fromisoformat(hour))).total_seconds())
        for later in range(3):
            span[date + dt.timedelta(later)].append((service, delay))
    assert set(got) == {first + dt.timedelta(d) for d in (0, 1, 3, 9)}
    for date, r in got.items():
        services, delays = {s for s, _ in span[date]}, sorted(d for _, d in span[date] if d is not None)
        assert (r["filas"], r["sin_tiempo"]) == (len(span[date]), len(span[date]) - len(delays))
        assert abs(r["servicios_aprox"] - len(services)) <= max(1, 0.02 * len(services))
        for q, value in ((0.5, r["retraso_p50"]), (0.99, r["retraso_p99"])):
            n = len(delays)
            if n:
                low, high = int((q - 0.005) * n), -int(-(q + 0.005) * n // 1)
                assert delays[max(low, 1) - 1] <= value <= delays[min(high, n) - 1]
            else:
                assert value is None
