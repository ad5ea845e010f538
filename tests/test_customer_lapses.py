"""Customer lapses on hand-built services, checked against a plain Python count."""

import calendar
import datetime as dt
import random

from estrella.plans import insights


def _secs(year, month, day):
    return calendar.timegm(dt.datetime(year, month, day, 9, 30).timetuple())


def _expected(rows):
    months = {}
    for customer, secs in rows:
        if customer is None or secs is None:
            continue
        d = dt.datetime.fromtimestamp(secs, dt.timezone.utc)
        m = d.year * 12 + d.month - 1
        months.setdefault(customer, {}).setdefault(m, 0)
        months[customer][m] += 1
    if not months:
        return []
    last = max(m for per in months.values() for m in per)
    out = []
    for customer, per in months.items():
        active = sorted(per)
        for i, m in enumerate(active):
            nxt = active[i + 1] if i + 1 < len(active) else None
            if m < last and (nxt is None or nxt > m + 1):
                idle = m + 1
                gap = (nxt if nxt is not None else last + 1) - idle
                out.append((customer, idle // 12, idle % 12 + 1, per[m], gap, nxt is not None))
    return sorted(out, key=lambda r: (r[1], r[2], r[0]))


def test_lapses_match_brute_force(spark):
    rows = [
        (1, _secs(2023, 1, 5)), (1, _secs(2023, 1, 20)), (1, _secs(2023, 4, 2)),  # gap of two months, returns
        (2, _secs(2023, 12, 31)), (2, _secs(2024, 1, 1)),                        # year boundary, no lapse between
        (3, _secs(2024, 3, 15)),                                                 # active in the last month only
        (4, _secs(2023, 2, 28)), (4, _secs(2023, 2, 28)),                        # repeated rows, never returns
        (None, _secs(2023, 5, 1)),                                               # no customer
        (5, None),                                                               # never started
    ]
    rng = random.Random(7)
    rows += [(rng.randint(10, 14), _secs(2023, rng.randint(1, 12), rng.randint(1, 28))) for _ in range(60)]
    df = spark.createDataFrame(rows, "cliente_id long, iniciado_s long")
    got = [tuple(r) for r in insights.customer_churn_monthly(df).collect()]
    assert got == _expected(rows)
    assert (1, 2023, 2, 2, 2, True) in got and (4, 2023, 3, 2, 13, False) in got
    assert [r for r in got if r[0] == 2] == [(2, 2024, 2, 1, 2, False)]
    assert not any(r[0] == 3 for r in got)
