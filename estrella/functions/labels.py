"""Spanish calendar and period labels used by the courier reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names for month numbers 1 to 12, January first.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]

# Weekday names for weekday numbers 0 to 6, Monday first.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Periods of the day and the first hour of each: [0,6), [6,12), [12,18), [18,24).
DAY_PERIODS = [(0, "Madrugada"), (6, "Mañana"), (12, "Tarde"), (18, "Noche")]


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def weekday_name(weekday: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), weekday.cast("int") + 1)


def day_period(hour: Column) -> Column:
    """Period label of an hour 0-23; hours from 18 on are Noche."""
    (_, first), (six, second), (twelve, third), (eighteen, last) = DAY_PERIODS
    return (F.when((hour >= 0) & (hour < six), F.lit(first))
            .when((hour >= six) & (hour < twelve), F.lit(second))
            .when((hour >= twelve) & (hour < eighteen), F.lit(third))
            .otherwise(F.lit(last)))
