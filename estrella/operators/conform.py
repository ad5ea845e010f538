"""Conforming frames to a table contract: schema, load stamp."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns in its order and types.

    Missing columns become typed NULLs; values that do not convert become NULL
    (``try_cast``) instead of failing the load.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_date_column(load_date: _dt.date | str | None = None) -> Column:
    """The load date as a column: the given date, or today when none is given."""
    if load_date is None:
        return F.current_date()
    if isinstance(load_date, str):
        load_date = _dt.date.fromisoformat(load_date)
    return F.lit(load_date).cast("date")


def today(spark: SparkSession) -> _dt.date:
    """The session's current date, to be used for a whole run."""
    return spark.range(1).select(F.current_date().alias("d")).first()["d"]


def load_stamp(df: DataFrame, load_date: _dt.date | str | None = None,
               column: str = "saved") -> DataFrame:
    """Add the load date as ``saved``."""
    return df.withColumn(column, load_date_column(load_date))
