"""Readers for the operational sources: whole tables or query results.

Parquet folders and JDBC databases are both supported. Every table is read with
its explicit schema from :mod:`estrella.sources.schemas`; a column that is
missing or has another type raises :class:`SchemaMismatch` before any data moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estrella.sources.schemas import RANGE_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source does not carry the columns and types its schema requires."""


def check_schema(table: str, found: T.StructType, expected: T.StructType) -> None:
    """Raise when a required column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def scan_table(spark: SparkSession, location: str, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a whole Parquet table ``<location>/<table>.parquet`` with an explicit schema.

    The file footer is checked against the schema first; the scan itself then
    uses the schema, so Catalyst prunes columns and pushes filters into it.
    """
    schema = schema or SOURCE_SCHEMAS[table]
    path = f"{location.rstrip('/')}/{table}.parquet"
    check_schema(table, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


class LazySources(dict):
    """Source tables of one Parquet folder, each checked and opened on first use."""

    def __init__(self, spark: SparkSession, location: str, tables: Iterable[str]):
        super().__init__()
        self._spark, self._location, self._tables = spark, location, tuple(tables)

    def __missing__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        df = scan_table(self._spark, self._location, table)
        self[table] = df
        return df

    def __iter__(self):
        return iter(self._tables)

    def keys(self):
        return list(self._tables)

    def items(self):
        return [(t, self[t]) for t in self._tables]

    def values(self):
        return [self[t] for t in self._tables]

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, table) -> bool:
        return table in self._tables


def read_sources(spark: SparkSession, location: str,
                 tables: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Source tables of one Parquet folder; each is checked and opened when first used."""
    return LazySources(spark, location, tables)


def scan_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    num_partitions: int = 1, bounds: tuple[int, int] | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table over JDBC, in ``num_partitions`` parallel id ranges.

    ``bounds`` are the lower and upper values of the table's range column
    (:data:`RANGE_COLUMNS`); they only decide the split, no row is filtered.
    """
    schema = schema or SOURCE_SCHEMAS.get(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if num_partitions > 1 and bounds is not None and table in RANGE_COLUMNS:
        reader = (reader.option("partitionColumn", RANGE_COLUMNS[table])
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema is not None:
        check_schema(table, df.schema, schema)
        df = df.select([df[f.name] for f in schema.fields])
    return df


def scan_query_jdbc(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str]) -> DataFrame:
    """Read the result of a SQL query run by the source database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def scan_query(spark: SparkSession, sources: dict[str, DataFrame], query: str) -> DataFrame:
    """Run a Spark SQL query over source DataFrames registered as temporary views."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
