"""Tables that come from a query or from files whose columns differ from the stored table's."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estrella.operators.conform import schema_conform
from estrella.operators.keys import numbered_in_order
from estrella.sources.readers import scan_query
from estrella.sources.sinks import TableStore, new_version

# The status history of all known services, with the customer and the courier of each service.
SERVICE_HISTORY_QUERY = """
SELECT e.servicio_id, s.cliente_id, s.mensajero_id AS mensajero_inicial_id, e.estado_id,
       e.fecha AS fecha_estado, e.hora AS hora_estado
FROM estado_servicio e JOIN servicio s ON s.id = e.servicio_id
ORDER BY servicio_id NULLS LAST, fecha_estado NULLS LAST, hora_estado NULLS LAST, estado_id NULLS LAST
"""


def query_result_table(store: TableStore, sources: Mapping[str, DataFrame], query: str = SERVICE_HISTORY_QUERY,
                       table: str = "servicio_estados") -> DataFrame:
    """Run a SQL query over the sources and store its result as ``table``; return the stored rows.

    The table takes its columns and types from the query, after ``key_<table>``, which numbers the
    rows from 0 in the query's order. An earlier table of that name is replaced, its columns included.
    """
    result = scan_query(store.spark, sources, query)
    return store.replace(numbered_in_order(result, f"key_{table}", start=0), table)


def load_feeds(store: TableStore, paths: Iterable[str], table: str, schema: T.StructType) -> DataFrame:
    """Load CSV exports into one stored table with the given columns, order and types.

    Columns are matched by name: one that an export lacks is NULL, one that the table lacks is dropped.
    Every value is read as text first, so long numbers keep their digits; text that does not convert
    becomes NULL and its row stays. All exports become visible together, in place of the earlier table.
    """
    spark, loaded = store.spark, None
    for path in paths:
        # Each export has its own header, so each is read on its own.
        rows = schema_conform(spark.read.option("header", True).option("multiLine", False).csv(path), schema)
        loaded = rows if loaded is None else loaded.unionByName(rows)
    if loaded is None:
        loaded = spark.createDataFrame([], schema)
    return store.replace(loaded, table, new_version())


def write_feed(rows: DataFrame, path: str) -> None:
    """Write rows as a CSV export with a header; NULL is an empty field."""
    rows.write.option("header", True).csv(path)
