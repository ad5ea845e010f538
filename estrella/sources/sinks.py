"""Table sinks: appends, whole-table replacement and a publishing table store.

:class:`TableStore` keeps each published table as an immutable, versioned Parquet
folder and a small append-only manifest that names the current version of every
table. A replacement writes a new version and then appends one manifest file that
switches all tables of the run at once, so readers never see half a refresh, and
a run that stops before publishing leaves the previous tables in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("tabla", T.StringType(), False),
    T.StructField("ruta", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
])


def load_append(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append rows to a Parquet table by column name, without de-duplication.

    When the table already exists its column order is kept: the frame is
    reordered by name before writing, so a frame with the same columns in another
    order lands correctly.
    """
    if columns is not None:
        df = df.select(*columns)
    df.write.mode("append").parquet(path)


def load_replace(df: DataFrame, path: str) -> None:
    """Replace a Parquet table's rows whole (the folder is rewritten)."""
    df.write.mode("overwrite").parquet(path)


def load_append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batch_size: int = 10000) -> None:
    """Append rows to a database table over JDBC, columns matched by name."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def load_replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      batch_size: int = 10000) -> None:
    """Delete a database table's rows and insert the frame, keeping the table definition.

    ``truncate`` makes Spark empty the existing table instead of dropping and
    recreating it, so keys, constraints and grants survive.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("truncate", "true")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def new_version() -> str:
    """A sortable, unique version label for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder, switched by a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:  # the manifest folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict[str, str]:
        """Published path of every table (one small row per table)."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        latest = (manifest.groupBy("tabla")
                  .agg(F.max_by("ruta", "version").alias("ruta")))
        return {row["tabla"]: row["ruta"] for row in latest.collect()}

    def exists(self, table: str) -> bool:
        return table in self.current()

    def read(self, table: str) -> DataFrame:
        paths = self.current()
        if table not in paths:
            raise KeyError(f"table {table} has not been published under {self.root}")
        return self.spark.read.parquet(paths[table])

    def stage(self, df: DataFrame, table: str, version: str) -> str:
        """Write a table version without publishing it; return its folder."""
        path = f"{self.root}/{table}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, staged: dict[str, str], version: str) -> None:
        """Make staged versions current, all tables in one manifest commit.

        Each commit has a folder of its own, so jobs that publish at once do not meet.
        """
        rows = [(table, path, version) for table, path in staged.items()]
        (self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
         .write.parquet(f"{self.manifest_path}/commit={version}-{uuid.uuid4().hex[:8]}"))

    def replace(self, df: DataFrame, table: str, version: str | None = None) -> DataFrame:
        """Replace one table whole and return a reader of the published rows."""
        version = version or new_version()
        path = self.stage(df, table, version)
        self.publish({table: path}, version)
        return self.spark.read.parquet(path)
