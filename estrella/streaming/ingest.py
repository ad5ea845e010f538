"""Streaming ingest of the status log into a clean table and a quarantine table.

Rows are validated as in :func:`estrella.plans.checks.clean_status_log` against
fixed lookups of services and status codes. The stream's state remembers every
row id, without a time limit, so a copy arriving in a later batch, or after a
restart, adds nothing, and files may arrive in any order of time. A batch costs
as much as its own rows, however long the stored tables have grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.plans.checks import clean_status_log
from estrella.streaming.common import read_batches, read_log_stream, run_to_end, write_batch

CHECKED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("servicio_id", T.LongType()),
    T.StructField("estado_id", T.IntegerType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("registrado", T.TimestampNTZType()), T.StructField("motivo", T.StringType())])


def ingest_status_log(spark: SparkSession, source_folder: str, servicio: DataFrame, estado: DataFrame,
                      out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest until the available log is consumed; resumable from ``out_root``.

    One write per batch stores passing and rejected rows, so a stop never leaves one without the other.
    """
    stream = read_log_stream(spark, source_folder, "estado_servicio", max_files_per_trigger)
    path = f"{out_root}/revisadas"
    write_batch(spark.createDataFrame([], CHECKED_SCHEMA), path, -1)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_status_log(batch, servicio, estado), path, batch_id)

    run_to_end(stream.dropDuplicates(["id"]).writeStream.foreachBatch(each_batch)
               .option("checkpointLocation", f"{out_root}/_progress"))


def clean_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows that passed, each id once."""
    checked = read_batches(spark, f"{out_root}/revisadas", CHECKED_SCHEMA)
    return checked.where(F.col("motivo").isNull()).drop("motivo", "batch")


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Rejected rows with their reason."""
    return read_batches(spark, f"{out_root}/revisadas", CHECKED_SCHEMA).where(F.col("motivo").isNotNull()).drop("batch")
