"""Status rows per event-time hour and code, from the log read as a stream.

A row is late, and left out, when it was written more than ``allowed_lateness``
after the end of its hour window; that rule looks at each row alone, so the result
does not depend on how the log is cut into files. Every batch stores the rows it
counts, each id once. In a log that arrives in write order, a window can no longer
change once a row has been written later than its limit: such windows are closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.functions.clock import event_seconds, seconds_to_ntz
from estrella.streaming.common import read_batches, read_log_stream, run_to_end, write_batch

WINDOW_SECONDS = 3600
COUNTED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ventana_inicio", T.TimestampNTZType()),
                               T.StructField("estado_id", T.IntegerType()), T.StructField("limite", T.TimestampNTZType()),
                               T.StructField("registrado", T.TimestampNTZType())])


def count_status_hours(spark: SparkSession, source_folder: str, out_root: str,
                       allowed_lateness_hours: int = 48, max_files_per_trigger: int | None = None) -> None:
    """Count until the available log is consumed; resumable from ``out_root``."""
    stream = read_log_stream(spark, source_folder, "estado_servicio", max_files_per_trigger)
    secs = event_seconds(F.col("fecha"), F.col("hora"))
    start = secs - F.pmod(secs, F.lit(WINDOW_SECONDS))
    limit = seconds_to_ntz(start + WINDOW_SECONDS + allowed_lateness_hours * 3600)
    timed = (stream.select("id", seconds_to_ntz(start).alias("ventana_inicio"), "estado_id", limit.alias("limite"), "registrado")
             .where(F.col("ventana_inicio").isNotNull() & (F.col("registrado") <= F.col("limite"))))
    path = f"{out_root}/contadas"
    write_batch(spark.createDataFrame([], COUNTED_SCHEMA), path, -1)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    run_to_end(timed.dropDuplicates(["id"]).writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_root}/_progress"))


def hourly_table(spark: SparkSession, out_root: str, closed_only: bool = False) -> DataFrame:
    """Count of every window and code; while the log still arrives, ``closed_only`` gives the final ones."""
    rows = read_batches(spark, f"{out_root}/contadas", COUNTED_SCHEMA)
    if closed_only:
        rows = rows.join(F.broadcast(rows.agg(F.max("registrado").alias("_now"))), F.col("limite") < F.col("_now"))
    return rows.groupBy("ventana_inicio", "estado_id").agg(F.count("*").alias("filas"))
