"""The accumulating snapshot kept current while the status log arrives as a stream.

Each micro-batch is merged with :func:`estrella.plans.refresh.merge_snapshot`:
the batch is stored in the log under its batch id, the services it touches are
folded again from all their rows, and only their hash buckets are rewritten.
Late rows revise their services, and a copy of a row id counts once whichever
batches its copies fall in, because the fold counts distinct row ids. A
replayed batch rewrites the same log folder and yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estrella.plans import refresh
from estrella.plans.snapshot import SNAPSHOT_BODY_SCHEMA
from estrella.streaming.common import read_log_stream, run_to_end


def start_empty(spark: SparkSession, out_root: str) -> None:
    """Create the empty stored snapshot a new stream starts from."""
    refresh.write_bucketed_snapshot(spark.createDataFrame([], SNAPSHOT_BODY_SCHEMA), f"{out_root}/snapshot")


def maintain_snapshot(spark: SparkSession, source_folder: str, servicio: DataFrame, out_root: str,
                      max_files_per_trigger: int | None = None) -> None:
    stream = read_log_stream(spark, source_folder, "estado_servicio", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh.merge_snapshot(spark, batch, f"{out_root}/log", f"{out_root}/snapshot", servicio,
                               batch_id=batch_id)

    run_to_end(stream.writeStream.foreachBatch(each_batch)
               .option("checkpointLocation", f"{out_root}/_progress"))


def snapshot_table(spark: SparkSession, out_root: str) -> DataFrame:
    return refresh.read_snapshot(spark, f"{out_root}/snapshot")
