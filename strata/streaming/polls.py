"""State durations maintained while job-run polls stream in.

Polls of one run may arrive in any order across micro-batches, and a late
poll can split or merge visits. So each micro-batch adds its polls to a table
and computes the durations of the runs it touched anew, with the same operator
as the batch report: no task holds a run's whole history. Results are kept by
(run_id, state): a later micro-batch's rows of a run replace its earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.runs import state_durations

# Folders that stored polls are dealt into by run, so few are read per micro-batch.
POLL_FOLDERS = 64


def stream_state_durations(polls: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream; polls and durations are kept below ``out_dir``."""
    schema = "run_id string, ts timestamp, state string, folder int, epoch long"

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        folder = F.pmod(F.xxhash64("run_id"), F.lit(POLL_FOLDERS)).cast("int")
        # A replayed micro-batch replaces what it wrote before.
        (batch.select("run_id", "ts", "state", folder.alias("folder"), F.lit(epoch_id).alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder", "epoch").parquet(f"{out_dir}/polls"))
        stored = spark.read.schema(schema).parquet(f"{out_dir}/polls")
        new = stored.where(F.col("epoch") == epoch_id)
        folders = [r.folder for r in new.select("folder").distinct().collect()]
        touched = stored.where(F.col("folder").isin(folders)).join(new.select("run_id").distinct(), "run_id", "left_semi")
        state_durations(touched).write.mode("overwrite").parquet(f"{out_dir}/durations/epoch={epoch_id}")

    w = polls.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def current_durations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of every (run_id, state) written by the stream."""
    rows = spark.read.parquet(f"{out_dir}/durations")
    return (rows.groupBy("run_id", "state").agg(F.max_by("seconds", "epoch").alias("seconds"))
            .select("run_id", "state", "seconds"))
