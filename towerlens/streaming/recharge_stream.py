"""Recharge composition kept current as top-up loads arrive.

Top-up files are consumed as a stream in load order. The composition is a sum
over top-ups, so each micro-batch is composed like a table of its own, and its
groups are appended to the result under the number of the batch. Nothing that
was written is ever rewritten: a batch that stops half-way and is replayed
appends the same groups again, and readers count each group of a batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.plans.recharge import GROUP_COLUMNS, recharge_composition
from towerlens.sources import read_table

STREAM_START, STREAM_END = "2026-08-01", "2027-01-31"
TOPUP_SCHEMA = ("event_date date, trx_date date, subscriber_id string, flag string, upstream string, "
                "denom bigint, trx bigint, amount bigint")


def append_batches(channels: DataFrame, locations: DataFrame, cells: DataFrame, output_path: str,
                   start=STREAM_START, end=STREAM_END):
    """foreachBatch function that appends the composition of a batch to the table at ``output_path``.

    Only the location rows of the batch's load days are read.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        days = batch.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
        near = locations.where(F.col("event_date").between(F.lit(days["first"]), F.lit(days["last"])))
        (recharge_composition(batch, channels, near, cells, start, end).withColumn("batch", F.lit(batch_id))
         .write.mode("append").parquet(output_path))

    return append


def run_composition_stream(spark: SparkSession, landing_dir: str, data_dir: str, checkpoint: str,
                           output_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Consume every top-up file under ``landing_dir`` and return the resulting composition table.

    The query uses ``checkpoint`` for its offsets; rerunning with the same
    checkpoint and output continues from the last committed batch.
    """
    stream = (spark.readStream.schema(TOPUP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    static = [read_table(spark, data_dir, n) for n in ("channel_ref", "locations", "cell_ref")]
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(append_batches(*static, output_path)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_composition(spark, output_path)


def read_composition(spark: SparkSession, output_path: str) -> DataFrame:
    """The composition over all batches; what a replayed batch has appended twice counts once."""
    totals = ("total_trx", "total_amount")
    # Dealt out by group, which serves both sums.
    rows = spark.read.parquet(output_path).repartition(*GROUP_COLUMNS)
    once = rows.groupBy("batch", *GROUP_COLUMNS).agg(*[F.max(t).alias(t) for t in totals])
    return once.groupBy(*GROUP_COLUMNS).agg(*[F.sum(t).alias(t) for t in totals])
