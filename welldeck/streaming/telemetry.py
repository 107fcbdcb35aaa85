"""Structured Streaming jobs over the telemetry feed.

``daily_stats_stream`` keeps per-well daily statistics. The running sums and
counts live in the state store (checkpointed), so a restart resumes from the
last committed batch. Late rows, however late, update their day: there is no
watermark, because every day stays open. Each micro-batch's updated rows are
written by ``foreachBatch`` to a folder named after the batch id, replaced on
replay, so a batch that ran twice after a failure is written once. The current
table is the newest update per (well_id, day).

``lake_ingest_stream`` appends the feed to the date-partitioned lake through
the file sink, whose commit log makes each file visible exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welldeck.functions.columns import day_of
from welldeck.sources.raw import to_declared
from welldeck.sources.schemas import RAW_SCHEMAS

DAILY_COLUMNS = ["well_id", "day", "readings", "avg_flow", "avg_pressure", "avg_temperature",
                 "avg_power", "downtime_min"]


def telemetry_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Telemetry files arriving in ``folder`` as a typed stream (NaN as NULL)."""
    reader = (spark.readStream.schema(RAW_SCHEMAS["telemetry"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return to_declared(reader.parquet(folder), "telemetry")


def daily_stats(readings: DataFrame) -> DataFrame:
    """Per non-NULL well and day of ts: reading count, means of the measures, summed downtime."""
    return (readings.where(F.col("well_id").isNotNull())
            .groupBy("well_id", day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("flow_rate_tpd").alias("avg_flow"),
                 F.avg("pressure_bar").alias("avg_pressure"),
                 F.avg("temperature_c").alias("avg_temperature"),
                 F.avg("power_kw").alias("avg_power"),
                 F.sum("downtime_min").cast("long").alias("downtime_min")))


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")
    return write


def daily_stats_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the daily statistics stream; updated rows of each batch land under ``output``."""
    stats = daily_stats(telemetry_stream(spark, folder, file_glob, max_files_per_trigger))
    writer = (stats.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily_stats(spark: SparkSession, output: str) -> DataFrame:
    """The newest version of every (well_id, day) row written by the stream."""
    updates = spark.read.parquet(f"{output}/updates")
    return (updates.groupBy("well_id", "day")
            .agg(F.max_by(F.struct(*DAILY_COLUMNS[2:]), F.col("batch_id")).alias("_v"))
            .select("well_id", "day", "_v.*"))


def lake_ingest_stream(spark: SparkSession, folder: str, lake_table: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start appending telemetry to ``lake_table`` partitioned by day of ts, exactly once."""
    rows = telemetry_stream(spark, folder, file_glob, max_files_per_trigger)
    writer = (rows.withColumn("date", day_of("ts")).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("date"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(lake_table)


def lake_day_counts(spark: SparkSession, lake_table: str) -> DataFrame:
    """Rows per day in a streamed lake table (only files the sink committed are read)."""
    return (spark.read.parquet(lake_table).groupBy(F.col("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def source_tag(folder: str, file_glob: str) -> str:
    """A stable folder name for one stream source, so each source keeps its own checkpoint."""
    return hashlib.sha1(f"{folder}|{file_glob}".encode()).hexdigest()[:16]
