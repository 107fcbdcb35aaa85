"""Pump readings scored as they arrive.

The saved isolation forest (its trees and flag cut) scores each micro-batch in an
Arrow pandas UDF; readings it flags are appended to an alerts table through the
file sink, whose commit log makes every alert visible exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welldeck.functions.columns import day_of
from welldeck.models.isolation import IsolationForestModel
from welldeck.sources.raw import to_declared
from welldeck.sources.schemas import RAW_SCHEMAS

ALERT_COLUMNS = ["id", "pump_id", "well_id", "ts", "vibration_mm_s", "temperature_c", "current_a",
                 "rpm", "isolation_score"]


def pump_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Pump sensor files arriving in ``folder`` as a typed stream (NaN as NULL)."""
    reader = (spark.readStream.schema(RAW_SCHEMAS["pump_sensors"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return to_declared(reader.parquet(folder), "pump_sensors")


def flagged_readings(readings: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Readings with all model features present that the model flags, with their score."""
    complete = readings.dropna(subset=model.features)
    return (model.transform(complete).where(F.col("anomaly_score") == -1)
            .select(*ALERT_COLUMNS))


def pump_alert_stream(spark: SparkSession, folder: str, model_path: str, alerts: str,
                      checkpoint: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start appending flagged readings to ``alerts``, partitioned by day of ts."""
    model = IsolationForestModel.load(spark, model_path)
    rows = flagged_readings(pump_stream(spark, folder, file_glob, max_files_per_trigger), model)
    writer = (rows.withColumn("date", day_of("ts")).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint).partitionBy("date"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(alerts)
