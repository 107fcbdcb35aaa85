"""Streaming jobs run to completion over the telemetry files of a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from welldeck.plans.common import store_root
from welldeck.sources import versions
from welldeck.sources.files import is_folder
from welldeck.streaming import pumps as sp
from welldeck.streaming import telemetry as st


def stream_files(spark: SparkSession, source_dir: str, file_glob: str) -> tuple[str, str]:
    """Folder and file names to stream: a table is one file of the feed or a folder of files."""
    table = f"{source_dir.rstrip('/')}/{file_glob}"
    return (table, "*.parquet") if is_folder(spark, table) else (source_dir, file_glob)


def stream_telemetry_daily(spark: SparkSession, source_dir: str, store: str | None = None,
                           file_glob: str = "telemetry.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-well daily telemetry statistics maintained by a restartable stream.

    Runs the stream until the files present are consumed (resuming from its
    checkpoint if it ran before) and returns the current statistics.
    """
    base = f"{store_root(spark, store)}/streams/telemetry_daily/{st.source_tag(source_dir, file_glob)}"
    folder, files = stream_files(spark, source_dir, file_glob)
    query = st.daily_stats_stream(spark, folder, f"{base}/output", f"{base}/checkpoint",
                                  files, max_files_per_trigger)
    query.awaitTermination()
    return st.current_daily_stats(spark, f"{base}/output")


def stream_lake_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                       file_glob: str = "telemetry.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the telemetry stream to the lake exactly once; rows per day in the lake."""
    root = lake_root or f"{store_root(spark, None)}/stream_lake/{st.source_tag(source_dir, file_glob)}"
    table = f"{root}/raw/telemetry"
    folder, files = stream_files(spark, source_dir, file_glob)
    query = st.lake_ingest_stream(spark, folder, table, f"{root}/_checkpoints/telemetry",
                                  files, max_files_per_trigger)
    query.awaitTermination()
    return st.lake_day_counts(spark, table)


def stream_pump_anomalies(spark: SparkSession, source_dir: str, store: str | None = None,
                          file_glob: str = "pump_sensors.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Pump readings the saved isolation forest flags, scored as the sensor stream arrives.

    Uses the model under ``<store>/models/isolation_forest``; a store without one
    gets it fitted once from the feed's failure mart. Returns the alerts table.
    """
    from welldeck.plans.pumps import PumpModels
    root = store_root(spark, store, source_dir)
    models = PumpModels(spark, source_dir, root)
    if not versions.exists(spark, models.iso_path):
        models.isolation()
    base = f"{root}/streams/pump_alerts/{st.source_tag(source_dir, file_glob)}"
    folder, files = stream_files(spark, source_dir, file_glob)
    query = sp.pump_alert_stream(spark, folder, models.iso_path, f"{base}/alerts",
                                 f"{base}/checkpoint", files, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/alerts").drop("date")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

STREAM_TELEMETRY_DAILY_SQL = """
SELECT well_id, CAST(ts AS DATE) AS day, count(*) AS readings,
  avg(CASE WHEN isnan(flow_rate_tpd) THEN NULL ELSE flow_rate_tpd END) AS avg_flow,
  avg(CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END) AS avg_pressure,
  avg(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END) AS avg_temperature,
  avg(CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END) AS avg_power,
  CAST(sum(downtime_min) AS BIGINT) AS downtime_min
FROM telemetry WHERE well_id IS NOT NULL GROUP BY 1, 2"""

STREAM_LAKE_INGEST_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS rows FROM telemetry GROUP BY 1"""
