"""Data-quality jobs over the raw feed: audits, quarantine, profiles and feed checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators import audits
from welldeck.operators.audits import audit_unique, rule_violations, table_keys
from welldeck.operators.merge import drop_repeats
from welldeck.operators.ordering import add_position
from welldeck.operators.stats import exact_quantiles_with
from welldeck.operators.timeseries import late_arrivals as late_arrival_counts
from welldeck.operators.timeseries import missing_hours
from welldeck.plans.common import store_root
from welldeck.sources.concurrency import run_together
from welldeck.sources.store import RunStore
from welldeck.sources.raw import RawTables, read_raw
from welldeck.sources.schemas import RAW_SCHEMAS, RAW_TABLES, WELL_CHILDREN, key_column

PROFILED = {
    "telemetry": ["flow_rate_tpd", "pressure_bar", "temperature_c", "power_kw", "downtime_min"],
    "production": ["oil_tons", "water_tons", "gas_m3"],
    "pump_sensors": ["vibration_mm_s", "temperature_c", "current_a", "rpm"],
    "deliveries": ["distance_km", "volume_m3", "cost_usd", "delay_hours"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- builders

def build_column_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table and measure column: non-missing count, mean, sample sd and exact median."""
    spark = next(iter(frames.values())).sparkSession

    def profile(table: str) -> list[tuple]:
        cols = PROFILED[table]
        df = frames[table].select(*[F.col(c).cast("double").alias(c) for c in cols])
        extra = {f"{c}__stats": F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"),
                                         F.stddev_samp(c).alias("sd")) for c in cols}
        medians, first = exact_quantiles_with(df, cols, 0.5, extra=extra)
        return [(table, c, first[f"{c}__stats"]["n"], first[f"{c}__stats"]["mean"],
                 first[f"{c}__stats"]["sd"], medians[c]) for c in cols]

    rows = [row for part in run_together(profile, list(PROFILED)) for row in part]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, n bigint, mean double, sd double, median double")


def build_audit_unique_keys(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([audit_unique(frames[t], t, keys) for t in RAW_TABLES for keys in table_keys(t)])


def build_audit_references(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([audits.audit_references(frames[t], t, frames["wells"]) for t in WELL_CHILDREN])


def build_audit_columns(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([audits.audit_columns(frames[t], t) for t in RAW_TABLES])


# ---------------------------------------------------------------- jobs

def typed_raw_load(spark: SparkSession, source_dir: str, table: str = "telemetry") -> DataFrame:
    """A raw table under its declared schema, NaN turned into NULL."""
    return read_raw(spark, source_dir, table)


def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary and unique keys in the raw tables."""
    raw = RawTables(spark, source_dir)
    return build_audit_unique_keys({t: raw[t] for t in RAW_TABLES})


def audit_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose well_id names no well in the well register."""
    raw = RawTables(spark, source_dir)
    return build_audit_references({t: raw[t] for t in RAW_TABLES})


def audit_pump_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pump readings and failures whose well is missing or contradicts the pump id."""
    raw = RawTables(spark, source_dir)
    return _union([audits.audit_pump_wells(raw[t], t, raw.wells) for t in ("pump_sensors", "pump_failures")])


def audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required values and over-length strings per table and column."""
    raw = RawTables(spark, source_dir)
    return build_audit_columns({t: raw[t] for t in RAW_TABLES})


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Split every raw table into valid and quarantined rows; return the reasons of the latter.

    Each table is written once, partitioned by ``row_state`` (valid or quarantined),
    so every input row lands in exactly one of the two outputs; all tables of one
    run are published together as a committed run under ``<store>/quarantine``.
    Quarantined rows keep their ``reasons`` array.
    """
    raw = RawTables(spark, source_dir)
    register = audits.known_wells(raw["wells"])
    tagged = {}
    for t in RAW_TABLES:
        checked = rule_violations(raw[t], t, register if t in WELL_CHILDREN else None)
        tagged[t] = checked.withColumn(
            "row_state", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("valid")))
    published = RunStore(spark, f"{store_root(spark, store, source_dir)}/quarantine").publish(
        tagged, partition_by=["row_state"])
    reasons = []
    for t in RAW_TABLES:
        back = published.read(t).where(F.col("row_state") == "quarantined")
        reasons.append(back.select(F.lit(t).alias("table_name"),
                                   F.col(key_column(t)).cast("string").alias("row_key"),
                                   F.explode("reasons").alias("reason")))
    return _union(reasons)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sd, exact median and non-missing count of every measure column."""
    raw = RawTables(spark, source_dir)
    return build_column_profile({t: raw[t] for t in PROFILED})


def telemetry_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Telemetry without readings sent twice (same well, time and values under a new id)."""
    t = RawTables(spark, source_dir).telemetry
    compare = [c for c in RAW_SCHEMAS["telemetry"].fieldNames() if c != "id"]
    return drop_repeats(t, compare, "id")


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per well: readings that arrived after a later reading of the same well, and how late."""
    return late_arrival_counts(RawTables(spark, source_dir).telemetry)


def telemetry_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in which a well sent no telemetry between its first and last reading."""
    return missing_hours(RawTables(spark, source_dir).telemetry)


def assign_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free 1..n row_id in (ts, id) order, numbered without a single-task window."""
    t = RawTables(spark, source_dir).telemetry.select("id", "ts")
    return add_position(t, "ts", ["id"], name="row_id").select("id", "row_id")


def telemetry_medians_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch medians of the four telemetry measures with exact value counts."""
    t = RawTables(spark, source_dir).telemetry
    cols = ["flow_rate_tpd", "pressure_bar", "temperature_c", "power_kw"]
    one_pass = t.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"),
                                F.percentile_approx(c, 0.5, accuracy).alias("median")).alias(c)
                       for c in cols])
    return one_pass.select(F.explode(F.array(*cols)).alias("r")).select("r.*")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

def _key_sql(table: str, keys: list[str]) -> str:
    parts = [f"strftime({k}, '%Y-%m-%d')" if k.endswith("_date") else f"CAST({k} AS VARCHAR)"
             for k in keys]
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"concat_ws('|', {', '.join(parts)}) AS key_value, count(*) AS occurrences "
            f"FROM {table} WHERE {' AND '.join(k + ' IS NOT NULL' for k in keys)} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")


AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    _key_sql(t, keys) for t in RAW_TABLES for keys in table_keys(t))

AUDIT_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, well_id, count(*) AS rows FROM {t} "
    f"WHERE well_id IS NOT NULL AND well_id NOT IN (SELECT well_id FROM wells WHERE well_id IS NOT NULL) "
    f"GROUP BY well_id" for t in WELL_CHILDREN)

AUDIT_PUMP_WELLS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, pump_id, well_id,
  coalesce((SELECT min(w.well_id) FROM wells w WHERE 'P-' || w.well_id = p.pump_id),
           (SELECT min(w.well_id) FROM wells w WHERE 'P-' || w.well_id || '-B' = p.pump_id)) AS named_well, rows
FROM (SELECT pump_id, well_id, count(*) AS rows FROM {t}
      WHERE well_id IS NULL OR pump_id IS NULL OR pump_id NOT IN ('P-' || well_id, 'P-' || well_id || '-B')
      GROUP BY 1, 2) p""" for t in ("pump_sensors", "pump_failures"))

TELEMETRY_DEDUP_SQL = """
WITH t AS (
  SELECT id, well_id, ts,
    CASE WHEN isnan(flow_rate_tpd) THEN NULL ELSE flow_rate_tpd END AS flow_rate_tpd,
    CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
    downtime_min
  FROM telemetry)
SELECT min(id) AS id, well_id, ts, flow_rate_tpd, pressure_bar, temperature_c, power_kw, downtime_min
FROM t GROUP BY ALL"""

LATE_ARRIVALS_SQL = """
WITH s AS (
  SELECT well_id, ts, max(ts) OVER (PARTITION BY well_id ORDER BY id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM telemetry WHERE well_id IS NOT NULL)
SELECT well_id, count(*) AS rows, count(CASE WHEN prior > ts THEN 1 END) AS late_rows,
  coalesce(max(CASE WHEN prior > ts THEN date_diff('microsecond', ts, prior) / 3600000000.0 END), 0.0)
    AS max_late_hours
FROM s GROUP BY well_id"""

TELEMETRY_COMPLETENESS_SQL = """
WITH h AS (SELECT DISTINCT well_id, date_trunc('hour', ts) AS hour FROM telemetry WHERE well_id IS NOT NULL),
b AS (SELECT well_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY well_id),
g AS (SELECT well_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS missing_hour FROM b)
SELECT g.well_id, g.missing_hour FROM g
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.well_id = g.well_id AND h.hour = g.missing_hour)"""

ASSIGN_SURROGATE_IDS_SQL = """
SELECT id, row_number() OVER (ORDER BY ts, id) AS row_id FROM telemetry"""

TYPED_RAW_LOAD_SQL = """
SELECT id, well_id, ts,
  CASE WHEN isnan(flow_rate_tpd) THEN NULL ELSE flow_rate_tpd END AS flow_rate_tpd,
  CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
  CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
  CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
  downtime_min
FROM telemetry"""


def _profile_sql(table: str, col: str) -> str:
    v = f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({v}) AS n, "
            f"avg({v}) AS mean, stddev_samp({v}) AS sd, median({v}) AS median FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, c) for t, cols in PROFILED.items() for c in cols)


def _columns_sql(table: str) -> str:
    from welldeck.operators.audits import audited_columns
    from welldeck.sources.schemas import MAX_LENGTHS, REQUIRED
    parts = []
    for c in audited_columns(table):
        dtype = RAW_SCHEMAS[table][c].dataType.typeName()
        missing = f"{c} IS NULL OR isnan({c})" if dtype == "double" else f"{c} IS NULL"
        null_count = f"count(CASE WHEN {missing} THEN 1 END)" if c in REQUIRED[table] else "CAST(NULL AS BIGINT)"
        over = (f"count(CASE WHEN length({c}) > {MAX_LENGTHS[c]} THEN 1 END)" if c in MAX_LENGTHS
                else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {null_count} AS null_count, "
                     f"{over} AS over_length FROM {table}")
    return "\nUNION ALL\n".join(parts)


AUDIT_COLUMNS_SQL = "\nUNION ALL\n".join(_columns_sql(t) for t in RAW_TABLES)


def _quarantine_sql(table: str) -> str:
    from welldeck.sources.schemas import MAX_LENGTHS, REQUIRED, UNIQUE_KEYS
    key = key_column(table)
    checks = []
    for c in REQUIRED[table]:
        dtype = RAW_SCHEMAS[table][c].dataType.typeName()
        missing = f"{c} IS NULL OR isnan({c})" if dtype == "double" else f"{c} IS NULL"
        checks.append(f"CASE WHEN {missing} THEN 'null:{c}' END")
    for c in RAW_SCHEMAS[table].fieldNames():
        if c in MAX_LENGTHS:
            checks.append(f"CASE WHEN length({c}) > {MAX_LENGTHS[c]} THEN 'too_long:{c}' END")
    if table in WELL_CHILDREN:
        checks.append("CASE WHEN well_id IS NOT NULL AND well_id NOT IN "
                      "(SELECT well_id FROM wells WHERE well_id IS NOT NULL) THEN 'unknown_well' END")
    for keys in UNIQUE_KEYS.get(table, []):
        full = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        checks.append(f"CASE WHEN {full} AND {key} <> min({key}) OVER (PARTITION BY {', '.join(keys)}) "
                      f"THEN 'duplicate:{','.join(keys)}' END")
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, reason FROM "
            f"(SELECT {key}, unnest(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)) AS reason "
            f"FROM {table})")


QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(_quarantine_sql(t) for t in RAW_TABLES)
