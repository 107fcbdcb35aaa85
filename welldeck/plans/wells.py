"""Well telemetry: cleaning, the daily rollup, the KPI mart and the ML dataset.

Each ``build_*`` function maps DataFrames to a DataFrame; each job function takes
``(spark, source_dir)`` (plus options) and reads the raw feed folder itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators.aggregates import daily_telemetry, well_averages
from welldeck.operators.cleaning import fill_constant, zscore_keep
from welldeck.operators.joins import join_targets
from welldeck.operators.ordering import add_position, average_rank, best_and_worst, top_k
from welldeck.operators.timeseries import missing_hours
from welldeck.operators.stats import exact_quantiles_with, filled_mean_and_sd, moments_aggs
from welldeck.plans.common import store_root
from welldeck.sources.raw import RawTables
from welldeck.sources.store import publish_one

TELEMETRY_MEASURES = ["flow_rate_tpd", "pressure_bar", "temperature_c", "power_kw"]
KPI_COLUMNS = ["well_id", "avg_flow_tpd", "avg_pressure_bar", "avg_temperature_c",
               "downtime_pct", "rank_flow"]
DAILY_COLUMNS = ["well_id", "feature_date", "avg_flow", "avg_pressure", "avg_temperature",
                 "avg_power", "downtime_min", "downtime_pct"]
ML_COLUMNS = DAILY_COLUMNS + ["id", "target_date", "daily_flow_tpd"]


# ---------------------------------------------------------------- builders

def build_clean_telemetry(telemetry: DataFrame, z: float = 3.0) -> DataFrame:
    """Median-fill the four measures, zero missing downtime, drop flow outliers.

    Fills come first, so filled values move the outlier statistics; an outlier
    takes its whole row. The flow statistics after
    filling are pooled from raw moments gathered in the medians' first pass, so
    the fact table is scanned for statistics two or three times, not more.
    """
    medians, first = exact_quantiles_with(telemetry, TELEMETRY_MEASURES, 0.5,
                                          extra=moments_aggs("flow_rate_tpd"))
    mean, sd = filled_mean_and_sd(first, "flow_rate_tpd", medians["flow_rate_tpd"])
    filled = telemetry.withColumns({
        c: F.coalesce(F.col(c), F.lit(m)) for c, m in medians.items() if m is not None})
    filled = fill_constant(filled, {"downtime_min": 0})
    return filled.where(zscore_keep("flow_rate_tpd", mean, sd, z))


def build_well_daily(telemetry: DataFrame) -> DataFrame:
    """Cleaned per-well daily means and downtime (the rollup behind the KPI mart and ML dataset)."""
    return daily_telemetry(build_clean_telemetry(telemetry)).select(*DAILY_COLUMNS)


def build_well_kpi_from_daily(daily: DataFrame) -> DataFrame:
    """Per-well means of the daily rollup, ranked by flow.

    The per-well table (one row per well) is checkpointed before ranking, whose
    statistics passes then read it instead of recomputing it from the fact table.
    """
    kpi = well_averages(daily).checkpoint(eager=True)
    return average_rank(kpi, "avg_flow_tpd", name="rank_flow", descending=True).select(*KPI_COLUMNS)


def build_well_kpi(telemetry: DataFrame) -> DataFrame:
    return build_well_kpi_from_daily(build_well_daily(telemetry))


def build_ml_dataset_from_daily(daily: DataFrame, targets: DataFrame) -> DataFrame:
    return join_targets(daily, targets).select(*ML_COLUMNS)


def build_ml_dataset(telemetry: DataFrame, targets: DataFrame) -> DataFrame:
    return build_ml_dataset_from_daily(build_well_daily(telemetry), targets)


def build_pressure_flow_heatmap(ml_dataset: DataFrame, bins: int = 10) -> DataFrame:
    """Row counts in a bins x bins grid of equal-width pressure and flow intervals.

    Bin bounds come from one min/max pass; a value at the maximum falls in the last bin.
    """
    # One stored copy serves the bounds and the bins: averages computed twice can differ in the last digit.
    rows = (ml_dataset.where(F.col("avg_pressure").isNotNull() & F.col("avg_flow").isNotNull())
            .select("avg_pressure", "avg_flow").checkpoint(eager=True))
    b = rows.agg(F.min("avg_pressure").alias("p0"), F.max("avg_pressure").alias("p1"),
                 F.min("avg_flow").alias("f0"), F.max("avg_flow").alias("f1")).first()

    def bucket(col: str, lo, hi):
        if lo is None or lo == hi:
            return F.lit(1)
        width = (hi - lo) / bins
        return F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")

    return (rows.groupBy(bucket("avg_pressure", b["p0"], b["p1"]).alias("pressure_bin"),
                         bucket("avg_flow", b["f0"], b["f1"]).alias("flow_bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def build_top_wells(kpi: DataFrame, k: int = 10) -> DataFrame:
    return top_k(kpi, "avg_flow_tpd", "well_id", k).select("well_id", "avg_flow_tpd")


def build_well_leaderboard(kpi: DataFrame) -> DataFrame:
    ranked = add_position(kpi, "avg_flow_tpd", ["well_id"], name="position",
                          descending=True, nulls_first=True)
    return ranked.select(F.col("position").cast("int").alias("position"), *KPI_COLUMNS).orderBy("position")


def build_best_and_worst(kpi: DataFrame) -> DataFrame:
    return best_and_worst(kpi, "avg_flow_tpd", "well_id", "best_well", "worst_well")


def build_well_downtime_weekly(telemetry: DataFrame) -> DataFrame:
    """Per well and week (Monday start): days reported, downtime and its share, hours without telemetry.

    Downtime comes from the cleaned daily rollup; missing hours are the gaps between a
    well's readings. A week with gaps but no kept day still appears, with 0 days.
    """
    def week(c: str):
        return F.to_date(F.date_trunc("week", F.col(c)))

    days = (build_well_daily(telemetry)
            .groupBy("well_id", week("feature_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("days_reported"),
                 F.sum("downtime_min").cast("long").alias("downtime_min")))
    gaps = (missing_hours(telemetry)
            .groupBy("well_id", week("missing_hour").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("missing_hours")))
    joined = days.join(gaps, ["well_id", "week_start"], "full")
    return joined.select(
        "well_id", "week_start",
        F.coalesce("days_reported", F.lit(0)).cast("long").alias("days_reported"),
        "downtime_min",
        F.try_divide(F.col("downtime_min") * 100.0,
                     F.col("days_reported") * F.lit(1440.0)).alias("downtime_pct"),
        F.coalesce("missing_hours", F.lit(0)).cast("long").alias("missing_hours"))


# ---------------------------------------------------------------- jobs

def clean_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Telemetry rows after median filling and flow outlier removal."""
    return build_clean_telemetry(RawTables(spark, source_dir).telemetry)


def well_daily_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned per-well daily telemetry means and downtime."""
    return build_well_daily(RawTables(spark, source_dir).telemetry)


def mart_well_kpi(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Per-well KPI mart, published to the store, replacing the previous one."""
    kpi = build_well_kpi(RawTables(spark, source_dir).telemetry)
    return publish_one(spark, store_root(spark, store, source_dir), "mart_well_kpi", kpi)


def mart_ml_dataset(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Daily features joined to that day's flow target, published to the store."""
    raw = RawTables(spark, source_dir)
    ds = build_ml_dataset(raw.telemetry, raw.well_targets)
    return publish_one(spark, store_root(spark, store, source_dir), "mart_ml_dataset", ds)


def build_well_means(telemetry: DataFrame) -> DataFrame:
    """The KPI mart's per-well means without the rank, for outputs that do not show it."""
    return well_averages(build_well_daily(telemetry))


def top_wells(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k wells with the highest average daily flow."""
    return build_top_wells(build_well_means(RawTables(spark, source_dir).telemetry), k)


def well_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All well KPIs with their position by flow, highest first."""
    return build_well_leaderboard(build_well_kpi(RawTables(spark, source_dir).telemetry))


def best_and_worst_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wells with the highest and the lowest average flow."""
    return build_best_and_worst(build_well_means(RawTables(spark, source_dir).telemetry))


def well_downtime_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly downtime share and hours without telemetry per well."""
    return build_well_downtime_weekly(RawTables(spark, source_dir).telemetry)


def pressure_flow_heatmap(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Well-day counts by pressure and flow bins over the ML dataset."""
    raw = RawTables(spark, source_dir)
    return build_pressure_flow_heatmap(build_ml_dataset(raw.telemetry, raw.well_targets), bins)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

CLEAN_TELEMETRY_CTES = """
t AS (
  SELECT id, well_id, ts,
    CASE WHEN isnan(flow_rate_tpd) THEN NULL ELSE flow_rate_tpd END AS flow_rate_tpd,
    CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
    downtime_min
  FROM telemetry),
med AS (
  SELECT median(flow_rate_tpd) AS mf, median(pressure_bar) AS mp,
         median(temperature_c) AS mt, median(power_kw) AS mw FROM t),
filled AS (
  SELECT id, well_id, ts,
    coalesce(flow_rate_tpd, mf) AS flow_rate_tpd, coalesce(pressure_bar, mp) AS pressure_bar,
    coalesce(temperature_c, mt) AS temperature_c, coalesce(power_kw, mw) AS power_kw,
    coalesce(downtime_min, 0) AS downtime_min
  FROM t CROSS JOIN med),
st AS (SELECT avg(flow_rate_tpd) AS m, stddev_samp(flow_rate_tpd) AS s FROM filled),
kept AS (
  SELECT filled.* FROM filled CROSS JOIN st
  WHERE s IS NULL OR s = 0 OR abs((flow_rate_tpd - m) / s) <= 3),
daily AS (
  SELECT well_id, CAST(ts AS DATE) AS feature_date,
    avg(flow_rate_tpd) AS avg_flow, avg(pressure_bar) AS avg_pressure,
    avg(temperature_c) AS avg_temperature, avg(power_kw) AS avg_power,
    CAST(sum(downtime_min) AS BIGINT) AS downtime_min,
    round_even(sum(downtime_min) / 1440.0 * 100, 2) AS downtime_pct
  FROM kept WHERE well_id IS NOT NULL GROUP BY 1, 2),
kpi AS (
  SELECT well_id, avg(avg_flow) AS avg_flow_tpd, avg(avg_pressure) AS avg_pressure_bar,
    avg(avg_temperature) AS avg_temperature_c, avg(downtime_pct) AS downtime_pct
  FROM daily GROUP BY 1),
kpi_ranked AS (
  SELECT *, CASE WHEN avg_flow_tpd IS NULL THEN NULL ELSE
    rank() OVER (ORDER BY avg_flow_tpd DESC NULLS LAST)
    + (count(*) OVER (PARTITION BY avg_flow_tpd) - 1) / 2.0 END AS rank_flow
  FROM kpi)"""

CLEAN_TELEMETRY_SQL = f"WITH {CLEAN_TELEMETRY_CTES}\nSELECT * FROM kept"

WELL_DAILY_TELEMETRY_SQL = f"WITH {CLEAN_TELEMETRY_CTES}\nSELECT * FROM daily"

MART_WELL_KPI_SQL = f"""WITH {CLEAN_TELEMETRY_CTES}
SELECT well_id, avg_flow_tpd, avg_pressure_bar, avg_temperature_c, downtime_pct,
       CAST(rank_flow AS DOUBLE) AS rank_flow FROM kpi_ranked"""

TOP_WELLS_SQL = f"""WITH {CLEAN_TELEMETRY_CTES}
SELECT well_id, avg_flow_tpd FROM kpi ORDER BY avg_flow_tpd DESC NULLS FIRST, well_id LIMIT 10"""

WELL_LEADERBOARD_SQL = f"""WITH {CLEAN_TELEMETRY_CTES}
SELECT CAST(row_number() OVER (ORDER BY avg_flow_tpd DESC NULLS FIRST, well_id) AS INTEGER) AS position,
       well_id, avg_flow_tpd, avg_pressure_bar, avg_temperature_c, downtime_pct,
       CAST(rank_flow AS DOUBLE) AS rank_flow
FROM kpi_ranked"""

BEST_AND_WORST_WELLS_SQL = f"""WITH {CLEAN_TELEMETRY_CTES},
v AS (SELECT * FROM kpi WHERE avg_flow_tpd IS NOT NULL)
SELECT (SELECT well_id FROM v ORDER BY avg_flow_tpd DESC, well_id LIMIT 1) AS best_well,
       (SELECT well_id FROM v ORDER BY avg_flow_tpd ASC, well_id LIMIT 1) AS worst_well"""

ML_DATASET_CTES = f"""{CLEAN_TELEMETRY_CTES},
ml AS (
  SELECT d.*, g.id, g.target_date, g.daily_flow_tpd
  FROM daily d JOIN well_targets g
    ON d.well_id = g.well_id AND d.feature_date = g.target_date)"""

MART_ML_DATASET_SQL = f"WITH {ML_DATASET_CTES}\nSELECT * FROM ml"

PRESSURE_FLOW_HEATMAP_SQL = f"""WITH {ML_DATASET_CTES},
r AS (SELECT * FROM ml WHERE avg_pressure IS NOT NULL AND avg_flow IS NOT NULL),
b AS (SELECT min(avg_pressure) p0, max(avg_pressure) p1, min(avg_flow) f0, max(avg_flow) f1 FROM r)
SELECT
  CAST(CASE WHEN p0 = p1 THEN 1 ELSE least(floor((avg_pressure - p0) / ((p1 - p0) / 10)) + 1, 10) END AS INTEGER) AS pressure_bin,
  CAST(CASE WHEN f0 = f1 THEN 1 ELSE least(floor((avg_flow - f0) / ((f1 - f0) / 10)) + 1, 10) END AS INTEGER) AS flow_bin,
  count(*) AS rows
FROM r CROSS JOIN b GROUP BY 1, 2"""

WELL_DOWNTIME_WEEKLY_SQL = f"""WITH {CLEAN_TELEMETRY_CTES},
dw AS (
  SELECT well_id, CAST(date_trunc('week', feature_date) AS DATE) AS week_start,
         count(*) AS days_reported, CAST(sum(downtime_min) AS BIGINT) AS downtime_min
  FROM daily GROUP BY 1, 2),
h AS (SELECT DISTINCT well_id, date_trunc('hour', ts) AS hour FROM telemetry WHERE well_id IS NOT NULL),
b AS (SELECT well_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY well_id),
g AS (SELECT well_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS missing_hour FROM b),
miss AS (SELECT g.* FROM g WHERE NOT EXISTS
  (SELECT 1 FROM h WHERE h.well_id = g.well_id AND h.hour = g.missing_hour)),
mw AS (
  SELECT well_id, CAST(date_trunc('week', missing_hour) AS DATE) AS week_start, count(*) AS missing_hours
  FROM miss GROUP BY 1, 2)
SELECT coalesce(dw.well_id, mw.well_id) AS well_id, coalesce(dw.week_start, mw.week_start) AS week_start,
  coalesce(dw.days_reported, 0) AS days_reported, dw.downtime_min,
  dw.downtime_min * 100.0 / (dw.days_reported * 1440.0) AS downtime_pct,
  coalesce(mw.missing_hours, 0) AS missing_hours
FROM dw FULL OUTER JOIN mw ON dw.well_id = mw.well_id AND dw.week_start = mw.week_start"""
