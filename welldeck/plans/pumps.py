"""Pump readings: the failure mart, failure precursors, percentiles and corrections."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.functions.columns import day_of, hours_between
from welldeck.models import regression
from welldeck.models.isolation import IsolationForestModel, fit_isolation_forest
from welldeck.operators.cleaning import adjust_range, drop_incomplete, flag_anomalies, label_horizon
from welldeck.operators.ordering import latest_rows
from welldeck.operators.joins import failure_windows, join_failures, sized_broadcast
from welldeck.plans.common import store_root
from welldeck.sources.concurrency import run_together
from welldeck.sources.raw import RawTables
from welldeck.sources.schemas import RAW_SCHEMAS
from welldeck.sources.store import RunStore, Snapshot, publish_one, read_or_publish

SENSOR_COLUMNS = RAW_SCHEMAS["pump_sensors"].fieldNames()
FAILURE_MART_COLUMNS = SENSOR_COLUMNS + ["vibration_z", "is_anomaly", "failure_ts", "hours_to_failure"]
PUMP_FEATURES = ["vibration_mm_s", "temperature_c", "current_a", "rpm"]
PREDICTION_MART_COLUMNS = FAILURE_MART_COLUMNS + ["failed_within_48h", "anomaly_score",
                                                  "is_anomaly_iso", "risk_score"]
RISK_TREES = 50


# ---------------------------------------------------------------- builders

def build_flagged_readings(readings: DataFrame, z: float = 2.5) -> DataFrame:
    """Readings with the global vibration z-score and the |z| > z flag."""
    return flag_anomalies(readings, "vibration_mm_s", z, z_col="vibration_z", flag_col="is_anomaly")


def build_mart_failures(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Flagged readings paired with every failure of the same pump (z-scores come first)."""
    return join_failures(build_flagged_readings(readings), failures).select(*FAILURE_MART_COLUMNS)


def build_failure_precursors(readings: DataFrame, failures: DataFrame, hours: int = 48) -> DataFrame:
    """Per failure: readings of its pump in [failure_ts - hours, failure_ts], flagged ones, peak vibration.

    Failures are expanded to the days their window touches and joined to readings
    on (pump_id, day), so each reading meets only failures of its own pump and day.
    """
    flagged = build_flagged_readings(readings).select(
        "pump_id", "ts", "vibration_mm_s", "is_anomaly", day_of("ts").alias("_day"))
    windows = failure_windows(failures.select("failure_id", "pump_id", "failure_ts"), hours)
    windows = sized_broadcast(windows.select(
        "failure_id", F.col("pump_id").alias("_f_pump"), F.col("failure_ts").alias("_f_ts"),
        "_start", F.col("_day").alias("_f_day")))
    matched = (flagged.join(windows, (flagged["pump_id"] == windows["_f_pump"])
                            & (flagged["_day"] == windows["_f_day"])
                            & (flagged["ts"] >= windows["_start"])
                            & (flagged["ts"] <= windows["_f_ts"]), "inner")
               .groupBy("failure_id")
               .agg(F.count(F.lit(1)).alias("readings_48h"),
                    F.count_if(F.col("is_anomaly")).alias("anomalies_48h"),
                    F.max("vibration_mm_s").alias("max_vibration_48h")))
    return (failures.select("failure_id", "pump_id", "failure_ts")
            .join(matched, "failure_id", "left")
            .select("failure_id", "pump_id", "failure_ts",
                    F.coalesce("readings_48h", F.lit(0)).cast("long").alias("readings_48h"),
                    F.coalesce("anomalies_48h", F.lit(0)).cast("long").alias("anomalies_48h"),
                    "max_vibration_48h"))


def build_failure_lead_time(readings: DataFrame, failures: DataFrame, hours: int = 168) -> DataFrame:
    """Per failure: the earliest flagged reading of its pump in the preceding window and the lead.

    A reading is flagged by the global vibration z-score (|z| > 2.5). ``lead_hours``
    is the failure time minus that reading's time; both are NULL when no flagged
    reading falls in [failure_ts - hours, failure_ts].
    """
    flagged = (build_flagged_readings(readings).where(F.col("is_anomaly"))
               .select("pump_id", "ts", day_of("ts").alias("_day")))
    windows = failure_windows(failures.select("failure_id", "pump_id", "failure_ts"), hours)
    windows = sized_broadcast(windows.select(
        "failure_id", F.col("pump_id").alias("_f_pump"), F.col("failure_ts").alias("_f_ts"),
        "_start", F.col("_day").alias("_f_day")))
    first = (flagged.join(windows, (flagged["pump_id"] == windows["_f_pump"])
                          & (flagged["_day"] == windows["_f_day"])
                          & (flagged["ts"] >= windows["_start"])
                          & (flagged["ts"] <= windows["_f_ts"]), "inner")
             .groupBy("failure_id").agg(F.min("ts").alias("first_flag_ts")))
    return (failures.select("failure_id", "pump_id", "failure_ts")
            .join(first, "failure_id", "left")
            .select("failure_id", "pump_id", "failure_ts", "first_flag_ts",
                    hours_between("first_flag_ts", "failure_ts").alias("lead_hours")))


def build_time_between_failures(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Per pump with a failure: failures, mean hours between consecutive failures, readings.

    The gaps come from a window over each pump's failures (a handful per pump);
    readings are counted with a partially aggregated grouping.
    """
    from pyspark.sql import Window
    ordered = Window.partitionBy("pump_id").orderBy("failure_ts", "failure_id")
    gaps = (failures.withColumn("_gap", hours_between(F.lag("failure_ts").over(ordered), "failure_ts"))
            .groupBy("pump_id").agg(F.count(F.lit(1)).alias("failures"),
                                    F.avg("_gap").alias("mean_hours_between")))
    counts = readings.groupBy("pump_id").agg(F.count(F.lit(1)).alias("readings"))
    return (gaps.join(counts, "pump_id", "left")
            .select("pump_id", F.col("failures").cast("long"), "mean_hours_between",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


def build_vibration_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pump: exact count of vibration values and sketch p50, p95, p99 (rank error <= n/accuracy)."""
    v = readings.where(F.col("vibration_mm_s").isNotNull())
    return (v.groupBy("pump_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("vibration_mm_s", [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("pump_id", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- jobs

def mart_failures(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Pump readings with vibration z-scores paired with each failure, published to the store."""
    raw = RawTables(spark, source_dir)
    mart = build_mart_failures(raw.pump_sensors, raw.pump_failures)
    return publish_one(spark, store_root(spark, store, source_dir), "mart_failures", mart)


def failure_precursors(spark: SparkSession, source_dir: str, hours: int = 48) -> DataFrame:
    """For each failure, its pump's readings in the preceding hours and how many were flagged."""
    raw = RawTables(spark, source_dir)
    return build_failure_precursors(raw.pump_sensors, raw.pump_failures, hours)


def pump_failure_lead_time(spark: SparkSession, source_dir: str, hours: int = 168) -> DataFrame:
    """How long before each failure its pump first showed a flagged vibration reading."""
    raw = RawTables(spark, source_dir)
    return build_failure_lead_time(raw.pump_sensors, raw.pump_failures, hours)


def pump_time_between_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each pump fails: failures, mean hours between them, and its readings."""
    raw = RawTables(spark, source_dir)
    return build_time_between_failures(raw.pump_sensors, raw.pump_failures)


def pump_vibration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of vibration per pump."""
    return build_vibration_percentiles(RawTables(spark, source_dir).pump_sensors)


def correct_sensor_range(spark: SparkSession, source_dir: str, well_id: str = "W-000003",
                         start: datetime | str = "2025-02-25 00:00:00",
                         end: datetime | str = "2025-02-27 00:00:00",
                         offsets: dict[str, float] | None = None) -> DataFrame:
    """Bulk offset correction of one well's pump readings over [start, end)."""
    offsets = offsets or {"vibration_mm_s": 8.0, "temperature_c": 12.0, "current_a": 5.0}
    readings = RawTables(spark, source_dir).pump_sensors
    return adjust_range(readings, "well_id", well_id, start, end, offsets)


# ---------------------------------------------------------------- models

class PumpModels:
    """Isolation forest and failure-risk forest over the failure mart of one feed folder.

    The isolation forest flags the most isolated 5% of rows; the risk forest is a
    50-tree regression forest on the 48-hour failure label, predicted on the
    rows it was fit on. Once both are fit they are saved as a pair, in one commit of the store
    ``<store>/models/pump_forests``. ``mart`` is the published failure mart, if there is one of
    this feed; else it is built here.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: str | None = None, seed: int = 42,
                 mart: DataFrame | None = None):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.root = store_root(spark, store, source_dir)
        self.iso_path = f"{self.root}/models/isolation_forest"
        self.risk_path = f"{self.root}/models/failure_risk"
        self.pair = RunStore(spark, f"{self.root}/models/pump_forests")
        self.seed = seed
        self.mart = mart
        self._training = None
        self._flagged = None
        self._isolation = None
        self._risk = None
        self._predictions = None

    def training_rows(self) -> DataFrame:
        mart = self.mart
        if mart is None:
            mart = build_mart_failures(self.raw.pump_sensors, self.raw.pump_failures)
        return label_horizon(drop_incomplete(mart, PUMP_FEATURES))

    def isolation(self) -> DataFrame:
        """Training rows scored and flagged by a freshly fit, saved isolation forest."""
        if self._flagged is None:
            model, flagged = fit_isolation_forest(self._rows(), PUMP_FEATURES,
                                                  ["id", "failure_ts"], trees=100, max_samples=256,
                                                  contamination=0.05, seed=self.seed)
            model.save(self.spark, self.iso_path)
            self._isolation, self._flagged = model, flagged
        return self._flagged

    def _rows(self) -> DataFrame:
        if self._training is None:
            rows = self.training_rows()
            # A published mart is read again where it is needed, only the columns asked for.
            self._training = rows if self.mart is not None else rows.checkpoint(eager=True)
        return self._training

    def risk(self):
        """The 50-tree failure-risk forest, fit on the training rows and saved."""
        if self._risk is None:
            self._risk = regression.fit_forest(self._rows(), PUMP_FEATURES, "failed_within_48h",
                                               RISK_TREES, self.seed, prediction="risk_score")
            regression.save(self._risk, self.risk_path)
        return self._risk

    def predictions(self) -> DataFrame:
        """The failure predictions mart rows; the two forests are fit at the same time."""
        if self._predictions is None:
            self._rows()
            run_together(lambda fit: fit(), [self.isolation, self.risk])
            self._save_pair()
            self._predictions = regression.predict(self._risk, self._flagged).select(
                *PREDICTION_MART_COLUMNS)
        return self._predictions

    def _save_pair(self) -> None:
        folder = f"{self.pair.root}/data/{uuid.uuid4().hex}"
        self._isolation.save(self.spark, f"{folder}/isolation")
        regression.save(self._risk, f"{folder}/risk")
        self.pair.commit({name: {"path": f"{folder}/{name}"} for name in ("isolation", "risk")})


def score_readings(spark: SparkSession, readings: DataFrame, forests: Snapshot) -> DataFrame:
    """Score complete readings with a saved pair: the isolation forest (and its cut) and the risk forest."""
    iso = IsolationForestModel.load(spark, forests.path("isolation"))
    risk = regression.load(forests.path("risk"))
    complete = drop_incomplete(readings, PUMP_FEATURES)
    return regression.predict(risk, iso.transform(complete))


def score_new_pump_readings(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Score pump readings with the saved isolation forest and risk forest, without retraining.

    Both forests come from the same training run. A store that has none gets them
    fitted once (as the failure predictions job does) before scoring.
    """
    models = PumpModels(spark, source_dir, store)
    if not models.pair.snapshot().tables:
        models.predictions()
    scored = score_readings(spark, RawTables(spark, source_dir).pump_sensors, models.pair.snapshot())
    return scored.select("id", "anomaly_score", "is_anomaly_iso", "risk_score")


def build_anomaly_timeline(predictions: DataFrame) -> DataFrame:
    return predictions.select("id", "failure_ts", "ts", "pump_id", "vibration_mm_s", "temperature_c",
                              "is_anomaly_iso", "risk_score").orderBy("ts", "id", F.col("failure_ts").asc_nulls_first())


def build_pump_vibration(predictions: DataFrame, pump_id: str) -> DataFrame:
    return (predictions.where(F.col("pump_id") == F.lit(pump_id))
            .select("id", "failure_ts", "ts", "vibration_mm_s")
            .orderBy("ts", "id", F.col("failure_ts").asc_nulls_first()))


def build_pump_risk(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("pump_id").agg(F.count(F.lit(1)).alias("rows"),
                                              F.avg("risk_score").alias("avg_risk"),
                                              F.max("risk_score").alias("max_risk"))


def build_pump_latest_readings(predictions: DataFrame, pump_id: str, n: int = 10) -> DataFrame:
    rows = predictions.where(F.col("pump_id") == F.lit(pump_id)).select(
        "id", "failure_ts", "ts", "vibration_mm_s", "temperature_c", "is_anomaly_iso", "risk_score")
    newest = [F.col("ts").desc(), F.col("id").desc(), F.col("failure_ts").desc_nulls_last()]
    oldest = [F.col("ts").asc(), F.col("id").asc(), F.col("failure_ts").asc_nulls_first()]
    return latest_rows(rows, newest, n, oldest)


def mart_failure_predictions(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Failure mart rows with the 48-hour label, isolation flag and risk score, published to the store."""
    models = PumpModels(spark, source_dir, store)
    return publish_one(spark, models.root, "mart_failure_predictions", models.predictions())


def pump_isolation_anomalies(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The 5% most isolated pump readings by an isolation forest (saved)."""
    flagged = PumpModels(spark, source_dir, store).isolation()
    return flagged.select("id", "failure_ts", "anomaly_score", "is_anomaly_iso")


def published_predictions(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The failure predictions mart as last published; models are fitted only where there is none."""
    models = PumpModels(spark, source_dir, store)
    return read_or_publish(spark, models.root, "mart_failure_predictions", models.predictions)


def anomaly_timeline(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Scored pump readings over time for the anomaly chart."""
    return build_anomaly_timeline(published_predictions(spark, source_dir, store))


def pump_vibration(spark: SparkSession, source_dir: str, pump_id: str = "P-W-000003",
                   store: str | None = None) -> DataFrame:
    """One pump's vibration over time."""
    return build_pump_vibration(published_predictions(spark, source_dir, store), pump_id)


def pump_risk(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Mean and maximum failure risk per pump."""
    return build_pump_risk(published_predictions(spark, source_dir, store))


def pump_latest_readings(spark: SparkSession, source_dir: str, pump_id: str = "P-W-000003",
                         n: int = 10, store: str | None = None) -> DataFrame:
    """One pump's n most recent scored readings, oldest first."""
    return build_pump_latest_readings(published_predictions(spark, source_dir, store), pump_id, n)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

FLAGGED_READINGS_CTES = """
r AS (
  SELECT id, pump_id, well_id, ts,
    CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS current_a,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm
  FROM pump_sensors),
vs AS (SELECT avg(vibration_mm_s) AS m, stddev_samp(vibration_mm_s) AS s FROM r),
flagged AS (
  SELECT r.*, CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (vibration_mm_s - m) / s END AS vibration_z
  FROM r CROSS JOIN vs),
fm AS (
  SELECT f.id, f.pump_id, f.well_id, f.ts, f.vibration_mm_s, f.temperature_c, f.current_a, f.rpm,
    f.vibration_z, coalesce(abs(f.vibration_z) > 2.5, false) AS is_anomaly, pf.failure_ts,
    date_diff('microsecond', f.ts, pf.failure_ts) / 3600000000.0 AS hours_to_failure
  FROM flagged f LEFT JOIN pump_failures pf ON f.pump_id = pf.pump_id)"""

MART_FAILURES_SQL = f"WITH {FLAGGED_READINGS_CTES}\nSELECT * FROM fm"

FAILURE_PRECURSORS_SQL = f"""WITH {FLAGGED_READINGS_CTES}
SELECT pf.failure_id, pf.pump_id, pf.failure_ts,
  count(f.pump_id) AS readings_48h,
  count(CASE WHEN coalesce(abs(f.vibration_z) > 2.5, false) THEN 1 END) AS anomalies_48h,
  max(f.vibration_mm_s) AS max_vibration_48h
FROM pump_failures pf LEFT JOIN flagged f
  ON f.pump_id = pf.pump_id AND f.ts >= pf.failure_ts - INTERVAL 48 HOUR AND f.ts <= pf.failure_ts
GROUP BY 1, 2, 3"""

PUMP_FAILURE_LEAD_TIME_SQL = f"""WITH {FLAGGED_READINGS_CTES},
first AS (
  SELECT pf.failure_id, min(f.ts) AS first_flag_ts
  FROM pump_failures pf JOIN flagged f
    ON f.pump_id = pf.pump_id AND f.ts >= pf.failure_ts - INTERVAL 168 HOUR AND f.ts <= pf.failure_ts
  WHERE abs(f.vibration_z) > 2.5
  GROUP BY 1)
SELECT pf.failure_id, pf.pump_id, pf.failure_ts, first.first_flag_ts,
  date_diff('microsecond', first.first_flag_ts, pf.failure_ts) / 3600000000.0 AS lead_hours
FROM pump_failures pf LEFT JOIN first ON pf.failure_id = first.failure_id"""

CORRECT_SENSOR_RANGE_SQL = """
WITH r AS (
  SELECT id, pump_id, well_id, ts,
    CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS current_a,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm
  FROM pump_sensors),
c AS (SELECT *, coalesce(well_id = 'W-000003' AND ts >= TIMESTAMP '2025-02-25 00:00:00'
                         AND ts < TIMESTAMP '2025-02-27 00:00:00', false) AS hit FROM r)
SELECT id, pump_id, well_id, ts,
  CASE WHEN hit THEN vibration_mm_s + 8 ELSE vibration_mm_s END AS vibration_mm_s,
  CASE WHEN hit THEN temperature_c + 12 ELSE temperature_c END AS temperature_c,
  CASE WHEN hit THEN current_a + 5 ELSE current_a END AS current_a,
  rpm
FROM c"""

PUMP_TIME_BETWEEN_FAILURES_SQL = """
WITH g AS (
  SELECT pump_id, date_diff('microsecond', lag(failure_ts) OVER (PARTITION BY pump_id
           ORDER BY failure_ts, failure_id), failure_ts) / 3600000000.0 AS gap
  FROM pump_failures),
f AS (SELECT pump_id, count(*) AS failures, avg(gap) AS mean_hours_between FROM g GROUP BY 1),
r AS (SELECT pump_id, count(*) AS readings FROM pump_sensors GROUP BY 1)
SELECT f.pump_id, f.failures, f.mean_hours_between, coalesce(r.readings, 0) AS readings
FROM f LEFT JOIN r ON f.pump_id = r.pump_id"""
