"""Taking in the raw feeds as the source database would, with an account of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators.audits import known_wells, rule_violations
from welldeck.operators.merge import drop_repeats, latest_per_key
from welldeck.plans.common import store_root
from welldeck.session import shared_dir
from welldeck.sources.concurrency import run_together
from welldeck.sources.day_tables import DayTable
from welldeck.sources.raw import RawTables
from welldeck.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS, RAW_TABLES, UNIQUE_KEYS, WELL_CHILDREN, key_column
from welldeck.sources.store import RunStore

COUNTS = "table_name string, rows_read bigint, quarantined bigint, repeated bigint, replaced bigint, stored bigint"


def stored_table(spark: SparkSession, root: str, table: str) -> DayTable:
    """The stored copy of a raw table, below the store ``root``."""
    return DayTable(spark, f"{root}/intake/{table}", RAW_SCHEMAS[table], DATE_COLUMNS.get(table))


def resolve_rows(table: str, stored: DataFrame, feed: DataFrame) -> DataFrame:
    """The rows of a table that count once ``feed`` has come in.

    Of production and targets the last row of a well and day counts. Of readings, failures and
    deliveries that differ in nothing but their id the first one counts. A well is replaced by
    the feed's rows of that name. Of rows repeated whole one counts.
    """
    if table in UNIQUE_KEYS:
        return latest_per_key(stored.unionByName(feed), UNIQUE_KEYS[table][0], key_column(table), key_column(table))
    if table == "wells":
        feed = feed.distinct()
        return feed.unionByName(stored.join(feed.select("well_id").distinct(), "well_id", "left_anti"))
    compared = [c for c in RAW_SCHEMAS[table].fieldNames() if c != key_column(table)]
    return drop_repeats(stored.unionByName(feed), compared, key_column(table))


def take_in(spark: SparkSession, raw: RawTables | dict[str, DataFrame], root: str) -> DataFrame:
    """Merge the valid rows of all seven feeds into the stored tables and put the others into quarantine.

    Returns one row for each table: the rows read and how many of them were quarantined,
    repeated, replaced and stored, each by the first that applies within the feed. The same
    feed taken in again changes no stored table, so a stopped run is simply run again.
    """
    shared_dir(spark)
    register = known_wells(raw["wells"])

    def checked(table: str) -> DataFrame:
        return rule_violations(raw[table], table, register if table in WELL_CHILDREN else None, unique_keys=False).checkpoint()

    rows = dict(zip(RAW_TABLES, run_together(checked, RAW_TABLES)))
    RunStore(spark, f"{root}/intake/quarantined").publish({t: df.where(F.size("reasons") > 0) for t, df in rows.items()})

    def store(table: str) -> tuple:
        n = rows[table].agg(F.count("*").alias("read"), F.count_if(F.size("reasons") > 0).alias("bad")).first()
        valid = rows[table].where(F.size("reasons") == 0).drop("reasons")
        kept = resolve_rows(table, valid.limit(0), valid).checkpoint()
        stored = kept.count()
        stored_table(spark, root, table).merge(kept, lambda old, feed: resolve_rows(table, old, feed), resolved=True)
        left = n["read"] - n["bad"] - stored
        replaced = left if table in UNIQUE_KEYS else 0
        return table, n["read"], n["bad"], left - replaced, replaced, stored

    return spark.createDataFrame(run_together(store, RAW_TABLES), COUNTS)


def raw_intake(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Take in a feed folder: reject invalid rows, drop repeats, let corrections replace earlier rows."""
    return take_in(spark, RawTables(spark, source_dir), store_root(spark, store, source_dir))


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for tests

def _count_sql(table: str) -> str:
    from welldeck.sources.schemas import MAX_LENGTHS, REQUIRED
    doubles = {f.name for f in RAW_SCHEMAS[table].fields if f.dataType.typeName() == "double"}
    value = {c: f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in doubles else c for c in RAW_SCHEMAS[table].fieldNames()}
    broken = [f"{value[c]} IS NULL" for c in REQUIRED[table]]
    broken += [f"coalesce(length({c}) > {n}, false)" for c, n in MAX_LENGTHS.items() if c in value]
    if table in WELL_CHILDREN:
        broken.append("(well_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wells w WHERE w.well_id = t.well_id))")
    key = key_column(table)
    if table in UNIQUE_KEYS:
        day = UNIQUE_KEYS[table][0][1]
        again = f"well_id IS NOT NULL AND {key} < max({key}) OVER (PARTITION BY bad, well_id, {day})"
    else:
        again = "false" if table == "wells" else (
            f"{key} > min({key}) OVER (PARTITION BY bad, {', '.join(v for c, v in value.items() if c != key)})")
    repeated, replaced = ("0", "count_if(NOT bad AND again)") if table in UNIQUE_KEYS else ("count_if(NOT bad AND again)", "0")
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read, count_if(bad) AS quarantined, {repeated} AS repeated,
      {replaced} AS replaced, count_if(NOT bad AND NOT again) AS stored
    FROM (SELECT *, {again} AS again FROM (SELECT *, {' OR '.join(broken)} AS bad FROM {table} t))"""


RAW_INTAKE_SQL = "\nUNION ALL\n".join(_count_sql(t) for t in RAW_TABLES)
