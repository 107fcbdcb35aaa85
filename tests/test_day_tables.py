"""Tables stored by day: merging feeds, syncing a lake, taking in raw feeds."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_dir
from welldeck.plans import intake
from welldeck.sources.raw import RawTables
from welldeck.sources.schemas import RAW_SCHEMAS, RAW_TABLES

SF = data_dir("sf0.001")
DAYS = [date(2025, 1, d) for d in (1, 2, 3)]


def produced(spark, *rows):
    """Production rows from (id, well, day, oil)."""
    return spark.createDataFrame([(i, well, day, oil, 1.0, None) for i, well, day, oil in rows], RAW_SCHEMAS["production"])


def oil(df):
    return {r["id"]: r["oil_tons"] for r in df.collect()}


def test_intake_accounts_for_every_row_and_repeats(spark, store):
    first = intake.raw_intake(spark, SF, store).collect()
    stored = {t: intake.stored_table(spark, store, t) for t in RAW_TABLES}
    commits = {t: stored[t].latest() for t in RAW_TABLES}
    for r in first:
        assert r["rows_read"] == r["quarantined"] + r["repeated"] + r["replaced"] + r["stored"]
        assert stored[r["table_name"]].read().count() == r["stored"] > 0
    for t in ("production", "well_targets"):
        keys = stored[t].read().where("well_id IS NOT NULL").select(*[c for c in stored[t].schema.names if c == "well_id" or "date" in c])
        assert keys.count() == keys.distinct().count()
    assert_same_rows(intake.raw_intake(spark, SF, store).collect(), first)
    assert {t: stored[t].latest() for t in RAW_TABLES} == commits


def test_intake_merges_later_feeds(spark, store):
    raw = RawTables(spark, SF)
    some = {t: raw[t].limit(0) for t in RAW_TABLES}
    some["wells"] = spark.createDataFrame([("W-1", "a", "f", None, None, None, "active"), ("W-2", "b", "f", None, None, None, None)],
                                          RAW_SCHEMAS["wells"])
    some["production"] = produced(spark, (1, "W-1", DAYS[0], 5.0), (2, "W-7", DAYS[0], 6.0))
    intake.take_in(spark, some, store)
    some["wells"] = some["wells"].where("well_id = 'W-1'").withColumn("status", F.lit("shut_in"))
    some["production"] = produced(spark, (3, "W-1", DAYS[0], 7.0), (4, "W-1", DAYS[0], 8.0), (5, "W-1", DAYS[1], None))
    counts = {r["table_name"]: tuple(r)[1:] for r in intake.take_in(spark, some, store).collect()}
    assert counts["production"] == (3, 0, 0, 1, 2) and counts["telemetry"] == (0,) * 5
    assert oil(intake.stored_table(spark, store, "production").read()) == {4: 8.0, 5: None}
    wells = intake.stored_table(spark, store, "wells").read().collect()
    assert {(r["well_id"], r["status"]) for r in wells} == {("W-1", "shut_in"), ("W-2", None)}
