"""JDBC scans, the metrics report and the scalar column functions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from welldeck.functions.columns import (as_int_rounded, cost_per_km, date_key, day_of,
                                        micros_since_epoch, prefixed_id, residual)
from welldeck.operators.joins import time_spine
from welldeck.sources.raw import read_jdbc, read_raw


def test_jdbc_scan_in_parallel_ranges(spark, tmp_path):
    # An in-process database that lives only in this test's JVM.
    url = f"jdbc:derby:memory:welldeck{abs(hash(str(tmp_path)))};create=true"
    source = read_raw(spark, data_dir("sf0.001"), "production")
    source.write.format("jdbc").option("url", url).option("dbtable", "production").save()
    bounds = source.agg(F.min("id"), F.max("id")).first()
    df = read_jdbc(spark, url, "production", dbtable="production", partition_column="id",
                   lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4,
                   properties={"pushDownPredicate": "false"})
    assert df.rdd.getNumPartitions() == 4
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in source.schema]
    assert_same_rows(df.collect(), source.collect())


def test_column_functions(spark):
    # Made-up values for the test.
    df = spark.createDataFrame(
        [(datetime(2025, 2, 3, 23, 59, 59), 2.5, 3.5, 100.0, 0.0, 7.0)],
        "ts timestamp_ntz, a double, b double, cost double, km double, pred double")
    r = df.select(day_of("ts").alias("d"), date_key("ts").alias("k"), as_int_rounded("a").alias("ra"),
                  as_int_rounded("b").alias("rb"), cost_per_km("cost", "km").alias("c"),
                  residual("cost", "pred").alias("e"), prefixed_id("P-", F.lit("W-1")).alias("p"),
                  micros_since_epoch("ts").alias("us")).first()
    assert (r.d, r.k, r.ra, r.rb, r.c, r.e, r.p) == (date(2025, 2, 3), "2025-02-03", 2, 4, None,
                                                     93.0, "P-W-1")
    assert r.us == int((datetime(2025, 2, 3, 23, 59, 59) - datetime(1970, 1, 1)).total_seconds()) * 10**6


def test_time_spine_includes_both_ends(spark):
    wells = spark.createDataFrame([("W-1", date(2025, 1, 1), date(2025, 1, 3)),
                                   ("W-2", date(2025, 1, 5), date(2025, 1, 5))],
                                  "well_id string, first date, last date")
    got = sorted((r.well_id, r.day) for r in time_spine(wells, "first", "last", "1 DAY", "day").collect())
    assert got == [("W-1", date(2025, 1, 1)), ("W-1", date(2025, 1, 2)), ("W-1", date(2025, 1, 3)),
                   ("W-2", date(2025, 1, 5))]
