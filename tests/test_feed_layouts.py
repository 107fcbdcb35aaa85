"""Feeds stored as folders of files, constant measures, and columns that jobs must keep."""

import uuid

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_dir

from welldeck.plans import quality, streams, wells
from welldeck.sources.file_schemas import file_problems
from welldeck.sources.raw import SchemaMismatch, read_raw
from welldeck.sources.store import RunStore

SF = data_dir("sf0.001")


@pytest.fixture(scope="module")
def telemetry(spark):
    return spark.read.parquet(f"{SF}/telemetry.parquet")


def test_stream_reads_a_table_of_several_files(spark, store, telemetry):
    telemetry.repartition(3).write.parquet(f"{store}/feed/telemetry.parquet")
    split = streams.stream_telemetry_daily(spark, f"{store}/feed", f"{store}/a")
    whole = streams.stream_telemetry_daily(spark, SF, f"{store}/b")
    assert_same_rows(split.collect(), whole.collect())


def test_every_file_of_a_table_is_checked(spark, store, telemetry):
    path = f"{store}/feed/telemetry.parquet"
    telemetry.coalesce(1).write.parquet(path)
    telemetry.limit(50).drop("flow_rate_tpd").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing:flow_rate_tpd"):
        read_raw(spark, f"{store}/feed", "telemetry")


def test_files_are_checked_once_and_in_a_fixed_number_of_jobs(spark, store, telemetry):
    def check(path):
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "schema check")
        rows = file_problems(spark, path, "telemetry").collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return {r["problems"] for r in rows}, len(rows), jobs

    few, many = f"{store}/few.parquet", f"{store}/many.parquet"
    telemetry.limit(200).repartition(2).write.parquet(few)
    telemetry.limit(200).repartition(25).write.parquet(many)
    (_, n_few, jobs_few), (good, n_many, jobs_many) = check(few), check(many)
    assert (n_few, n_many, good) == (2, 25, {""}) and jobs_many <= jobs_few + 1
    assert check(many)[1] == 0
    (telemetry.limit(9).withColumn("id", F.col("id").cast("string")).withColumn("source", F.lit("x")).coalesce(1)
     .write.mode("append").parquet(many))
    telemetry.limit(9).coalesce(1).write.mode("append").parquet(many)
    assert check(many)[:2] == ({"", "type:id,unexpected:source"}, 2)
    assert check(many)[:2] == ({"type:id,unexpected:source"}, 1)  # a drifted file is reported until it is replaced


def test_files_that_only_spark_reaches_are_checked_too(spark, store, telemetry):
    path = f"{store}/feed/telemetry.parquet"
    telemetry.limit(20).repartition(2).write.parquet(path)
    telemetry.limit(20).drop("power_kw").coalesce(1).write.mode("append").parquet(path)
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.feeds.link./in", f"file://{store}/feed")
    with pytest.raises(SchemaMismatch, match="missing:power_kw"):
        read_raw(spark, "viewfs://feeds/in", "telemetry")


def test_constant_flow_keeps_every_row(telemetry):
    flat = telemetry.limit(1_001).withColumn("flow_rate_tpd", F.when(F.col("downtime_min") < 30, F.lit(0.1)))
    flat = flat.checkpoint()
    assert wells.build_clean_telemetry(flat).count() == flat.count()


def test_quarantine_keeps_all_columns(spark, store):
    quality.quarantine_invalid_rows(spark, SF, store)
    kept = RunStore(spark, f"{store}/quarantine").read("wells").where("row_state = 'valid'").drop("row_state", "reasons")
    source = read_raw(spark, SF, "wells")
    assert kept.columns == source.columns and kept.count() > 0 and kept.exceptAll(source).count() == 0
