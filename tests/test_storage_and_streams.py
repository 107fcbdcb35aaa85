"""Lake layout and day rewrites, run publishing, typed loading and stream restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duck
from welldeck.plans import streams
from welldeck.sources.raw import SchemaMismatch, read_raw, read_raw_path
from welldeck.sources.concurrency import run_together
from welldeck.sources.store import RunStore, create_views
from welldeck.streaming import telemetry as st


def test_typed_load_turns_nan_into_null(spark):
    t = read_raw(spark, data_dir("odd"), "telemetry")
    assert t.schema["ts"].dataType.typeName() == "timestamp_ntz"
    assert t.where(F.isnan("flow_rate_tpd")).count() == 0


def test_typed_load_rejects_a_file_with_other_columns(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.range(3).withColumnRenamed("id", "well_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw_path(spark, path, "wells")


def test_publishers_at_once_both_succeed_and_snapshots_stay(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    first = store.publish({"a": spark.range(1), "b": spark.range(1)})
    run_together(lambda n: store.publish({f"t{n}": spark.range(n)}), [2, 3, 4, 5])
    store.publish({"a": spark.range(9)})
    last = store.snapshot()
    assert last.number == 6 and [last.read(f"t{n}").count() for n in (2, 3, 4, 5)] == [2, 3, 4, 5]
    assert last.read("a").count() == 9 and last.read("b").count() == 1
    assert first.read("a").count() == 1  # a reader that keeps its snapshot sees no later publish


def test_uncommitted_runs_are_never_read(spark, tmp_path):
    root = str(tmp_path / "marts")
    store = RunStore(spark, root)
    store.publish({"a": spark.range(3), "b": spark.range(4)})
    # A later publish that stopped before its commit.
    spark.range(10).write.parquet(f"{root}/data/stopped/a")
    assert store.read("a").count() == 3 and store.read("b").count() == 4
    store.publish({"a": spark.range(5), "b": spark.range(6)})
    assert store.read("a").count() == 5 and store.read("b").count() == 6


def test_one_commit_switches_all_names(spark, tmp_path):
    marts, runs = RunStore(spark, f"{tmp_path}/marts"), RunStore(spark, f"{tmp_path}/refreshes")
    schema = f"views_{tmp_path.name[-8:].replace('-', '_')}".lower()
    both = f"SELECT (SELECT count(*) FROM {schema}.a) AS a, (SELECT count(*) FROM {schema}.b) AS b"
    runs.commit(marts.publish({"a": spark.range(1), "b": spark.range(2)}).tables)
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(50).write.saveAsTable(f"{schema}.a")  # a table of someone else's holds the name
    create_views(runs.snapshot(), f"{runs.root}/commits", schema)
    assert tuple(spark.sql(both).first()) == (1, 2) and spark.table(f"{schema}.b").columns == ["id"]
    kept = [t.name for t in spark.catalog.listTables(schema) if t.name.startswith("a_")]
    assert len(kept) == 1 and spark.table(f"{schema}.{kept[0]}").count() == 50
    newer = marts.publish({"a": spark.range(3)})
    newer = marts.publish({"b": spark.range(4)})
    assert tuple(spark.sql(both).first()) == (1, 2)  # published, but not yet as a complete refresh
    runs.commit(newer.tables)
    assert tuple(spark.sql(both).first()) == (3, 4)


def _landing(spark, source, folder, parts=4):
    t = spark.read.parquet(f"{source}/telemetry.parquet")
    bounds = t.selectExpr("min(id) lo", "max(id) hi").first()
    step = (bounds.hi - bounds.lo) // parts + 1
    for i in range(parts):
        lo = bounds.lo + i * step
        (t.where((F.col("id") >= lo) & (F.col("id") < lo + step)).coalesce(1)
         .write.parquet(f"{folder}/batch{i}"))
    return folder


def _move_files(src_dir, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src_dir, name), os.path.join(dst_dir, os.path.basename(src_dir) + name))


def test_daily_stream_survives_a_restart(spark, tmp_path):
    source = data_dir("sf0.001")
    staged = _landing(spark, source, str(tmp_path / "staged"))
    inbox = str(tmp_path / "inbox")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _move_files(f"{staged}/batch0", inbox)
    _move_files(f"{staged}/batch1", inbox)
    st.daily_stats_stream(spark, inbox, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _move_files(f"{staged}/batch2", inbox)
    _move_files(f"{staged}/batch3", inbox)
    st.daily_stats_stream(spark, inbox, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(st.current_daily_stats(spark, out).collect(),
                     duck(source, streams.STREAM_TELEMETRY_DAILY_SQL))


def test_lake_ingest_stream_writes_each_row_once_across_restarts(spark, tmp_path):
    source = data_dir("sf0.001")
    staged = _landing(spark, source, str(tmp_path / "staged"))
    inbox = str(tmp_path / "inbox")
    table, ckpt = str(tmp_path / "lake/raw/telemetry"), str(tmp_path / "ckpt")
    _move_files(f"{staged}/batch0", inbox)
    st.lake_ingest_stream(spark, inbox, table, ckpt).awaitTermination()
    st.lake_ingest_stream(spark, inbox, table, ckpt).awaitTermination()
    for i in (1, 2, 3):
        _move_files(f"{staged}/batch{i}", inbox)
    st.lake_ingest_stream(spark, inbox, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(st.lake_day_counts(spark, table).collect(),
                     duck(source, streams.STREAM_LAKE_INGEST_SQL))
    assert spark.read.parquet(table).count() == duck(source, "SELECT count(*) FROM telemetry")[0][0]


def test_hours_between_keeps_fractions(spark):
    from welldeck.functions.columns import hours_between
    df = spark.createDataFrame([(datetime(2025, 1, 1, 0, 0), datetime(2025, 1, 1, 1, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between("a", "b").alias("h")).first().h == 1.5


def test_quarantine_places_every_row_exactly_once(spark, tmp_path):
    from welldeck.plans import quality
    from welldeck.sources.schemas import RAW_TABLES, key_column
    source = data_dir("odd")
    reasons = quality.quarantine_invalid_rows(spark, source, str(tmp_path)).collect()
    runs = RunStore(spark, str(tmp_path / "quarantine"))
    for table in RAW_TABLES:
        written = runs.read(table)
        source_rows = read_raw(spark, source, table).count()
        assert written.count() == source_rows
        flagged = {r.row_key for r in reasons if r.table_name == table}
        quarantined = {str(r[0]) for r in written.where("row_state = 'quarantined'")
                       .select(key_column(table)).collect()}
        assert flagged == quarantined
