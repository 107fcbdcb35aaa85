"""Publishing tables together, and reading them as one snapshot.

Spark has no multi-table transaction, so a publish first writes its tables into a
folder of its own and then adds one numbered commit, ``<root>/commits/NNNNNNNN.json``,
that lists where every current table of the store lies, its own and the earlier ones.
Readers take the newest commit, so they see all tables of a publish or none of them, and
a reader that keeps its snapshot is not touched by later publishes. A commit number can be
taken only once: of two publishers at the same time, the later one takes the next number
and builds on the other's list. Tables of a publish that stopped are in no list.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from welldeck.sources import files
from welldeck.sources.concurrency import run_together

RUN = "_run"    # partition that holds one publish of a table


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class Snapshot:
    """The tables of one commit: for each name its path and number of rows."""
    spark: SparkSession
    number: int
    tables: dict[str, dict]

    def path(self, name: str) -> str:
        if name not in self.tables:
            raise FileNotFoundError(f"no table {name} has been published")
        return self.tables[name]["path"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def rows(self, name: str) -> int:
        return self.tables[name]["rows"]


def create_views(snapshot: Snapshot, commits: str, schema: str) -> None:
    """Make the tables of a snapshot readable by name, as views that follow the newest commit.

    ``commits`` is the folder the snapshot was committed to. Every view looks up there which run
    of its table is current, so one new commit switches all names in one step, and a query over
    several of them sees one run. A table that holds one of the names is renamed, not dropped.
    """
    spark = snapshot.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in snapshot.tables:
        snapshot.read(name)  # a name stays as it is if its new table cannot be read
        runs = snapshot.path(name).rsplit("/", 1)[0]
        current = f"SELECT max_by(split({name}.path, '/{RUN}=')[1], _metadata.file_name) FROM json.`{commits}`"
        full = f"{schema}.{name}"
        if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
            spark.sql(f"ALTER TABLE {full} RENAME TO {full}_{uuid.uuid4().hex[:8]}")
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * EXCEPT ({RUN}) FROM parquet.`{runs}` WHERE {RUN} = ({current})")


class RunStore:
    """Tables published together, in numbered commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """The newest commit; a store without one has no tables."""
        names = [n for n in files.list_names(self.spark, f"{self.root}/commits", dirs_only=False)
                 if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return Snapshot(self.spark, 0, {})
        return Snapshot(self.spark, int(max(names)[:-5]),
                        json.loads(files.read_text(self.spark, f"{self.root}/commits/{max(names)}")))

    def commit(self, tables: dict[str, dict]) -> Snapshot:
        """Make written ``tables`` (path and rows by name) current; other tables stay as they are."""
        while True:
            last = self.snapshot()
            new = Snapshot(self.spark, last.number + 1, last.tables | tables)
            if files.create_text(self.spark, f"{self.root}/commits/{new.number:08d}.json",
                                 json.dumps(new.tables, sort_keys=True)):
                return new

    def publish(self, frames: dict[str, DataFrame], partition_by: list[str] | None = None) -> Snapshot:
        """Write all ``frames`` (concurrently), then commit them together."""
        run = f"{RUN}=r{uuid.uuid4().hex}"  # opens with a letter, so that a run never reads as a number
        paths = {name: f"{self.root}/data/{name}/{run}" for name in frames}
        written = run_together(lambda name: write_counted(frames[name], paths[name], partition_by=partition_by), paths)
        return self.commit({name: {"path": path, "rows": rows} for (name, path), rows in zip(paths.items(), written)})

    def read(self, name: str) -> DataFrame:
        """The table ``name`` as last published."""
        return self.snapshot().read(name)


def publish_one(spark: SparkSession, store_root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one mart by itself and return it read back from the store."""
    return RunStore(spark, f"{store_root}/marts").publish({name: df}).read(name)


def read_or_publish(spark: SparkSession, store_root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The published mart ``name``; built and published first where there is none yet."""
    try:
        return RunStore(spark, f"{store_root}/marts").read(name)
    except FileNotFoundError:
        return publish_one(spark, store_root, name, build())
