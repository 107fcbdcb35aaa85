"""Tables stored by day and changed by merging feeds into them.

A numbered commit, ``<root>/commits/NNNNNNNN.json``, lists the folder of every day. A merge
reads and rewrites only the days its feed holds rows for, into folders of its own, and its
commit builds on the one it has read. If another merge has taken that number, the commit is
refused: where that merge touched the same days, they are merged again on its result, so
neither feed is lost. Readers take the newest commit and never see half a merge.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welldeck.operators.digests import changed_days
from welldeck.session import shared_dir
from welldeck.sources import files

NO_DAY = "__HIVE_DEFAULT_PARTITION__"
FOLDER = "_day"


@dataclass(frozen=True)
class DayCommit:
    """The folders of all days at one commit, by day."""
    number: int
    folders: dict[str, str]


class DayTable:
    """A table with the given schema, stored by the calendar day of ``date_col`` under ``root``.

    Without a ``date_col`` the whole table counts as one day.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, date_col: str | None):
        self.spark, self.root, self.schema, self.date_col = spark, root.rstrip("/"), schema, date_col

    def latest(self) -> DayCommit:
        names = [n for n in files.list_names(self.spark, f"{self.root}/commits", dirs_only=False)
                 if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return DayCommit(0, {})
        return DayCommit(int(max(names)[:-5]), json.loads(files.read_text(self.spark, f"{self.root}/commits/{max(names)}")))

    def read(self, commit: DayCommit | None = None, days: list[str] | None = None) -> DataFrame:
        """The rows at ``commit`` (the newest by default), of all days or the given ones."""
        folders = (commit or self.latest()).folders
        paths = sorted(folders[d] for d in (folders if days is None else days) if d in folders)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, feed: DataFrame, resolve: Callable[[DataFrame, DataFrame], DataFrame],
              resolved: bool = False) -> DayCommit:
        """Store what ``resolve`` makes of the stored rows and those of ``feed``, on the days of ``feed``.

        ``resolve`` decides within a day. Days that it does not change keep their files. A feed that
        is ``resolved`` in itself, and stored, is taken as it is where none of its days has rows yet.
        """
        shared_dir(self.spark)
        day = F.date_format(self.date_col, "yyyy-MM-dd") if self.date_col else F.lit(None).cast("string")
        feed = feed.select(*self.schema.fieldNames())
        held = [r["day"] or NO_DAY for r in feed.select(day.alias("day")).distinct().collect()]
        base = self.latest()
        while True:
            if resolved and not any(d in base.folders for d in held):
                new, changed = feed, held
            else:
                old = self.read(base, held)
                new = resolve(old, feed).select(*self.schema.fieldNames()).checkpoint()
                changed = [r["day"] for r in changed_days(old, new, day).collect()]
            if not changed:
                return base
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            (new.withColumn(FOLDER, day).where(F.coalesce(FOLDER, F.lit(NO_DAY)).isin([d or NO_DAY for d in changed]))
             .hint("rebalance", FOLDER).write.partitionBy(FOLDER).parquet(folder))
            written = {d or NO_DAY: f"{folder}/{FOLDER}={d or NO_DAY}" for d in changed}
            while True:
                commit = DayCommit(base.number + 1, base.folders | written)
                if files.create_text(self.spark, f"{self.root}/commits/{commit.number:08d}.json",
                                     json.dumps(commit.folders, sort_keys=True)):
                    return commit
                read, base = base, self.latest()
                if any(base.folders.get(d) != read.folders.get(d) for d in held):
                    break  # another merge has changed these days: merge into its result
