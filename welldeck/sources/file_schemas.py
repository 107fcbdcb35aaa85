"""The schema of every file of a Parquet dataset, checked once.

A dataset's own schema is that of one file only, so a drifted file would stop or falsify a
later job. Executors read the footers of all files that have not been checked yet, in one job;
the files found good are noted in the shared folder by path, size and time of change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from welldeck.session import default_store, ship_package
from welldeck.sources.schemas import RAW_SCHEMAS

# Widenings accepted between a file's type and the declared type.
COMPATIBLE = {
    (T.IntegerType, T.LongType), (T.ShortType, T.LongType), (T.ShortType, T.IntegerType),
    (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType), (T.CharType, T.StringType),
    (T.VarcharType, T.StringType),
}
FILES_A_TASK = 200
SHOWN = 10
FILES = "path string, modificationTime timestamp, length long"
UNREACHABLE = "unreachable"


def schema_problems(found: dict[str, T.DataType], table: str) -> list[str]:
    """missing:<column>, type:<column> and unexpected:<column> of a file against ``table``'s declared schema, sorted."""
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    problems = [f"missing:{c}" for c in declared if c not in found] + [f"unexpected:{c}" for c in found if c not in declared]
    for c, dtype in declared.items():
        if c in found and found[c] != dtype and (type(found[c]), type(dtype)) not in COMPATIBLE:
            problems.append(f"type:{c}")
    return sorted(problems)


def _spark_type(dtype: pa.DataType) -> T.DataType:
    try:
        return from_arrow_type(dtype, prefer_timestamp_ntz=True)
    except Exception:  # a type that Spark has no match for fits no declared column
        return T.NullType()


def _read_footers(table: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems = []
            for path in batch.column("path").to_pylist():
                try:
                    store, name = pyarrow.fs.FileSystem.from_uri(path.removeprefix("file:"))
                except (pa.ArrowException, OSError, ValueError):
                    problems.append(UNREACHABLE)
                    continue
                with store.open_input_file(name) as file:
                    schema = pyarrow.parquet.read_schema(file)
                problems.append(",".join(schema_problems({f.name: _spark_type(f.type) for f in schema}, table)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(problems, pa.string())],
                                             [*batch.schema.names, "problems"])
    return run


def _read_by_spark(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """The same for files in a store that only Spark's readers open; there the footers come through the driver."""
    def problems(path: str) -> str:
        return ",".join(schema_problems({f.name: f.dataType for f in spark.read.parquet(path).schema.fields}, table))

    rows = files.select("path", "modificationTime", "length").collect()
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda r: (*r, problems(r["path"])), rows))
    return spark.createDataFrame(found, f"{FILES}, problems string")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, time of change and size of every Parquet file below ``path``; no content is read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return listed.select("path", "modificationTime", "length").where(~F.col("path").rlike("/[_.][^/]*$"))


def file_problems(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every file of the dataset at ``path`` not found good before: path, modificationTime, length, problems.

    problems is empty for a good file, which is noted and left out next time.
    """
    noted = f"{default_store(spark)}/schemas/{table}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    files = list_files(spark, path)
    try:
        files = files.join(spark.read.schema(FILES).parquet(noted), ["path", "modificationTime", "length"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    ship_package(spark)
    files = files.checkpoint()
    tasks = -(-files.count() // FILES_A_TASK) or 1
    checked = files.repartition(tasks).mapInArrow(_read_footers(table), f"{FILES}, problems string").checkpoint()
    unreachable = checked.where(F.col("problems") == UNREACHABLE)
    if unreachable.limit(1).count():
        checked = checked.where(F.col("problems") != UNREACHABLE).union(_read_by_spark(spark, unreachable, table)).checkpoint()
    checked.where("problems = ''").drop("problems").coalesce(1).write.mode("append").parquet(noted)
    return checked
