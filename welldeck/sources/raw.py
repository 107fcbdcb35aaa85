"""Typed loading of raw tables.

A raw feed folder holds one Parquet dataset per table (``<folder>/<table>.parquet``);
a lake table folder (``<lake>/raw/<table>``) works the same way through
``read_raw_path``. Loading checks the file's columns against the declared schema,
casts to the declared types and turns float NaN into NULL, so every later job sees
one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welldeck.sources.file_schemas import SHOWN, file_problems, schema_problems
from welldeck.sources.schemas import RAW_SCHEMAS

class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema of its table."""


def check_schema(found: T.StructType, table: str) -> None:
    problems = schema_problems({f.name: f.dataType for f in found.fields}, table)
    if problems:
        raise SchemaMismatch(f"{table}: columns do not match the declared schema ({', '.join(problems)})")


def check_files(df: DataFrame, path: str, table: str) -> None:
    """Check every file of a Parquet dataset that has not been checked before."""
    if len(df.inputFiles()) > 1:
        bad = file_problems(df.sparkSession, path, table).where("problems <> ''").orderBy("path").limit(SHOWN).collect()
        if bad:
            raise SchemaMismatch(f"{table}: columns do not match the declared schema in "
                                 + "; ".join(f"{r['path']} ({r['problems']})" for r in bad))


def to_declared(df: DataFrame, table: str, nan_to_null: bool = True) -> DataFrame:
    """Cast to the declared schema, in declared column order, NaN turned into NULL unless kept."""
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        if nan_to_null and isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_typed(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against ``table``'s declared schema and return it typed, NaN as NULL."""
    check_schema(df.schema, table)
    return to_declared(df, table)


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's Parquet dataset at ``path`` under its declared schema."""
    df = spark.read.parquet(path)
    check_schema(df.schema, table)
    check_files(df, path, table)
    return load_typed(df, table)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read raw ``table`` from a feed folder under its declared schema."""
    return read_raw_path(spark, raw_path(source_dir, table), table)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Raw ``table`` checked against and cast to its declared schema, values as stored (NaN kept)."""
    path = raw_path(source_dir, table)
    df = spark.read.parquet(path)
    check_schema(df.schema, table)
    check_files(df, path, table)
    return to_declared(df, table, nan_to_null=False)


class RawTables:
    """The seven raw tables of one feed folder, each read once per instance.

    Jobs that build several outputs take their inputs from one instance, so all
    outputs see the same files.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.source_dir, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table in RAW_SCHEMAS:
            return self[table]
        raise AttributeError(table)

    def register_views(self) -> None:
        """Expose every raw table as a temporary view under its own name."""
        for table in RAW_SCHEMAS:
            self[table].createOrReplaceTempView(table)


def read_jdbc(spark: SparkSession, url: str, table: str, dbtable: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read raw ``table`` from a database over JDBC under its declared schema.

    With ``partition_column`` (a numeric key such as ``id``) and its bounds, the
    read is split into ``num_partitions`` range queries that executors run in
    parallel. Timestamps without zone are read as zoneless timestamps.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", dbtable or f"raw.{table}")
              .option("preferTimestampNTZ", "true"))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return load_typed(df.toDF(*[c.lower() for c in df.columns]), table)
