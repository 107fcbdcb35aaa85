"""Table rules the source database enforced, checked as jobs over files.

Each check is one aggregation or anti-join per table; results from all tables
are unioned into one narrow report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welldeck.functions.columns import prefixed_id
from welldeck.operators.joins import sized_broadcast
from welldeck.sources.schemas import (DEFAULTS, MAX_LENGTHS, RAW_SCHEMAS, REQUIRED, UNIQUE_KEYS,
                                      key_column)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return F.col(col).cast("string")


def _missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_keys(table: str) -> list[list[str]]:
    return [[key_column(table)]] + UNIQUE_KEYS.get(table, [])


def audit_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; a key with a NULL part never repeats."""
    full = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(full).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    F.concat_ws("|", *[_as_text(df, k) for k in keys]).alias("key_value"),
                    "occurrences"))


def audit_references(child: DataFrame, table: str, wells: DataFrame) -> DataFrame:
    """Rows whose non-NULL well_id names no well, counted per table and well_id.

    Rows are counted before the join, so a well with many rows joins as one.
    """
    known = sized_broadcast(wells.select("well_id").distinct())
    return (child.where(F.col("well_id").isNotNull())
            .groupBy("well_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "well_id", "left_anti")
            .select(F.lit(table).alias("table_name"), "well_id", "rows"))


def audit_pump_wells(child: DataFrame, table: str, wells: DataFrame) -> DataFrame:
    """Rows whose well_id is NULL or does not fit their pump_id, counted, with the well the pump id names.

    A pump is called ``P-<well_id>``, and a well's second one ``P-<well_id>-B``. Where a pump
    id can be read both ways, it names the well whose first pump it is.
    """
    first = prefixed_id("P-", "well_id")
    second = F.concat(first, F.lit("-B"))
    fits = F.coalesce(F.col("pump_id").isin(first, second), F.lit(False))
    wrong = child.where(~fits).groupBy("pump_id", "well_id").agg(F.count(F.lit(1)).alias("rows"))
    named = (wells.where(F.col("well_id").isNotNull())
             .select("well_id", F.posexplode(F.array(first, second)).alias("place", "pump_id"))
             .groupBy("pump_id").agg(F.min_by("well_id", "place").alias("named_well")))
    return (wrong.join(sized_broadcast(named), "pump_id", "left")
            .select(F.lit(table).alias("table_name"), "pump_id", "well_id", "named_well", "rows"))


def audited_columns(table: str) -> list[str]:
    return [c for c in RAW_SCHEMAS[table].fieldNames()
            if c in REQUIRED[table] or c in MAX_LENGTHS]


def audit_columns(df: DataFrame, table: str) -> DataFrame:
    """Per required or length-limited column: missing values and over-length strings."""
    cols = audited_columns(table)
    aggs = []
    for c in cols:
        aggs.append((F.count_if(_missing(df, c)) if c in REQUIRED[table]
                     else F.lit(None).cast("long")).alias(f"{c}__null"))
        aggs.append((F.count_if(F.char_length(c) > MAX_LENGTHS[c]) if c in MAX_LENGTHS
                     else F.lit(None).cast("long")).alias(f"{c}__long"))
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                      F.col(f"{c}__long").alias("over_length")) for c in cols]
    return (row.select(F.explode(F.array(*pairs)).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.column_name",
                    F.col("r.null_count").cast("long").alias("null_count"),
                    F.col("r.over_length").cast("long").alias("over_length")))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add columns a feed omitted with the schema's default; present columns are kept as they are."""
    schema = RAW_SCHEMAS[table]
    missing = {c: F.lit(v).cast(schema[c].dataType)
               for c, v in DEFAULTS.get(table, {}).items() if c not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.select(*[c for c in schema.fieldNames() if c in out.columns])


def known_wells(wells: DataFrame) -> DataFrame:
    """Distinct well ids of the register as ``_known``, marked for broadcast when small enough."""
    return sized_broadcast(wells.select(F.col("well_id").alias("_known")).distinct())


def rule_violations(df: DataFrame, table: str, wells: DataFrame | None, unique_keys: bool = True) -> DataFrame:
    """``df`` with a ``reasons`` array: every source-schema rule the row breaks (empty if none).

    ``wells`` is the register, or the output of ``known_wells`` to share one checked broadcast.
    Without ``unique_keys``, repeated keys are no reason.
    """
    key = key_column(table)
    checks: list[Column] = []
    for c in REQUIRED[table]:
        checks.append(F.when(_missing(df, c), F.lit(f"null:{c}")))
    for c in RAW_SCHEMAS[table].fieldNames():
        if c in MAX_LENGTHS:
            checks.append(F.when(F.char_length(c) > MAX_LENGTHS[c], F.lit(f"too_long:{c}")))
    staged = df
    if wells is not None and "well_id" in df.columns and table != "wells":
        known = wells if wells.columns == ["_known"] else known_wells(wells)
        staged = staged.join(known, staged["well_id"] == known["_known"], "left")
        checks.append(F.when(F.col("well_id").isNotNull() & F.col("_known").isNull(),
                             F.lit("unknown_well")))
    for i, keys in enumerate(UNIQUE_KEYS.get(table, []) if unique_keys else []):
        # The smallest id per complete key, from a partially aggregated grouping,
        # so a key held by many rows is reduced before its shuffle.
        full = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        first_col = f"_first{i}"
        firsts = (df.where(full).groupBy(*keys).agg(F.min(key).alias(first_col))
                  .select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], first_col))
        on = reduce(lambda a, b: a & b, [staged[k] == firsts[f"_k{i}_{k}"] for k in keys])
        staged = staged.join(firsts, on, "left")
        checks.append(F.when(F.col(first_col).isNotNull() & (F.col(key) != F.col(first_col)),
                             F.lit(f"duplicate:{','.join(keys)}")))
    out = staged.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return out.select(*df.columns, "reasons")
