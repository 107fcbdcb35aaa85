"""Keeping the daily production mart up to date without rebuilding it.

Production rows and one summary row per day are stored by day. New rows shift the mean and
standard deviation that decide which rows are outliers, so days without new rows can change
too. A summary tells without a look at the day's rows whether it does: it holds the lowest and
highest kept oil value and the nearest dropped ones on either side. Only days with new rows and
days where one of these four changes sides are read again.

A summary names the folder of the rows it was made from. After a stop between the two tables,
the next refresh finds the days whose names differ and finishes them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welldeck.operators.cleaning import fill_constant, zscore_keep
from welldeck.plans.common import store_root
from welldeck.sources.day_tables import NO_DAY, DayTable
from welldeck.sources.raw import RawTables
from welldeck.sources.schemas import RAW_SCHEMAS

OUTLIER_Z = 3.0
SUMMARY = T.StructType([T.StructField(name, kind) for name, kind in {
    "prod_date": T.DateType(), "source": T.StringType(), "rows": T.LongType(), "mean": T.DoubleType(),
    "squares": T.DoubleType(), "kept": T.LongType(), "kept_ids": T.DecimalType(38, 0), "lowest": T.DoubleType(),
    "highest": T.DoubleType(), "dropped_below": T.DoubleType(), "dropped_above": T.DoubleType(),
    "total_oil_tons": T.DoubleType(), "total_water_tons": T.DoubleType()}.items()])


def production_tables(spark: SparkSession, store: str) -> tuple[DayTable, DayTable]:
    """The stored production rows and the summaries of their days."""
    return (DayTable(spark, f"{store}/tables/production_rows", RAW_SCHEMAS["production"], "prod_date"),
            DayTable(spark, f"{store}/tables/production_days", SUMMARY, "prod_date"))


def add_new_rows(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored rows and those of the feed whose id is not stored yet."""
    return stored.unionByName(feed.join(stored.select("id"), "id", "left_anti"))


def combined_mean_and_sd(days: DataFrame) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation over all rows of the days, from each day's own moments."""
    total = days.agg(F.sum("rows").alias("n"), F.sum(F.col("mean") * F.col("rows")).alias("oil")).first()
    if not total["n"]:
        return None, None
    mean = total["oil"] / total["n"]
    apart = F.col("mean") - F.lit(mean)
    squares = days.agg(F.sum(F.col("squares") + F.col("rows") * apart * apart).alias("s")).first()["s"]
    return mean, math.sqrt(squares / (total["n"] - 1)) if total["n"] > 1 else None


def summarise_days(rows: DataFrame, mean: float | None, sd: float | None) -> DataFrame:
    """One row per day of cleaned production with what the mart and later refreshes need of it."""
    oil, keep = F.col("oil_tons"), F.col("_keep")
    kept = lambda column: F.when(keep, column)
    return (rows.withColumn("_keep", zscore_keep("oil_tons", mean, sd, OUTLIER_Z)).groupBy("prod_date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(oil).alias("mean"),
        (F.var_pop(oil) * F.count(F.lit(1))).alias("squares"),
        F.count_if(keep).alias("kept"),
        F.sum(kept(F.xxhash64("id").cast("decimal(20,0)"))).cast("decimal(38,0)").alias("kept_ids"),
        F.min(kept(oil)).alias("lowest"), F.max(kept(oil)).alias("highest"),
        F.max(F.when(~keep & (oil < F.lit(mean)), oil)).alias("dropped_below"),
        F.min(F.when(~keep & (oil > F.lit(mean)), oil)).alias("dropped_above"),
        F.sum(kept(oil)).alias("total_oil_tons"), F.sum(kept(F.col("water_tons"))).alias("total_water_tons")))


def _moved(mean: float | None, sd: float | None) -> Column:
    """Does the mart keep other rows of a day now than its summary says?"""
    def kept(name: str) -> Column:
        return zscore_keep(name, mean, sd, OUTLIER_Z)

    lost = [F.col(c).isNotNull() & ~kept(c) for c in ("lowest", "highest")]
    regained = [F.col(c).isNotNull() & kept(c) for c in ("dropped_below", "dropped_above")]
    return reduce(Column.__or__, lost + regained)


def stored_mart(spark: SparkSession, store: str) -> DataFrame:
    """The production mart as last refreshed."""
    return production_tables(spark, store)[1].read().where("kept > 0").select(
        "prod_date", "total_oil_tons", "total_water_tons")


def refresh_production(feed: DataFrame, store: str) -> DataFrame:
    """Take the new rows of ``feed`` into the stored production mart and return the days that changed.

    New are rows whose id is not stored for their day. A day has changed if the mart keeps other
    rows of it than before: prod_date, the totals before (NULL if the mart lacked the day) and
    after (NULL if it now does). The mart then equals one built from all rows, whether they came
    at once or in portions.
    """
    spark = feed.sparkSession
    rows, summaries = production_tables(spark, store)
    current = rows.merge(feed, add_new_rows)
    before = summaries.latest()
    name = F.coalesce(F.date_format("prod_date", "yyyy-MM-dd"), F.lit(NO_DAY))
    made_from = {r["day"]: r["source"] for r in summaries.read(before).select(name.alias("day"), "source").collect()}
    renewed = [day for day, folder in current.folders.items() if made_from.get(day) != folder]

    def cleaned(days: list[str]) -> DataFrame:
        return fill_constant(rows.read(current, days), {"oil_tons": 0.0, "water_tons": 0.0})

    old = summaries.read(before).where(~name.isin(renewed))
    fresh = summarise_days(cleaned(renewed), None, None).checkpoint()
    mean, sd = combined_mean_and_sd(old.select("rows", "mean", "squares").union(fresh.select("rows", "mean", "squares")))
    moved = [r["day"] for r in old.where(_moved(mean, sd)).select(name.alias("day")).collect()]
    affected = sorted({*renewed, *moved})
    if not affected:
        return _changes(summaries.read(before, []), summaries.read(before, []))
    source = F.create_map(*[F.lit(x) for day in affected for x in (day, current.folders[day])])
    new = summarise_days(cleaned(affected), mean, sd).withColumn("source", source[name])
    after = summaries.merge(new, lambda stored, given: given)
    return _changes(summaries.read(before, affected), summaries.read(after, affected))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = []
    for df, when in ((before, "before"), (after, "after")):
        sides.append(df.select(F.col("prod_date").alias(f"day_{when}"), F.struct("kept", "kept_ids").alias(f"rows_{when}"),
                               F.col("total_oil_tons").alias(f"oil_{when}"), F.col("total_water_tons").alias(f"water_{when}")))
    none = F.struct(F.lit(0).cast("long").alias("kept"), F.lit(None).cast("decimal(38,0)").alias("kept_ids"))
    same = F.coalesce("rows_before", none).eqNullSafe(F.coalesce("rows_after", none))
    return (sides[1].join(sides[0], F.col("day_after").eqNullSafe(F.col("day_before")), "left").where(~same)
            .select(F.col("day_after").alias("prod_date"), "oil_before", "water_before", "oil_after", "water_after"))


def mart_production_refresh(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored production mart up to date with the production feed; the days that changed."""
    return refresh_production(RawTables(spark, source_dir).production, store_root(spark, store, source_dir))
