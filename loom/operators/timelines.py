"""Joins and minima along an order within a key, spread over ranges of it.

A plain window over a key sorts all of the key's rows in one task.  Here the
order (a time, a sequence number) is cut into ranges.  Rows meet only within
their range; what earlier or later ranges contribute is one row each.  A key
with a large share of all rows is thus handled by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.calendar import MICROS_PER_DAY
from loom.operators.relational import latest_by


def range_number(position: Column, width: int) -> Column:
    """Which range of ``width`` a whole number lies in."""
    return F.floor((position - F.pmod(position, F.lit(width))) / F.lit(width) + F.lit(0.5)).cast("bigint")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, time: str, tie: str, values: dict[str, str],
               range_days: int = 30) -> DataFrame:
    """Add to every fact the version of its ``key`` that was valid at its ``time``.

    Both tables have the columns ``key`` and ``time`` (a timestamp); a version is
    valid from its own time, inclusive, until the key's next later one.  Of
    versions with the same time the one with the greatest ``tie`` counts.
    ``values`` names the version's columns and what to call them.  Facts without
    a version that early, or without key or time, keep nulls; no fact is lost or
    repeated."""
    width = range_days * MICROS_PER_DAY
    moment, part = F.unix_micros(time), range_number(F.unix_micros(time), width)
    last = facts.agg(F.max(part)).first()[0] or 0
    known = latest_by(versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()), [key, time], [tie], list(values))
    known = known.select(F.col(key).alias("_key"), part.alias("_range"), moment.alias("_from"), F.lit(1).alias("_own"),
                         F.struct(*[F.col(c).alias(name) for c, name in values.items()]).alias("_version"))

    # The last version of a range also holds in the ranges up to the key's next one.
    latest = known.groupBy("_key", "_range").agg(F.max_by("_version", "_from").alias("_version"))
    following = F.lead("_range").over(Window.partitionBy("_key").orderBy("_range"))
    carried = latest.withColumn("_upto", F.least(F.coalesce(following, F.lit(last)), F.lit(last))) \
        .where(F.col("_range") < F.col("_upto")) \
        .select("_key", F.explode(F.sequence(F.col("_range") + 1, F.col("_upto"))).alias("_range"), "_version")
    carried = carried.select("_key", "_range", (F.col("_range") * width).alias("_from"), F.lit(0).alias("_own"), "_version")
    until = F.lead("_from").over(Window.partitionBy("_key", "_range").orderBy("_from", "_own"))
    valid = known.unionByName(carried).withColumn("_until", until).drop("_own")

    at = facts.withColumn("_at", moment).withColumn("_part", part)
    met = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_range")) & (F.col("_at") >= F.col("_from")) \
        & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    return at.join(valid, met, "left").select(*facts.columns, "_version.*")


def least_at_or_after(df: DataFrame, keys: Sequence[str], position: str, value: Column, name: str,
                      width: int = 1000) -> DataFrame:
    """Add ``name``: the least ``value`` among the rows of the same ``keys``
    whose ``position``, a whole number, is not smaller.  Null values don't count."""
    own = df.withColumn("_value", value).withColumn("_range", range_number(F.col(position), width))
    later = own.groupBy(*keys, "_range").agg(F.min("_value").alias("_least"))
    after = Window.partitionBy(*keys).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    later = later.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"),
                         F.min("_least").over(after).alias("_later"))
    same = F.col("_range") == F.col("_r")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_range").orderBy(F.desc(position)) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return own.withColumn("_within", F.min("_value").over(within)).join(later, same, "left") \
        .select(*df.columns, F.least("_within", "_later").alias(name))
