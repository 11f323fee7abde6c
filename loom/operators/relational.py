"""Relational building blocks of the join and count jobs.

Each operator is a ``DataFrame -> DataFrame`` function over named columns.
Aggregations are algebraic (count, sum, min/max of a struct) and latest-row
selections use a ranked window that Spark limits per key before the shuffle,
so partial results cross the shuffle and a hot key never reaches one task as
raw rows.  Joins are left to Catalyst and adaptive execution, except
the small lookup join, which is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest lookup that is shipped whole to every task, in rows and in estimated
# bytes.  A lookup above either bound is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class MissingLookupKeyError(ValueError):
    """Raised when a row names a positive lookup id that the lookup lacks."""


# ---------------------------------------------------------------- projections


def default_missing_key(df: DataFrame, col: str, default: int = 0, alias: str | None = None) -> DataFrame:
    """Replace a null foreign key by ``default`` (the join jobs use 0 for "none")."""
    return df.withColumn(alias or col, F.coalesce(F.col(col), F.lit(default)).cast("bigint"))


def having_positive_qty(totals: DataFrame, col: str = "total_qty") -> DataFrame:
    """Keep groups whose *summed* quantity is above zero (a HAVING, not a WHERE)."""
    return totals.where(F.col(col) > 0)


# --------------------------------------------------------------- aggregations


def count_by_key(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str = "product_id", qty: str = "order_qty",
               amount: str = "line_total") -> DataFrame:
    """Summed quantity (64-bit) and amount (double; null when every amount is
    null) per key, in one pass."""
    return df.groupBy(key).agg(
        F.sum(qty).cast("bigint").alias("total_qty"),
        F.sum(amount).cast("double").alias("total_amount"),
    )


def count_rows(df: DataFrame, name: str = "input_words") -> DataFrame:
    """A one-row count of all rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def lookup_last_wins(df: DataFrame, key: str, values: Sequence[str], pos: str) -> DataFrame:
    """One row per key: the values of the row with the greatest ``pos`` (the
    later line of a lookup file overrides an earlier one)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(pos))
    return df.groupBy(key).agg(latest.alias("_v")).select(key, *[F.col("_v")[v].alias(v) for v in values])


def first_match(dimension: DataFrame, key: str, attrs: Sequence[str], count_name: str = "n_matches") -> DataFrame:
    """Per key: the number of dimension rows and the attributes of the row that
    sorts first by ``attrs`` (binary string order, nulls first).  Uses only
    algebraic aggregates, so duplicates never fan out and nothing is collected."""
    first = F.min(F.struct(*[F.col(a) for a in attrs]))
    return dimension.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name), first.alias("_first")
    ).select(key, count_name, *[F.col("_first")[a].alias(a) for a in attrs])


def collect_matches(dimension: DataFrame, key: str = "product_id",
                    attrs: Sequence[str] = ("product_name", "product_number"),
                    sort_attrs: Sequence[str] | None = None) -> DataFrame:
    """Per key: ``n_matches`` and ``matches``, every dimension row with that key
    as a struct of ``attrs``, sorted by ``sort_attrs`` (default ``attrs``) in
    binary order with repeats kept.  The array is the output itself, so its
    size is that of the key's duplicate group."""
    sort_attrs = list(sort_attrs or attrs)
    ordered = sort_attrs + [a for a in attrs if a not in sort_attrs]
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(a) for a in ordered])))
    reshaped = F.transform(entries, lambda e: F.struct(*[e[a].alias(a) for a in attrs]))
    return dimension.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_matches"), reshaped.alias("matches"))


# ---------------------------------------------------------------------- joins


def join_fact_dimension(totals: DataFrame, matches: DataFrame, key: str = "product_id",
                        count_name: str = "n_matches") -> DataFrame:
    """Left join aggregated facts to per-key dimension matches.  Facts with no
    dimension row survive with null attributes and a zero match count.  Both
    inputs are already one row per key, so the join never multiplies facts;
    both sides arrive hash-partitioned on ``key`` from their aggregations."""
    joined = totals.join(matches, key, "left")
    return joined.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint"))


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """``(rows, bytes)`` of ``df``: one distributed aggregation; bytes count the
    UTF-8 length of string columns plus 8 bytes per other column and 16 per row."""
    var = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) for f in df.schema.fields
           if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = 16 + 8 * (len(df.columns) - len(var))
    per_row = F.lit(fixed)
    for v in var:
        per_row = per_row + v
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(per_row.cast("bigint")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small (at most ``max_rows`` rows
    and ``max_bytes`` estimated bytes), else ``df`` unchanged, and Spark plans a
    shuffle join.  The check is one aggregation over the small side."""
    rows, size = estimated_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_broadcast_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                          value: str, alias: str, on_missing: str = "error",
                          max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``lookup.value`` to each row of ``df`` by a map-side join.

    A key that is null, zero or negative means "none" and yields ``''``.  A
    positive key the lookup lacks either fails the job (``on_missing="error"``,
    checked over every row of ``df`` before any result is produced) or yields
    null (``on_missing="null"``).  The lookup is shipped whole to every task
    when it is proven small (see ``checked_broadcast``).
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    small = checked_broadcast(lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv")), max_rows)
    if on_missing == "error":
        unknown = (df.select(F.col(key).alias("_lk")).where(F.col("_lk") > 0)
                   .join(small, "_lk", "left_anti").limit(5).collect())
        if unknown:
            ids = sorted({r["_lk"] for r in unknown})
            raise MissingLookupKeyError(f"lookup has no row for positive id(s) {ids}")
    joined = df.join(small, F.col(key) == F.col("_lk"), "left")
    name = F.when(F.coalesce(F.col(key), F.lit(0)) <= 0, F.lit("")).otherwise(F.col("_lv"))
    if on_missing == "error":
        name = F.when(F.col(key) > 0, F.coalesce(F.col("_lv"), F.raise_error(
            F.concat(F.lit("lookup has no row for id "), F.col(key).cast("string"))).cast("string"))).otherwise(name)
    return joined.withColumn(alias, name).drop("_lk", "_lv")


# ----------------------------------------------------------- sorts and unions


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global order by the keys (strings in UTF-8 byte order, numbers numerically)."""
    return df.orderBy(*keys)


def secondary_sort(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Co-locate all rows of a group in one partition and order each partition
    by the group columns, then the order columns."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    parted = df.repartition(num_partitions, *group_cols) if num_partitions else df.repartition(*group_cols)
    return parted.sortWithinPartitions(*group_cols, *order_cols)


def union_tagged(frames: Sequence[tuple[int, DataFrame]], tag: str = "record_type") -> DataFrame:
    """UNION ALL of differently shaped inputs; each row carries its source tag
    and the columns it lacks are null."""
    out = None
    for value, frame in frames:
        tagged = frame.withColumn(tag, F.lit(value).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (a null
    field ranks lowest), with ``columns`` returned unchanged.

    Planned as ``row_number() = 1`` over the key, which Spark turns into a
    partial group limit before the shuffle: every map task keeps at most one
    row per key, so a hot key is reduced on the map side and never reaches one
    task as raw rows.  Rows that agree on every order field are taken to be
    copies; any one of them is returned."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    out_cols = list(columns) + [k for k in keys if k not in columns]
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*out_cols)
