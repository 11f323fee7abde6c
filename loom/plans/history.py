"""Jobs that look at tables as they were: sales with the product definition of
their time, what a product delivery would change, and which folders of a
streaming table a snapshot has made superfluous."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import relational as R
from loom.operators.timelines import as_of_join, least_at_or_after
from loom.plans.cleaning import (CURRENT_PRODUCTS_SQL, LATEST_ORDER_DETAILS_SQL, current_products_frame,
                                 latest_order_details_frame)
from loom.plans.landing import LOAD_PRODUCT_FILES_SQL, validated_frame
from loom.sources import delimited as D
from loom.sources import tables as T

COMPARED_PRODUCT_COLUMNS = ["product_name", "product_number", "product_subcategory_id", "list_price",
                            "sell_start_date", "sell_end_date"]


def order_details_as_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current sales line with the product's name, number and list price
    at the time of the sale, so that redefining a product leaves past sales alone."""
    lines = latest_order_details_frame(T.order_details(spark, base_dir)) \
        .select("sales_order_detail_id", "product_id", "order_qty", "line_total", "modified_date")
    definition = {"product_name": "product_name", "product_number": "product_number", "list_price": "list_price",
                  "modified_date": "defined_at"}
    return as_of_join(lines, T.products(spark, base_dir), "product_id", "modified_date", "rowguid", definition) \
        .drop("modified_date")


def changed_rows(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, change, changed_columns)`` for every key whose row differs between
    two versions of a table: ``added``, ``missing`` or ``changed``.

    Both tables hold each key once.  Values are compared exactly; null equals
    null.  ``changed_columns`` keeps the order of ``columns``."""
    before = old.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("_old"))
    after = new.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("_new"))
    both = before.join(after, F.col("_old_key") == F.col("_new_key"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "missing") \
        .when(F.size(differing) > 0, "changed")
    return both.select(F.coalesce("_old_key", "_new_key").alias(key), change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")) \
        .where(F.col("change").isNotNull())


def product_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What loading the delivered product files would add to the product master,
    change in it or leave out."""
    ok = validated_frame(T.landing_lines(spark, base_dir).where(F.col("feed") == D.PRODUCT_FEED)) \
        .where(F.col("status") == D.STATUS_OK)
    delivered = R.latest_by(D.parse_product_lines(ok), "product_id", ["modified_date", "rowguid", "file_name", "line_no"],
                            COMPARED_PRODUCT_COLUMNS)
    master = current_products_frame(T.products(spark, base_dir))
    return changed_rows(master, delivered, "product_id", COMPARED_PRODUCT_COLUMNS)


def order_detail_retention(spark: SparkSession, base_dir: str, keep_hours: float = 168,
                           as_of: datetime | None = None) -> DataFrame:
    """Per-batch folders of streaming tables that a finished snapshot covers, and
    from when each may be removed.

    A folder stays for ``keep_hours`` after the first snapshot that covers it, for
    readers that still use it.  ``as_of`` is the moment to judge, by default the
    latest one in the listing.  Folders no snapshot covers hold the only copy of
    their rows and are not listed."""
    return removable_folders(T.read_table(spark, base_dir, T.STREAM_FOLDERS), keep_hours, as_of)


def removable_folders(folders: DataFrame, keep_hours: float = 168, as_of: datetime | None = None) -> DataFrame:
    """``order_detail_retention`` for a listing of folders."""
    if as_of is None:
        now = F.lit(folders.agg(F.max(F.greatest("created_at", "completed_at"))).first()[0]).cast("timestamp")
    else:
        now = F.lit(as_of)
    counted = folders.where(F.col("kind").isin("batch", "snapshot"))
    snapshot_end = F.when(F.col("kind") == "snapshot", F.col("completed_at"))
    covered = least_at_or_after(counted, ["table_path"], "batch_id", snapshot_end, "covered_at") \
        .where((F.col("kind") == "batch") & F.col("covered_at").isNotNull())
    removable_from = F.timestamp_micros(F.unix_micros("covered_at") + F.lit(round(keep_hours * 3_600_000_000)))
    return covered.select("table_path", "folder", "covered_at", removable_from.alias("removable_from")) \
        .withColumn("removable", F.col("removable_from") <= now)


# DuckDB statements computing the same results over the tables.

ORDER_DETAILS_AS_SOLD_SQL = f"""
WITH definitions AS (
  SELECT product_id, modified_date AS defined_at, max_by(struct_pack(n := product_name, c := product_number, p := list_price),
                                                         rowguid) AS d
  FROM products GROUP BY 1, 2)
SELECT l.sales_order_detail_id, l.product_id, l.order_qty, l.line_total, d.d.n AS product_name,
       d.d.c AS product_number, d.d.p AS list_price, d.defined_at
FROM ({LATEST_ORDER_DETAILS_SQL}) l
ASOF LEFT JOIN definitions d ON l.product_id = d.product_id AND l.modified_date >= d.defined_at
"""

_DIFFERENT = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in COMPARED_PRODUCT_COLUMNS)

PRODUCT_DELIVERY_CHANGES_SQL = f"""
WITH delivered AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC NULLS LAST,
      rowguid DESC NULLS LAST, file_name DESC, line_no DESC) AS rn FROM ({LOAD_PRODUCT_FILES_SQL})) WHERE rn = 1),
both_sides AS (
  SELECT coalesce(o.product_id, n.product_id) AS product_id, o.product_id IS NULL AS added, n.product_id IS NULL AS missing,
         list_filter([{_DIFFERENT}], lambda x: x IS NOT NULL) AS names
  FROM ({CURRENT_PRODUCTS_SQL}) o FULL JOIN delivered n ON o.product_id = n.product_id)
SELECT product_id, CASE WHEN added THEN 'added' WHEN missing THEN 'missing' ELSE 'changed' END AS change,
       CASE WHEN added OR missing THEN [] ELSE names END AS changed_columns
FROM both_sides WHERE added OR missing OR len(names) > 0
"""

ORDER_DETAIL_RETENTION_SQL = """
WITH covered AS (
  SELECT b.table_path, b.folder, min(s.completed_at) AS covered_at
  FROM stream_folders b JOIN stream_folders s ON b.table_path = s.table_path AND s.batch_id >= b.batch_id
  WHERE b.kind = 'batch' AND s.kind = 'snapshot' AND s.completed_at IS NOT NULL GROUP BY 1, 2)
SELECT *, covered_at + INTERVAL 168 HOUR AS removable_from,
       covered_at + INTERVAL 168 HOUR <= (SELECT max(greatest(created_at, completed_at)) FROM stream_folders) AS removable
FROM covered
"""
