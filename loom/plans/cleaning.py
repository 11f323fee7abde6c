"""Cleaning and data-quality jobs over the sales lines and the product master.

Sales lines arrive more than once (a batch loaded twice) and are corrected
(same line id, later ``modified_date``); products are redefined under the
same id.  These jobs pick one current version per key, measure the
duplication, and flag lines that disagree with themselves or the master.

"Latest version" is ``row_number() = 1`` per key over the ordering fields;
Spark limits each key to one row in every map task before the shuffle, so a
hot key is reduced map-side and never held whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.calendar import MICROS_PER_DAY, hours_between, utc_date
from loom.operators import relational as R
from loom.plans.sales import subcategory_lookup_frame
from loom.sources import sinks
from loom.sources import tables as T
from loom.session import fresh_work_dir

CURRENT_PRODUCT_COLUMNS = ["product_id", "product_name", "product_number", "product_subcategory_id",
                           "list_price", "sell_start_date", "sell_end_date", "modified_date"]


# ------------------------------------------------------------------- frames


def latest_order_details_frame(order_details: DataFrame) -> DataFrame:
    """One row per line id: greatest ``modified_date``, then ``received_at``,
    then ``rowguid``.  Exact repeats collapse (they share every field)."""
    return R.latest_by(order_details, "sales_order_detail_id",
                       ["modified_date", "received_at", "rowguid"], T.ORDER_DETAIL_COLUMNS)


def current_products_frame(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per product id: greatest ``modified_date``, then ``rowguid``."""
    return R.latest_by(products, "product_id", ["modified_date", "rowguid"],
                       columns or CURRENT_PRODUCT_COLUMNS)


def assign_subcategory(per_product: DataFrame, current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``subcategory_id`` (the product's current id when the lookup knows
    it, else 0), ``subcategory_name`` (null for 0) and ``category_id`` (0 for
    0) to per-product rows."""
    prod = current.select("product_id", F.col("product_subcategory_id").alias("_sid"))
    small = R.checked_broadcast(lookup.select(F.col("product_subcategory_id").alias("_sid"),
                                              F.col("subcategory_name").alias("_sname"),
                                              F.col("product_category_id").alias("category_id"),
                                              F.lit(True).alias("_known")))
    joined = per_product.join(prod, "product_id", "left").join(small, "_sid", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumn("subcategory_id", F.when(known, F.col("_sid")).otherwise(F.lit(0)).cast("bigint")) \
        .withColumn("subcategory_name", F.when(known, F.col("_sname"))) \
        .withColumn("category_id", F.when(known, F.col("category_id")).otherwise(F.lit(0)).cast("bigint")) \
        .drop("_sid", "_sname", "_known")


# ------------------------------------------------------------------- queries


def latest_order_details(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current order-line table, written as a table clustered by line id."""
    latest = latest_order_details_frame(T.order_details(spark, base_dir))
    path = output_dir or f"{fresh_work_dir(spark, 'latest-order-details')}/table"
    # The aggregation already hash-partitions the rows by line id; each file is
    # additionally sorted by it.
    return sinks.write_staged_table(latest, path, key="sales_order_detail_id")


def current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current definition per product id."""
    return current_products_frame(T.products(spark, base_dir))


def duplicate_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line ids delivered more than once: rows, distinct versions and the
    quantity counted in excess of the latest version.  One shuffle by line id
    serves both groupings."""
    od = T.order_details(spark, base_dir).repartition("sales_order_detail_id")
    versions = od.groupBy(*T.ORDER_DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    latest = F.max(F.struct("modified_date", "received_at", "rowguid", "order_qty"))
    per_line = versions.groupBy("sales_order_detail_id").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.sum(F.col("order_qty") * F.col("c")).alias("qty_all"), latest.alias("latest"))
    return per_line.where(F.col("n_rows") >= 2).select(
        "sales_order_detail_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
        (F.col("qty_all") - F.col("latest.order_qty")).cast("bigint").alias("qty_excess"))


def duplicate_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids defined more than once: rows, distinct versions, distinct names."""
    pr = T.products(spark, base_dir)
    versions = pr.groupBy(*T.PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = versions.groupBy("product_id").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct("product_name").alias("n_names"))
    return per_id.where(F.col("n_rows") >= 2).select("product_id", "n_rows", "n_versions", "n_names")


def orphan_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of product ids no product row defines (aggregated before the anti join)."""
    per_product = T.order_details(spark, base_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.min("modified_date").alias("first_seen"), F.max("modified_date").alias("last_seen"))
    known = T.products(spark, base_dir).select("product_id")
    return per_product.join(known, "product_id", "left_anti")


def products_without_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products never sold, with their current name and number of definitions."""
    pr = T.products(spark, base_dir)
    per_id = pr.groupBy("product_id").agg(
        F.max(F.struct("modified_date", "rowguid", "product_name")).alias("cur"),
        F.count(F.lit(1)).alias("n_defs"))
    sold = T.order_details(spark, base_dir).select("product_id").distinct()
    return per_id.join(sold, "product_id", "left_anti").select(
        "product_id", F.col("cur.product_name").alias("product_name"), "n_defs")


def line_total_mismatch(spark: SparkSession, base_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Lines whose stored total is missing or differs from qty x price x (1 - discount)."""
    od = T.order_details(spark, base_dir)
    expected = F.col("order_qty") * F.col("unit_price") * (F.lit(1.0) - F.col("unit_price_discount"))
    flagged = od.select("sales_order_detail_id", "rowguid", "line_total", expected.alias("expected")) \
        .where(F.col("line_total").isNull() | (F.abs(F.col("line_total") - F.col("expected")) > tolerance))
    reason = F.when(F.col("line_total").isNull(), F.lit("missing")).otherwise(F.lit("mismatch"))
    return flagged.withColumn("reason", reason)


def late_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that arrived more than a day after they were written, per arrival day."""
    od = T.order_details(spark, base_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("modified_date")
    late = od.where(delay > F.lit(MICROS_PER_DAY)).select(
        utc_date("received_at").alias("received_day"),
        hours_between("received_at", "modified_date").alias("delay_hours"), "modified_date")
    return late.groupBy("received_day").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("delay_hours").alias("max_delay_hours"),
        F.min("modified_date").alias("oldest_modified"))


def sales_outside_sell_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dated before their product's sell start or after its sell end.

    The periods are staged: only a join of plain inputs can be split by Spark
    when one product has very many lines."""
    od = T.order_details(spark, base_dir).select("sales_order_detail_id", "rowguid", "product_id",
                                                  "modified_date")
    cur = current_products_frame(T.products(spark, base_dir),
                                 ["product_id", "sell_start_date", "sell_end_date", "modified_date"]) \
        .select("product_id", "sell_start_date", "sell_end_date")
    periods = sinks.write_staged_table(cur, fresh_work_dir(spark, "sell-periods"))
    joined = od.join(periods, "product_id", "inner")
    reason = (F.when(F.col("modified_date") < F.col("sell_start_date"), F.lit("before_start"))
              .when(F.col("sell_end_date").isNotNull() & (F.col("modified_date") > F.col("sell_end_date")),
                    F.lit("after_end")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("sales_order_detail_id", "rowguid", "product_id", "modified_date", "reason")


def product_sales_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sales over cleaned inputs: latest line versions, one current
    product per id, current subcategory names (null for an unknown id)."""
    latest = latest_order_details_frame(T.order_details(spark, base_dir))
    totals = R.sum_by_key(latest.select("product_id", "order_qty", "line_total"))
    cur = current_products_frame(T.products(spark, base_dir),
                                 ["product_id", "product_name", "product_subcategory_id", "modified_date"])
    joined = totals.join(cur.select("product_id", "product_name", "product_subcategory_id"), "product_id", "left")
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    small = R.checked_broadcast(lookup.select(F.col("product_subcategory_id"),
                                              F.col("subcategory_name").alias("_name")))
    named = joined.join(small, "product_subcategory_id", "left")
    sid = F.col("product_subcategory_id")
    name = (F.when(F.col("product_name").isNull(), F.lit(None).cast("string"))
            .when(sid.isNull() | (sid <= 0), F.lit(""))
            .otherwise(F.col("_name")))
    return named.select("product_id", "product_name", name.alias("subcategory_name"), "total_qty", "total_amount")


# DuckDB statements computing the same results over the tables.

LATEST_ORDER_DETAILS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
                               ORDER BY modified_date DESC, received_at DESC, rowguid DESC) AS rn
  FROM order_details) WHERE rn = 1
"""

CURRENT_PRODUCTS_SQL = """
SELECT product_id, product_name, product_number, product_subcategory_id, list_price, sell_start_date,
       sell_end_date, modified_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC, rowguid DESC) AS rn
  FROM products) WHERE rn = 1
"""

DUPLICATE_ORDER_LINES_SQL = f"""
WITH latest AS ({LATEST_ORDER_DETAILS_SQL}),
agg AS (
  SELECT sales_order_detail_id, count(*) AS n_rows,
         count(DISTINCT (sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id,
                         special_offer_id, unit_price, unit_price_discount, line_total, rowguid,
                         modified_date, received_at)) AS n_versions,
         sum(order_qty) AS qty_all
  FROM order_details GROUP BY sales_order_detail_id HAVING count(*) >= 2)
SELECT a.sales_order_detail_id, a.n_rows, a.n_versions, CAST(a.qty_all - l.order_qty AS BIGINT) AS qty_excess
FROM agg a JOIN latest l USING (sales_order_detail_id)
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS n_rows, count(DISTINCT (product_id, product_name, product_number, make_flag,
       finished_goods_flag, color, safety_stock_level, reorder_point, standard_cost, list_price, size,
       size_unit_measure_code, weight_unit_measure_code, weight, days_to_manufacture, product_line,
       product_class, product_style, product_subcategory_id, product_model_id, sell_start_date,
       sell_end_date, discontinued_date, rowguid, modified_date)) AS n_versions,
       count(DISTINCT product_name) AS n_names
FROM products GROUP BY product_id HAVING count(*) >= 2
"""

ORPHAN_ORDER_DETAILS_SQL = """
SELECT product_id, count(*) AS n_lines, CAST(sum(order_qty) AS BIGINT) AS total_qty,
       min(modified_date) AS first_seen, max(modified_date) AS last_seen
FROM order_details WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
"""

PRODUCTS_WITHOUT_SALES_SQL = """
SELECT product_id, arg_max(product_name, (modified_date, rowguid)) AS product_name, count(*) AS n_defs
FROM products WHERE product_id NOT IN (SELECT product_id FROM order_details) GROUP BY product_id
"""

LINE_TOTAL_MISMATCH_SQL = """
SELECT sales_order_detail_id, rowguid, line_total, expected,
       CASE WHEN line_total IS NULL THEN 'missing' ELSE 'mismatch' END AS reason
FROM (SELECT *, order_qty * unit_price * (1.0 - unit_price_discount) AS expected FROM order_details)
WHERE line_total IS NULL OR abs(line_total - expected) > 0.005
"""

LATE_ORDER_DETAILS_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS n_late,
       max(epoch_us(received_at) - epoch_us(modified_date)) / 3600000000.0 AS max_delay_hours,
       min(modified_date) AS oldest_modified
FROM order_details WHERE epoch_us(received_at) - epoch_us(modified_date) > 86400000000
GROUP BY 1
"""

SALES_OUTSIDE_SELL_PERIOD_SQL = f"""
WITH cur AS ({CURRENT_PRODUCTS_SQL})
SELECT s.sales_order_detail_id, s.rowguid, s.product_id, s.modified_date,
       CASE WHEN s.modified_date < c.sell_start_date THEN 'before_start' ELSE 'after_end' END AS reason
FROM order_details s JOIN cur c USING (product_id)
WHERE s.modified_date < c.sell_start_date
   OR (c.sell_end_date IS NOT NULL AND s.modified_date > c.sell_end_date)
"""

PRODUCT_SALES_CURRENT_SQL = f"""
WITH latest AS ({LATEST_ORDER_DETAILS_SQL}),
cur AS ({CURRENT_PRODUCTS_SQL}),
lookup AS (SELECT product_subcategory_id, arg_max(subcategory_name, line_no) AS subcategory_name
           FROM product_subcategories GROUP BY 1),
totals AS (SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS total_qty, sum(line_total) AS total_amount
           FROM latest GROUP BY product_id)
SELECT t.product_id, c.product_name,
       CASE WHEN c.product_id IS NULL THEN NULL
            WHEN coalesce(c.product_subcategory_id, 0) <= 0 THEN ''
            ELSE l.subcategory_name END AS subcategory_name,
       t.total_qty, t.total_amount
FROM totals t LEFT JOIN cur c USING (product_id)
LEFT JOIN lookup l ON c.product_subcategory_id = l.product_subcategory_id
"""
