"""Sales reports over the cleaned order lines (one current version per line).

Every report aggregates lines per product (or order, day, offer) first and
joins the small per-product result to the product master and the lookup, so
the only shuffles of raw lines carry partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.calendar import utc_date, utc_month
from loom.operators import relational as R
from loom.plans.cleaning import (assign_subcategory, current_products_frame,
                                 latest_order_details_frame)
from loom.plans.sales import subcategory_lookup_frame
from loom.session import fresh_work_dir
from loom.sources import tables as T
from loom.sources.sinks import write_staged_table


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_order_details_frame(T.order_details(spark, base_dir))


def _current(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return current_products_frame(T.products(spark, base_dir), ["product_id", *cols, "modified_date"])


def _lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return subcategory_lookup_frame(T.product_subcategories(spark, base_dir))


def _line_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("line_total").cast("double").alias("total_amount"))


# ------------------------------------------------------------- by calendar


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct orders, units and revenue per UTC day of the sale."""
    latest = _latest(spark, base_dir).withColumn("sale_day", utc_date("modified_date"))
    return latest.groupBy("sale_day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("sales_order_id").alias("n_orders"),
        F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("line_total").cast("double").alias("total_amount"))


def monthly_sales_by_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per UTC month and current subcategory (0 = unassigned)."""
    latest = _latest(spark, base_dir).withColumn("month", utc_month("modified_date"))
    per_product = latest.groupBy("product_id", "month").agg(
        F.sum("order_qty").alias("q"), F.sum("line_total").alias("a"))
    assigned = assign_subcategory(per_product, _current(spark, base_dir, "product_subcategory_id"),
                                  _lookup(spark, base_dir))
    return assigned.groupBy("month", "subcategory_id").agg(
        F.sum("q").cast("bigint").alias("total_qty"), F.sum("a").cast("double").alias("total_amount"))


def product_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per product with its running total since the first sale."""
    latest = _latest(spark, base_dir).withColumn("sale_day", utc_date("modified_date"))
    daily = latest.groupBy("product_id", "sale_day").agg(
        F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("day_amount"))
    w = Window.partitionBy("product_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_amount", F.sum("day_amount").over(w))


# ------------------------------------------------------- by product/category


def sales_by_subcategory_frame(order_details: DataFrame, current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sums per subcategory.  The name travels as a grouping key (it is a
    function of the id), so the aggregate stays a hash aggregate and the
    lookup is joined only once."""
    per_product = _line_sums(order_details, "product_id")
    assigned = assign_subcategory(per_product, current, lookup)
    return assigned.groupBy("subcategory_id", "subcategory_name").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("total_qty").cast("bigint").alias("total_qty"),
        F.sum("total_amount").cast("double").alias("total_amount"))


def sales_by_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line (repeats counted) rolled up through the current
    product definition to its current subcategory; unassigned lines form
    subcategory 0."""
    return sales_by_subcategory_frame(T.order_details(spark, base_dir),
                                      _current(spark, base_dir, "product_subcategory_id"),
                                      _lookup(spark, base_dir))


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """``sales_by_subcategory`` rolled up to product categories (0 = unassigned)."""
    per_product = _line_sums(T.order_details(spark, base_dir), "product_id")
    assigned = assign_subcategory(per_product, _current(spark, base_dir, "product_subcategory_id"),
                                  _lookup(spark, base_dir))
    return assigned.groupBy("category_id").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("total_qty").cast("bigint").alias("total_qty"),
        F.sum("total_amount").cast("double").alias("total_amount"))


def _revenue_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(spark, base_dir).groupBy("product_id").agg(F.sum("line_total").alias("total_amount")) \
        .where(F.col("total_amount").isNotNull())


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, named from the current definition."""
    order = [F.col("total_amount").desc(), F.col("product_id").asc()]
    top = _revenue_per_product(spark, base_dir).orderBy(*order).limit(k)
    names = _current(spark, base_dir, "product_name").select("product_id", "product_name")
    named = top.join(names, "product_id", "left")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return named.select(rank.alias("rank"), "product_id", "product_name", "total_amount")


def product_rank_in_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's revenue rank and share within its current subcategory,
    ranked in ranges so that no task sorts a whole subcategory."""
    revenue = _revenue_per_product(spark, base_dir)
    assigned = assign_subcategory(revenue, _current(spark, base_dir, "product_subcategory_id"),
                                  _lookup(spark, base_dir))
    order = [F.col("total_amount").desc(), F.col("product_id")]
    ranges = assigned.repartitionByRange("subcategory_id", *order).withColumn("part", F.spark_partition_id())
    ranges = write_staged_table(ranges, fresh_work_dir(spark, "revenue-ranges"))
    # One row for each range and subcategory: what comes before it, and the whole.
    sizes = ranges.groupBy("subcategory_id", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    whole = Window.partitionBy("subcategory_id")
    earlier = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    sizes = sizes.select("subcategory_id", "part", earlier.alias("earlier"), F.sum("amount").over(whole).alias("sub_total"))
    in_range = F.row_number().over(Window.partitionBy("subcategory_id", "part").orderBy(*order))
    ranked = ranges.withColumn("in_range", in_range).join(sizes, ["subcategory_id", "part"])
    return ranked.select(
        "subcategory_id", "product_id", (F.col("earlier") + F.col("in_range")).cast("int").alias("rank"), "total_amount",
        F.when(F.col("sub_total") != 0, F.col("total_amount") / F.col("sub_total")).alias("share"))


def returns_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned units and value per product, with the return rate."""
    latest = _latest(spark, base_dir)
    is_return = F.col("order_qty") < 0
    per = latest.groupBy("product_id").agg(
        F.sum(F.when(is_return, -F.col("order_qty"))).cast("bigint").alias("returned_qty"),
        (-F.sum(F.when(is_return, F.col("line_total")))).alias("returned_amount"),
        F.coalesce(F.sum(F.when(F.col("order_qty") > 0, F.col("order_qty"))), F.lit(0)).cast("bigint")
        .alias("sold_qty"),
        F.max(is_return.cast("int")).alias("_has"))
    return per.where(F.col("_has") == 1).select(
        "product_id", "returned_qty", "returned_amount", "sold_qty",
        F.when(F.col("sold_qty") != 0, F.col("returned_qty") / F.col("sold_qty")).alias("return_rate"))


def special_offer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and discount given per special offer."""
    latest = _latest(spark, base_dir)
    discount = F.col("order_qty") * F.col("unit_price") * F.col("unit_price_discount")
    return latest.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("line_total").cast("double").alias("total_amount"), F.sum(discount).alias("discount_amount"))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit price each product sold at, with first and last sighting."""
    return _latest(spark, base_dir).groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("modified_date").alias("first_seen"),
        F.max("modified_date").alias("last_seen"))


# ------------------------------------------------------------------ by order


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order header rebuilt from its current detail lines."""
    return _latest(spark, base_dir).groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("line_total").cast("double").alias("total_amount"),
        F.max(F.col("order_qty") < 0).alias("has_return"),
        F.min("modified_date").alias("first_modified"), F.max("modified_date").alias("last_modified"))


def order_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders per line count."""
    per_order = R.count_by_key(_latest(spark, base_dir).select("sales_order_id"), "sales_order_id",
                               "lines_per_order")
    return R.count_by_key(per_order, "lines_per_order", "n_orders")


# --------------------------------------------------------------- estimates


def approx_line_total_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of line value per product from
    mergeable quantile summaries (rank error at most 1/accuracy of n)."""
    od = T.order_details(spark, base_dir).where(F.col("line_total").isNotNull())
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    per = od.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("product_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_orders_per_product(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct orders per product from HLL sketches, whose size is
    bounded per product however hot it is."""
    od = T.order_details(spark, base_dir)
    return od.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sales_order_id", lg_k)).cast("bigint").alias("approx_orders"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each physical row of a Parquet-backed ``df`` independently with
    probability ``fraction``.  The decision is a hash of the seed, the source
    file's name and the row's index in that file, so a copy of the table gives
    the same sample, so repeated rows are decided
    separately and the same seed picks the same rows however the input is
    split into tasks (unlike a per-partition random generator)."""
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def sample_order_details(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of sales lines: each line kept independently with ``fraction``."""
    od = T.order_details(spark, base_dir)
    return bernoulli_sample(od, fraction, seed).select(
        "sales_order_id", "sales_order_detail_id", "order_qty", "product_id", "line_total", "rowguid",
        "modified_date")


# DuckDB statements computing the same results over the tables.

_LATEST = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
                               ORDER BY modified_date DESC, received_at DESC, rowguid DESC) AS rn
  FROM order_details) WHERE rn = 1)"""

_ASSIGN = """(SELECT c.product_id,
        CASE WHEN l.product_subcategory_id IS NULL THEN 0 ELSE l.product_subcategory_id END AS subcategory_id,
        l.subcategory_name, l.product_category_id
  FROM (SELECT product_id, arg_max_null(product_subcategory_id, (modified_date, rowguid)) AS sid
        FROM products GROUP BY product_id) c
  LEFT JOIN (SELECT product_subcategory_id, arg_max(subcategory_name, line_no) AS subcategory_name,
                    arg_max(product_category_id, line_no) AS product_category_id
             FROM product_subcategories GROUP BY 1) l ON c.sid = l.product_subcategory_id)"""

DAILY_SALES_SQL = f"""
SELECT CAST(modified_date AS DATE) AS sale_day, count(*) AS n_lines, count(DISTINCT sales_order_id) AS n_orders,
       CAST(sum(order_qty) AS BIGINT) AS total_qty, sum(line_total) AS total_amount
FROM {_LATEST} GROUP BY 1
"""

MONTHLY_SALES_BY_SUBCATEGORY_SQL = f"""
SELECT CAST(date_trunc('month', CAST(s.modified_date AS DATE)) AS DATE) AS month,
       CAST(coalesce(a.subcategory_id, 0) AS BIGINT) AS subcategory_id,
       CAST(sum(s.order_qty) AS BIGINT) AS total_qty, sum(s.line_total) AS total_amount
FROM {_LATEST} s LEFT JOIN {_ASSIGN} a USING (product_id) GROUP BY 1, 2
"""

SALES_BY_SUBCATEGORY_SQL = f"""
SELECT CAST(coalesce(a.subcategory_id, 0) AS BIGINT) AS subcategory_id, max(a.subcategory_name) AS subcategory_name,
       count(*) AS n_lines, CAST(sum(s.order_qty) AS BIGINT) AS total_qty, sum(s.line_total) AS total_amount
FROM order_details s LEFT JOIN {_ASSIGN} a USING (product_id) GROUP BY 1
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT CAST(CASE WHEN coalesce(a.subcategory_id, 0) = 0 THEN 0 ELSE a.product_category_id END AS BIGINT)
         AS category_id,
       count(*) AS n_lines, CAST(sum(s.order_qty) AS BIGINT) AS total_qty, sum(s.line_total) AS total_amount
FROM order_details s LEFT JOIN {_ASSIGN} a USING (product_id) GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH rev AS (SELECT product_id, sum(line_total) AS total_amount FROM {_LATEST} GROUP BY 1
             HAVING sum(line_total) IS NOT NULL),
names AS (SELECT product_id, arg_max(product_name, (modified_date, rowguid)) AS product_name
          FROM products GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, product_id) AS INTEGER) AS rank, product_id,
       product_name, total_amount
FROM rev LEFT JOIN names USING (product_id)
QUALIFY rank <= 10
"""

PRODUCT_RANK_IN_SUBCATEGORY_SQL = f"""
WITH rev AS (SELECT product_id, sum(line_total) AS total_amount FROM {_LATEST} GROUP BY 1
             HAVING sum(line_total) IS NOT NULL),
a AS (SELECT r.product_id, CAST(coalesce(x.subcategory_id, 0) AS BIGINT) AS subcategory_id, r.total_amount
      FROM rev r LEFT JOIN {_ASSIGN} x USING (product_id))
SELECT subcategory_id, product_id,
       CAST(row_number() OVER (PARTITION BY subcategory_id ORDER BY total_amount DESC, product_id) AS INTEGER)
         AS rank,
       total_amount,
       CASE WHEN sum(total_amount) OVER (PARTITION BY subcategory_id) <> 0
            THEN total_amount / sum(total_amount) OVER (PARTITION BY subcategory_id) END AS share
FROM a
"""

ORDER_TOTALS_SQL = f"""
SELECT sales_order_id, count(*) AS n_lines, CAST(sum(order_qty) AS BIGINT) AS total_qty,
       sum(line_total) AS total_amount, bool_or(order_qty < 0) AS has_return,
       min(modified_date) AS first_modified, max(modified_date) AS last_modified
FROM {_LATEST} GROUP BY 1
"""

PRODUCT_RUNNING_REVENUE_SQL = f"""
SELECT product_id, sale_day, day_amount,
       sum(day_amount) OVER (PARTITION BY product_id ORDER BY sale_day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM (SELECT product_id, CAST(modified_date AS DATE) AS sale_day, coalesce(sum(line_total), 0.0) AS day_amount
      FROM {_LATEST} GROUP BY 1, 2)
"""

RETURNS_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(-sum(CASE WHEN order_qty < 0 THEN order_qty END) AS BIGINT) AS returned_qty,
       -sum(CASE WHEN order_qty < 0 THEN line_total END) AS returned_amount,
       CAST(coalesce(sum(CASE WHEN order_qty > 0 THEN order_qty END), 0) AS BIGINT) AS sold_qty,
       CASE WHEN coalesce(sum(CASE WHEN order_qty > 0 THEN order_qty END), 0) <> 0
            THEN -sum(CASE WHEN order_qty < 0 THEN order_qty END)
                 / sum(CASE WHEN order_qty > 0 THEN order_qty END) END AS return_rate
FROM {_LATEST} GROUP BY 1 HAVING bool_or(order_qty < 0)
"""

SPECIAL_OFFER_SALES_SQL = f"""
SELECT special_offer_id, count(*) AS n_lines, CAST(sum(order_qty) AS BIGINT) AS total_qty,
       sum(line_total) AS total_amount, sum(order_qty * unit_price * unit_price_discount) AS discount_amount
FROM {_LATEST} GROUP BY 1
"""

PRICE_HISTORY_SQL = f"""
SELECT product_id, unit_price, count(*) AS n_lines, min(modified_date) AS first_seen,
       max(modified_date) AS last_seen
FROM {_LATEST} GROUP BY 1, 2
"""

ORDER_SIZE_HISTOGRAM_SQL = f"""
SELECT lines_per_order, count(*) AS n_orders
FROM (SELECT sales_order_id, count(*) AS lines_per_order FROM {_LATEST} GROUP BY 1) GROUP BY 1
"""
