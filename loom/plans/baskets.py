"""Bought-together analysis over current sales lines: which products share
orders, which product sets are frequent, and which products form groups of
repeated co-purchase.  A basket is the set of distinct products an order
bought with a positive quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import baskets as B
from loom.plans.cleaning import latest_order_details_frame
from loom.session import fresh_work_dir
from loom.sources import tables as T
from loom.sources.sinks import write_staged_table


def basket_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(sales_order_id, product_id)`` of current lines with qty > 0,
    staged so that the steps that follow do not read the sales lines again."""
    latest = latest_order_details_frame(T.order_details(spark, base_dir))
    items = latest.where(F.col("order_qty") > 0).select("sales_order_id", "product_id").distinct()
    return write_staged_table(items, fresh_work_dir(spark, "basket-items"))


def product_pairs_in_orders(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products sold together in at least ``min_orders`` orders."""
    pairs = B.pair_counts(basket_items(spark, base_dir), "sales_order_id", "product_id", min_orders)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("n").alias("n_orders"))


def frequent_product_sets(spark: SparkSession, base_dir: str, min_support: float = 0.001,
                          max_size: int = 4) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of the baskets."""
    return B.frequent_itemsets(basket_items(spark, base_dir), "sales_order_id", "product_id",
                               min_support, max_size)


def product_affinity_groups(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Connected components of the graph whose edges are product pairs bought
    together in at least ``min_orders`` orders."""
    edges = product_pairs_in_orders(spark, base_dir, min_orders)
    comp = B.connected_components(edges, "product_a", "product_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("product_id"), F.col("component").alias("group_id"), "group_size")


_BASKETS = """(SELECT DISTINCT sales_order_id, product_id FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
                                 ORDER BY modified_date DESC, received_at DESC, rowguid DESC) AS rn
    FROM order_details) WHERE rn = 1) WHERE order_qty > 0)"""

PRODUCT_PAIRS_IN_ORDERS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM {_BASKETS} a JOIN {_BASKETS} b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""
