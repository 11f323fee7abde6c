"""Readers for the Parquet tables the jobs consume.

Every job reads its inputs through :func:`read_table`, so the location of a
table set is always an argument.  Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the sales and text data model.
ORDER_DETAILS = "order_details"
PRODUCTS = "products"
PRODUCT_SUBCATEGORIES = "product_subcategories"
LANDING_LINES = "landing_lines"
CORPUS_LINES = "corpus_lines"
SKIP_PATTERNS = "skip_patterns"
STREAM_FOLDERS = "stream_folders"

# The twelve columns of a sales order line, in source order.
ORDER_DETAIL_COLUMNS = [
    "sales_order_id", "sales_order_detail_id", "carrier_tracking_number", "order_qty",
    "product_id", "special_offer_id", "unit_price", "unit_price_discount", "line_total",
    "rowguid", "modified_date", "received_at",
]

# The twenty-five columns of the product master, in source order.
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_number", "make_flag", "finished_goods_flag",
    "color", "safety_stock_level", "reorder_point", "standard_cost", "list_price", "size",
    "size_unit_measure_code", "weight_unit_measure_code", "weight", "days_to_manufacture",
    "product_line", "product_class", "product_style", "product_subcategory_id",
    "product_model_id", "sell_start_date", "sell_end_date", "discontinued_date", "rowguid",
    "modified_date",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_DETAILS)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCTS)


def product_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCT_SUBCATEGORIES)


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDING_LINES)


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CORPUS_LINES)


def skip_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SKIP_PATTERNS)
