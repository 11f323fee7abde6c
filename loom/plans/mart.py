"""The nightly run from delivered sales files to the published sales mart."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.calendar import utc_date
from loom.operators import relational as R
from loom.plans.cleaning import CURRENT_PRODUCTS_SQL, current_products_frame
from loom.plans.landing import UPSERT_ORDER_DETAILS_SQL, upsert_order_details, validated_frame
from loom.plans.sales import subcategory_lookup_frame
from loom.session import fresh_work_dir
from loom.sources import delimited as D
from loom.sources import sinks
from loom.sources import tables as T

log = logging.getLogger(__name__)


@dataclass
class MartRefresh:
    """The published mart and what went into it."""

    mart: DataFrame
    lines_read: int
    lines_quarantined: int
    lines_merged: int
    rows_published: int


def mart_rows(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order lines with their current product and its subcategory.

    ``products`` and ``lookup`` hold each id once, so no line is lost or
    repeated.  A product without a positive subcategory id has the name ``''``."""
    product = products.select("product_id", "product_name", F.col("product_subcategory_id").alias("_sid"),
                              F.lit(True).alias("_defined"))
    names = R.checked_broadcast(lookup.select(F.col("product_subcategory_id").alias("_sid"), "product_category_id",
                                              F.col("subcategory_name").alias("_name")).where("_sid > 0"))
    name = F.when(F.col("_defined") & (F.coalesce("_sid", F.lit(0)) <= 0), F.lit("")).otherwise(F.col("_name"))
    return lines.join(product.join(names, "_sid", "left"), "product_id", "left").select(
        "sales_order_detail_id", "sales_order_id", utc_date("modified_date").alias("sale_day"), "product_id",
        "product_name", name.alias("subcategory_name"), "product_category_id", "order_qty", "line_total")


def published_mart(spark: SparkSession, mart_dir: str) -> DataFrame | None:
    """The mart that the last finished run left in ``mart_dir``."""
    versions = sinks.finished_folders(spark, mart_dir)
    return spark.read.parquet(f"{mart_dir}/{versions[-1]}").drop("sale_month") if versions else None


def run_refresh(spark: SparkSession, base_dir: str, order_dir: str, mart_dir: str, quarantine_dir: str) -> MartRefresh:
    """Merge the delivered sales lines into the order-line table in ``order_dir``,
    join it with products and subcategories and publish the result in
    ``mart_dir``, in folders by month of sale.

    A run writes a version of its own, which counts once it is finished: readers
    never see half a mart, and a rerun after a stop gives the same one.  Lines
    that fail validation go to ``quarantine_dir`` with their status, each once.
    Earlier versions stay for the owner to remove."""
    sales = validated_frame(T.landing_lines(spark, base_dir).where(F.col("feed") == D.SALES_FEED))
    read = sales.agg(F.count("*").alias("n"), F.count_if(F.col("status") == D.STATUS_OK).alias("ok")).first()
    lines = upsert_order_details(spark, base_dir, order_dir, quarantine_dir)
    rows = mart_rows(lines, current_products_frame(T.products(spark, base_dir)),
                     subcategory_lookup_frame(T.product_subcategories(spark, base_dir)))
    versions = sinks.finished_folders(spark, mart_dir)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    # Ranges of (month, line) keep files few and spread a month with many sales over tasks.
    rows.withColumn("sale_month", F.date_format("sale_day", "yyyy-MM")) \
        .repartitionByRange("sale_month", "sales_order_detail_id") \
        .write.partitionBy("sale_month").parquet(f"{mart_dir}/version-{number:08d}-{uuid.uuid4().hex[:8]}")
    mart = published_mart(spark, mart_dir)
    result = MartRefresh(mart, read["n"], read["n"] - read["ok"], read["ok"], mart.count())
    log.info("sales mart: lines read=%d quarantined=%d merged=%d, rows published=%d", result.lines_read,
             result.lines_quarantined, result.lines_merged, result.rows_published)
    return result


def refresh_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One enriched row per current order line, after merging the delivered lines."""
    work = fresh_work_dir(spark, "sales-mart")
    return run_refresh(spark, base_dir, f"{work}/order_details", f"{work}/mart", f"{work}/quarantine").mart


# DuckDB statement computing the same result over the tables.

REFRESH_SALES_MART_SQL = f"""
WITH lookup AS (SELECT product_subcategory_id, arg_max(subcategory_name, line_no) AS name,
                       arg_max(product_category_id, line_no) AS category
                FROM product_subcategories GROUP BY 1)
SELECT o.sales_order_detail_id, o.sales_order_id, CAST(o.modified_date AT TIME ZONE 'UTC' AS DATE) AS sale_day, o.product_id,
       p.product_name,
       CASE WHEN p.product_id IS NULL THEN NULL WHEN coalesce(p.product_subcategory_id, 0) <= 0 THEN ''
            ELSE l.name END AS subcategory_name,
       CASE WHEN p.product_subcategory_id > 0 THEN l.category END AS product_category_id, o.order_qty, o.line_total
FROM ({UPSERT_ORDER_DETAILS_SQL}) o
LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON o.product_id = p.product_id
LEFT JOIN lookup l ON p.product_subcategory_id = l.product_subcategory_id
"""
