"""Each building block of the word-count and join jobs run on its own over the
tables, so every step can be inspected, timed and checked separately.

Each function takes ``(spark, base_dir)`` and returns the block's output on
the whole input; the composed jobs live in ``sales`` and ``wordcount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.text import fold_case as fold_case_expr
from loom.functions.text import token_array
from loom.operators import relational as R
from loom.plans.sales import (PRODUCT_ATTRS, enrich_products_frame, product_totals_frame,
                              report_lines_frame, subcategory_lookup_frame)
from loom.plans.wordcount import count_words_frame, run_word_count
from loom.session import fresh_work_dir
from loom.sources import delimited as D
from loom.sources import sinks
from loom.sources import tables as T


def scan_text_lines_of(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (LF, CR or CRLF end a line)."""
    return D.scan_text_lines(spark, path)


def sink_key_value_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count written as ``word<TAB>count`` text, read back line by line."""
    work = fresh_work_dir(spark, "kv-text")
    run = run_word_count(T.corpus_lines(spark, base_dir).select("line"), f"{work}/text",
                         staging_dir=f"{work}/counts")
    return spark.read.text(run.output_dir).withColumnRenamed("value", "line")


def sink_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reduce-side join's report written as text, read back line by line."""
    work = fresh_work_dir(spark, "report-text")
    lines = report_lines_frame(T.order_details(spark, base_dir), T.products(spark, base_dir))
    staged = sinks.write_staged_table(lines, f"{work}/lines")
    sinks.sink_report_text(staged, f"{work}/report", order_by="product_id")
    return spark.read.text(f"{work}/report").withColumnRenamed("value", "line")


def project_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id and quantity projected by position from the valid delivered
    sales lines."""
    lines = T.landing_lines(spark, base_dir).where(F.col("feed") == D.SALES_FEED)
    ok = lines.where(D.line_status("feed", "line") == D.STATUS_OK)
    return D.project_delimited(ok, {"product_id": (4, "bigint"), "order_qty": (3, "int")})


def default_missing_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row's subcategory id with null replaced by 0."""
    products = T.products(spark, base_dir).select("product_id", "product_subcategory_id")
    return R.default_missing_key(products, "product_subcategory_id", 0, alias="subcategory_id") \
        .select("product_id", "subcategory_id")


def having_positive_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product totals whose summed quantity is above zero."""
    return R.having_positive_qty(product_totals_frame(T.order_details(spark, base_dir)))


def join_fact_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product totals left-joined to the first matching product name."""
    totals = product_totals_frame(T.order_details(spark, base_dir))
    matches = R.first_match(T.products(spark, base_dir).select("product_id", *PRODUCT_ATTRS), "product_id",
                            PRODUCT_ATTRS)
    return R.join_fact_dimension(totals, matches).select("product_id", "product_name", "total_qty")


def join_broadcast_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row with its current subcategory name (map-side join)."""
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    return enrich_products_frame(T.products(spark, base_dir), lookup, "error")


def count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines per product id."""
    return R.count_by_key(T.order_details(spark, base_dir).select("product_id"), "product_id", "n")


def sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and amount summed per product id."""
    return product_totals_frame(T.order_details(spark, base_dir))


def count_input_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The total token count of the corpus."""
    tokens = T.corpus_lines(spark, base_dir).select(F.explode(token_array("line")).alias("word"))
    return R.count_rows(tokens, "input_words")


def lookup_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subcategory lookup reduced to its last line per id."""
    return R.lookup_last_wins(T.product_subcategories(spark, base_dir), "product_subcategory_id",
                              ["subcategory_name"], "line_no")


def sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts in UTF-8 byte order of the word."""
    return R.sort_by_key(count_words_frame(T.corpus_lines(spark, base_dir).select("line")), "word")


def fold_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus line lower-cased."""
    lines = T.corpus_lines(spark, base_dir)
    return lines.select("doc_path", "line_no", fold_case_expr("line").alias("line"))


# DuckDB statements computing the same results over the tables.

SINK_KEY_VALUE_TEXT_SQL = """
SELECT word || chr(9) || count(*) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines) GROUP BY word
"""

PROJECT_DELIMITED_SQL = """
SELECT CAST(f[5] AS BIGINT) AS product_id, CAST(f[4] AS INTEGER) AS order_qty
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, chr(9)) AS f
      FROM landing_lines WHERE feed = 'sales_order_detail')
WHERE len(f) = 11 AND f[1] <> 'SalesOrderID' AND regexp_full_match(f[4], '-?[0-9]+')
  AND regexp_full_match(f[5], '-?[0-9]+') AND regexp_full_match(f[9], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""

DEFAULT_MISSING_KEY_SQL = "SELECT product_id, coalesce(product_subcategory_id, 0) AS subcategory_id FROM products"

HAVING_POSITIVE_QTY_SQL = """
SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS total_qty, CAST(sum(line_total) AS DOUBLE) AS total_amount
FROM order_details GROUP BY product_id HAVING sum(order_qty) > 0
"""

JOIN_FACT_DIMENSION_SQL = """
SELECT t.product_id, m.product_name, t.total_qty
FROM (SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS total_qty FROM order_details GROUP BY 1) t
LEFT JOIN (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY 1) m USING (product_id)
"""

LOOKUP_LAST_WINS_SQL = """
SELECT product_subcategory_id, arg_max(subcategory_name, line_no) AS subcategory_name
FROM product_subcategories GROUP BY 1
"""
