"""The join jobs: sales per product from sales lines and the product master,
with and without subcategory names from the small lookup.

* ``product_sales`` -- the reduce-side join as its code computes it: every sales
  line counts, the quantity filter applies to the *sum*, sales of an id without
  a product survive, and duplicate product rows never multiply sales.
* ``product_sales_subcategory`` -- the map-side join: the same, plus each
  product's subcategory name from a lookup shipped whole to every task.
* ``*_documented`` -- the plain SQL the jobs describe: a row filter and inner
  joins that do fan out over duplicate product rows.

Plans aggregate sales per product *before* joining (Catalyst does not make
that rewrite), so only partial sums cross the shuffle and a hot product is
reduced on the map side.  Every function named after a query takes
``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.report import render_prefix, render_report_line
from loom.operators import relational as R
from loom.sources import sinks
from loom.sources import tables as T
from loom.session import fresh_work_dir

PRODUCT_ATTRS = ["product_name", "product_number"]
PRODUCT_SUB_ATTRS = ["product_name", "product_number", "subcategory_name"]


# ------------------------------------------------------------ building blocks


def subcategory_lookup_frame(subcategories: DataFrame) -> DataFrame:
    """One current row per subcategory id: the later line in the file wins."""
    return R.lookup_last_wins(subcategories, "product_subcategory_id",
                              ["product_category_id", "subcategory_name"], "line_no") \
        .select("product_subcategory_id", "product_category_id", "subcategory_name")


def enrich_products_frame(products: DataFrame, lookup: DataFrame, on_missing: str = "error") -> DataFrame:
    """Every product row with ``subcategory_id`` (null -> 0) and the current
    subcategory name (``''`` for an id <= 0)."""
    keyed = R.default_missing_key(products, "product_subcategory_id", 0, alias="subcategory_id")
    return R.join_broadcast_lookup(
        keyed.select("product_id", "product_name", "product_number", "subcategory_id"),
        lookup, key="subcategory_id", lookup_key="product_subcategory_id",
        value="subcategory_name", alias="subcategory_name", on_missing=on_missing)


def product_totals_frame(order_details: DataFrame) -> DataFrame:
    """Summed quantity and amount per product over every line, unfiltered."""
    return R.sum_by_key(order_details.select("product_id", "order_qty", "line_total"))


def product_sales_frame(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Reduce-side join semantics over typed tables (see module docstring)."""
    totals = R.having_positive_qty(product_totals_frame(order_details))
    matches = R.first_match(products.select("product_id", *PRODUCT_ATTRS), "product_id", PRODUCT_ATTRS)
    return R.join_fact_dimension(totals, matches).select(
        "product_id", "product_name", "product_number", "n_matches", "total_qty", "total_amount")


def product_sales_subcategory_frame(order_details: DataFrame, products: DataFrame,
                                    lookup: DataFrame, on_missing: str = "error") -> DataFrame:
    """Map-side join semantics: ``product_sales`` plus the subcategory name of
    the same matching product row that supplies the product name."""
    enriched = enrich_products_frame(products, lookup, on_missing)
    totals = R.having_positive_qty(product_totals_frame(order_details))
    matches = R.first_match(enriched, "product_id", PRODUCT_SUB_ATTRS)
    return R.join_fact_dimension(totals, matches).select(
        "product_id", "product_name", "product_number", "subcategory_name", "n_matches",
        "total_qty", "total_amount")


def sales_report_frame(order_details: DataFrame, dim: DataFrame, fields: list[str]) -> DataFrame:
    """One row per kept product id with the first match's ``fields``,
    ``n_matches``, the totals and the rendered report ``line``.  Sales are
    summed once; the product side is gathered once per id, and both the typed
    result and the report line come from that single join."""
    totals = R.having_positive_qty(product_totals_frame(order_details))
    matches = R.collect_matches(dim, "product_id", fields)
    joined = R.join_fact_dimension(totals, matches)
    first = F.get(F.col("matches"), 0)
    prefix = render_prefix("product_id", "matches", fields)
    return joined.select("product_id", *[first[f].alias(f) for f in fields], "n_matches", "total_qty",
                         "total_amount", render_report_line(prefix, "total_qty", "total_amount").alias("line"))


def report_lines_frame(order_details: DataFrame, products: DataFrame, lookup: DataFrame | None = None,
                       on_missing: str = "error") -> DataFrame:
    """``(product_id, line)`` report lines: every matching product row sorted
    by name, number (and subcategory), then the summed quantity and amount."""
    if lookup is None:
        dim, fields = products.select("product_id", *PRODUCT_ATTRS), PRODUCT_ATTRS
    else:
        dim, fields = enrich_products_frame(products, lookup, on_missing), PRODUCT_SUB_ATTRS
    return sales_report_frame(order_details, dim, fields).select("product_id", "line")


def documented_frame(order_details: DataFrame, products: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """The inner-join SQL the jobs document.  Each positive-quantity line pairs
    with every matching product row; since a group (id, name, number[, sub])
    with k product rows receives the product's line sums k times, the plan sums
    lines per product first and multiplies by k instead of fanning lines out."""
    sales = R.sum_by_key(order_details.where(F.col("order_qty") > 0)
                         .select("product_id", "order_qty", "line_total"))
    dims = products.select("product_id", "product_name", "product_number", "product_subcategory_id")
    keys = ["product_id", "product_name", "product_number"]
    if lookup is not None:
        small = R.checked_broadcast(lookup.select(
            F.col("product_subcategory_id"), F.col("subcategory_name")))
        dims = dims.join(small, "product_subcategory_id", "inner")
        keys = keys + ["subcategory_name"]
    groups = R.count_by_key(dims, keys, "k")
    joined = groups.join(sales, "product_id", "inner")
    return joined.select(*keys, (F.col("total_qty") * F.col("k")).cast("bigint").alias("total_qty"),
                         (F.col("total_amount") * F.col("k")).alias("total_amount"))


# ------------------------------------------------------------------- queries


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed quantity and amount per product id over every sales line."""
    return product_totals_frame(T.order_details(spark, base_dir))


def order_lines_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sales lines per product id (partial counts before the shuffle)."""
    return R.count_by_key(T.order_details(spark, base_dir).select("product_id"), "product_id", "n")


def collect_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row of an id gathered onto one row, with the rendered
    ``ID, NAME, NUMBER`` prefix the report prints."""
    m = R.collect_matches(T.products(spark, base_dir), "product_id", PRODUCT_ATTRS)
    return m.select("product_id", "n_matches", "matches",
                    render_prefix("product_id", "matches", PRODUCT_ATTRS).alias("prefix"))


def subcategory_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current subcategory lookup, one row per id."""
    return subcategory_lookup_frame(T.product_subcategories(spark, base_dir))


def enrich_products_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row with its current subcategory name; fails on an unknown
    positive id."""
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    return enrich_products_frame(T.products(spark, base_dir), lookup, "error")


def product_sales(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The reduce-side join job.  Writes the typed result as a staged table and
    the report as text lines in product-id order (replacing ``output_dir``),
    then returns the staged table."""
    od, pr = T.order_details(spark, base_dir), T.products(spark, base_dir)
    frame = sales_report_frame(od, pr.select("product_id", *PRODUCT_ATTRS), PRODUCT_ATTRS)
    return _run_report_job(spark, frame, "product-sales", output_dir).select(
        "product_id", "product_name", "product_number", "n_matches", "total_qty", "total_amount")


def product_sales_subcategory(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The map-side join job; fails when a product names an unknown positive
    subcategory id."""
    od, pr = T.order_details(spark, base_dir), T.products(spark, base_dir)
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    enriched = enrich_products_frame(pr, lookup, "error")
    frame = sales_report_frame(od, enriched, PRODUCT_SUB_ATTRS)
    return _run_report_job(spark, frame, "product-sales-subcategory", output_dir).select(
        "product_id", "product_name", "product_number", "subcategory_name", "n_matches", "total_qty",
        "total_amount")


def product_sales_subcategory_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map-side join for incomplete lookups: an unknown positive id gives a
    null subcategory name instead of failing."""
    od, pr = T.order_details(spark, base_dir), T.products(spark, base_dir)
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    return product_sales_subcategory_frame(od, pr, lookup, "null")


def product_sales_documented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-quantity lines inner-joined to products, summed per id, name, number."""
    return documented_frame(T.order_details(spark, base_dir), T.products(spark, base_dir))


def product_sales_subcategory_documented(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``product_sales_documented`` with an inner join to the current lookup."""
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    return documented_frame(T.order_details(spark, base_dir), T.products(spark, base_dir), lookup)


def format_report(spark: SparkSession, base_dir: str, with_subcategory: bool = False) -> DataFrame:
    """``(product_id, line)``: the report lines of either join job."""
    od, pr = T.order_details(spark, base_dir), T.products(spark, base_dir)
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir)) if with_subcategory else None
    return report_lines_frame(od, pr, lookup)


def union_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product rows (tag 0) and sales rows (tag 1) stacked into one table."""
    pr = T.products(spark, base_dir).select("product_id", "product_name")
    od = T.order_details(spark, base_dir).select("product_id", "order_qty")
    return R.union_tagged([(0, pr), (1, od)]).select("product_id", "record_type", "product_name", "order_qty")


def secondary_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged rows co-located by product id and ordered with product rows first
    in each group; ``pos`` is the row's rank by tag within its id."""
    tagged = union_tagged(spark, base_dir)
    w = Window.partitionBy("product_id").orderBy("record_type")
    grouped = R.secondary_sort(tagged, ["product_id"], ["record_type"])
    return grouped.withColumn("pos", F.rank().over(w).cast("bigint")) \
        .sortWithinPartitions("product_id", "record_type")


def redefined_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup ids defined on more than one line of the subcategory file: the
    name the map-side join uses (the last line) next to the earlier names it
    overrides, so a renamed subcategory is visible before reports change."""
    sub = T.product_subcategories(spark, base_dir)
    per_id = sub.groupBy("product_subcategory_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by("subcategory_name", "line_no").alias("current_name"),
        F.sort_array(F.collect_list(F.struct("line_no", "subcategory_name"))).alias("_all"))
    return per_id.where(F.col("n_lines") > 1).select(
        "product_subcategory_id", "n_lines", "current_name",
        F.transform(F.slice("_all", 1, F.col("n_lines") - 1), lambda e: e["subcategory_name"])
        .alias("earlier_names"))


def unknown_subcategory_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product rows whose positive subcategory id the lookup lacks: the rows
    that make the map-side join fail, listed before it runs."""
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    known = R.checked_broadcast(lookup.select("product_subcategory_id"))
    return T.products(spark, base_dir).where(F.col("product_subcategory_id") > 0) \
        .join(known, "product_subcategory_id", "left_anti") \
        .select("product_id", "product_name", "product_subcategory_id", "rowguid")


# ------------------------------------------------------------------ file jobs


def _run_report_job(spark: SparkSession, frame: DataFrame, purpose: str, output_dir: str | None) -> DataFrame:
    """Stage the typed result with its report lines once, then write the lines
    as text in product-id order (replacing ``output_dir``) from the staged table."""
    work = fresh_work_dir(spark, purpose)
    staged = sinks.write_staged_table(frame, f"{work}/result", key="product_id")
    sinks.sink_report_text(staged.select("product_id", "line"), output_dir or f"{work}/report",
                           order_by="product_id")
    return staged


# DuckDB statements computing the same results over the tables registered as
# views under their own names; the tests compare each query with them.

PRODUCT_TOTALS_SQL = """
SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS total_qty, CAST(sum(line_total) AS DOUBLE) AS total_amount
FROM order_details GROUP BY product_id
"""

ORDER_LINES_PER_PRODUCT_SQL = "SELECT product_id, count(*) AS n FROM order_details GROUP BY product_id"

SUBCATEGORY_LOOKUP_SQL = """
SELECT product_subcategory_id, arg_max(product_category_id, line_no) AS product_category_id,
       arg_max(subcategory_name, line_no) AS subcategory_name
FROM product_subcategories GROUP BY product_subcategory_id
"""

ENRICH_PRODUCTS_SQL = f"""
WITH lookup AS ({SUBCATEGORY_LOOKUP_SQL})
SELECT p.product_id, p.product_name, p.product_number,
       coalesce(p.product_subcategory_id, 0) AS subcategory_id,
       CASE WHEN coalesce(p.product_subcategory_id, 0) <= 0 THEN '' ELSE l.subcategory_name END AS subcategory_name
FROM products p LEFT JOIN lookup l ON p.product_subcategory_id = l.product_subcategory_id
"""

PRODUCT_SALES_SQL = f"""
WITH totals AS ({PRODUCT_TOTALS_SQL}),
matches AS (
  SELECT product_id, count(*) AS n_matches,
         first(product_name ORDER BY product_name, product_number) AS product_name,
         first(product_number ORDER BY product_name, product_number) AS product_number
  FROM products GROUP BY product_id)
SELECT t.product_id, m.product_name, m.product_number, CAST(coalesce(m.n_matches, 0) AS BIGINT) AS n_matches,
       t.total_qty, t.total_amount
FROM totals t LEFT JOIN matches m USING (product_id) WHERE t.total_qty > 0
"""

PRODUCT_SALES_SUBCATEGORY_SQL = f"""
WITH totals AS ({PRODUCT_TOTALS_SQL}),
enriched AS ({ENRICH_PRODUCTS_SQL}),
matches AS (
  SELECT product_id, count(*) AS n_matches,
         first(product_name ORDER BY product_name, product_number, subcategory_name NULLS FIRST) AS product_name,
         first(product_number ORDER BY product_name, product_number, subcategory_name NULLS FIRST) AS product_number,
         first(subcategory_name ORDER BY product_name, product_number, subcategory_name NULLS FIRST) AS subcategory_name
  FROM enriched GROUP BY product_id)
SELECT t.product_id, m.product_name, m.product_number, m.subcategory_name,
       CAST(coalesce(m.n_matches, 0) AS BIGINT) AS n_matches, t.total_qty, t.total_amount
FROM totals t LEFT JOIN matches m USING (product_id) WHERE t.total_qty > 0
"""

PRODUCT_SALES_DOCUMENTED_SQL = """
SELECT s.product_id, p.product_name, p.product_number,
       CAST(sum(s.order_qty) AS BIGINT) AS total_qty, CAST(sum(s.line_total) AS DOUBLE) AS total_amount
FROM order_details s JOIN products p ON s.product_id = p.product_id
WHERE s.order_qty > 0
GROUP BY s.product_id, p.product_name, p.product_number
"""

PRODUCT_SALES_SUBCATEGORY_DOCUMENTED_SQL = f"""
WITH lookup AS ({SUBCATEGORY_LOOKUP_SQL})
SELECT s.product_id, p.product_name, p.product_number, l.subcategory_name,
       CAST(sum(s.order_qty) AS BIGINT) AS total_qty, CAST(sum(s.line_total) AS DOUBLE) AS total_amount
FROM order_details s JOIN products p ON s.product_id = p.product_id
JOIN lookup l ON p.product_subcategory_id = l.product_subcategory_id
WHERE s.order_qty > 0
GROUP BY s.product_id, p.product_name, p.product_number, l.subcategory_name
"""

UNION_TAGGED_SQL = """
SELECT product_id, 0 AS record_type, product_name, CAST(NULL AS INTEGER) AS order_qty FROM products
UNION ALL
SELECT product_id, 1 AS record_type, CAST(NULL AS VARCHAR) AS product_name, order_qty FROM order_details
"""

SECONDARY_SORT_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY product_id ORDER BY record_type) AS BIGINT) AS pos
FROM ({UNION_TAGGED_SQL})
"""

COLLECT_MATCHES_SQL = """
SELECT product_id, count(*) AS n_matches,
       list({'product_name': product_name, 'product_number': product_number}
            ORDER BY product_name, product_number) AS matches,
       string_agg(CAST(product_id AS VARCHAR) || ', ' || product_name || ', ' || product_number, ', '
                  ORDER BY product_name, product_number) AS prefix
FROM products GROUP BY product_id
"""

REDEFINED_SUBCATEGORIES_SQL = """
SELECT product_subcategory_id, count(*) AS n_lines, arg_max(subcategory_name, line_no) AS current_name,
       list(subcategory_name ORDER BY line_no)[1:-2] AS earlier_names
FROM product_subcategories GROUP BY 1 HAVING count(*) > 1
"""

UNKNOWN_SUBCATEGORY_PRODUCTS_SQL = """
SELECT product_id, product_name, product_subcategory_id, rowguid FROM products
WHERE product_subcategory_id > 0
  AND product_subcategory_id NOT IN (SELECT product_subcategory_id FROM product_subcategories)
"""
