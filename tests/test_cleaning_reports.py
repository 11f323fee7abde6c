import math

import pytest
from pyspark.sql import functions as F

from loom.plans import cleaning as C
from loom.plans import reports as P
from oracle import assert_matches_sql

CASES = [
    (C.latest_order_details, C.LATEST_ORDER_DETAILS_SQL),
    (C.current_products, C.CURRENT_PRODUCTS_SQL),
    (C.duplicate_order_lines, C.DUPLICATE_ORDER_LINES_SQL),
    (C.duplicate_product_ids, C.DUPLICATE_PRODUCT_IDS_SQL),
    (C.orphan_order_details, C.ORPHAN_ORDER_DETAILS_SQL),
    (C.products_without_sales, C.PRODUCTS_WITHOUT_SALES_SQL),
    (C.line_total_mismatch, C.LINE_TOTAL_MISMATCH_SQL),
    (C.late_order_details, C.LATE_ORDER_DETAILS_SQL),
    (C.sales_outside_sell_period, C.SALES_OUTSIDE_SELL_PERIOD_SQL),
    (C.product_sales_current, C.PRODUCT_SALES_CURRENT_SQL),
    (P.daily_sales, P.DAILY_SALES_SQL),
    (P.monthly_sales_by_subcategory, P.MONTHLY_SALES_BY_SUBCATEGORY_SQL),
    (P.sales_by_subcategory, P.SALES_BY_SUBCATEGORY_SQL),
    (P.sales_by_category, P.SALES_BY_CATEGORY_SQL),
    (P.top_products_by_revenue, P.TOP_PRODUCTS_BY_REVENUE_SQL),
    (P.product_rank_in_subcategory, P.PRODUCT_RANK_IN_SUBCATEGORY_SQL),
    (P.order_totals, P.ORDER_TOTALS_SQL),
    (P.product_running_revenue, P.PRODUCT_RUNNING_REVENUE_SQL),
    (P.returns_by_product, P.RETURNS_BY_PRODUCT_SQL),
    (P.special_offer_sales, P.SPECIAL_OFFER_SALES_SQL),
    (P.price_history, P.PRICE_HISTORY_SQL),
    (P.order_size_histogram, P.ORDER_SIZE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(query(spark, base), con, sql, rel=1e-7)


def test_quantiles_are_actual_values_within_rank_error(spark, sf001, duck_sf001):
    got = {r.product_id: r for r in P.approx_line_total_quantiles(spark, sf001).collect()}
    rows = duck_sf001.execute(
        "SELECT product_id, list(line_total ORDER BY line_total) FROM order_details "
        "WHERE line_total IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {pid for pid, _ in rows}
    for pid, values in rows:
        r = got[pid]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)


def test_approx_orders_per_product(spark, sf001, duck_sf001):
    exact = dict(duck_sf001.execute(
        "SELECT product_id, count(DISTINCT sales_order_id) FROM order_details GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_orders for r in P.approx_orders_per_product(spark, sf001).collect()}
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= (1 if n <= 100 else 0.05 * n)


def test_sample_is_bernoulli_and_repeatable(spark, sf001):
    base = spark.read.parquet(f"{sf001}/order_details.parquet")
    n = base.count()
    a = P.sample_order_details(spark, sf001, 0.1, seed=7)
    b = P.sample_order_details(spark, sf001, 0.1, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert abs(len(rows_a) - n * 0.1) <= 5 * math.sqrt(n * 0.1 * 0.9)
    cols = a.columns
    full = base.select(*cols).groupBy(*cols).count().collect()
    counts = {tuple(r[c] for c in cols): r["count"] for r in full}
    picked = a.groupBy(*cols).count().collect()
    for r in picked:
        assert r["count"] <= counts[tuple(r[c] for c in cols)]
    # The same rows come back when the input is read in many small splits.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        again = P.sample_order_details(spark, sf001, 0.1, seed=7)
        assert again.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, again.collect()), key=repr) == rows_a
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    other = P.sample_order_details(spark, sf001, 0.1, seed=8)
    assert sorted(map(tuple, other.collect()), key=repr) != rows_a


def test_latest_table_is_written_once_per_id(spark, sf001, scratch):
    out = C.latest_order_details(spark, sf001, output_dir=f"{scratch}/latest")
    assert out.count() == out.select("sales_order_detail_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/latest").count() == out.count()
