import pytest

from loom.operators.relational import MissingLookupKeyError
from loom.plans import sales
from oracle import assert_matches_sql

CASES = [
    (sales.product_totals, sales.PRODUCT_TOTALS_SQL),
    (sales.order_lines_per_product, sales.ORDER_LINES_PER_PRODUCT_SQL),
    (sales.subcategory_lookup, sales.SUBCATEGORY_LOOKUP_SQL),
    (sales.enrich_products_subcategory, sales.ENRICH_PRODUCTS_SQL),
    (sales.product_sales, sales.PRODUCT_SALES_SQL),
    (sales.product_sales_subcategory, sales.PRODUCT_SALES_SUBCATEGORY_SQL),
    (sales.product_sales_subcategory_lenient, sales.PRODUCT_SALES_SUBCATEGORY_SQL),
    (sales.product_sales_documented, sales.PRODUCT_SALES_DOCUMENTED_SQL),
    (sales.product_sales_subcategory_documented, sales.PRODUCT_SALES_SUBCATEGORY_DOCUMENTED_SQL),
    (sales.union_tagged, sales.UNION_TAGGED_SQL),
    (sales.secondary_sort, sales.SECONDARY_SORT_SQL),
    (sales.redefined_subcategories, sales.REDEFINED_SUBCATEGORIES_SQL),
    (sales.unknown_subcategory_products, sales.UNKNOWN_SUBCATEGORY_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd), duck_odd, sql)


def test_unknown_positive_subcategory_fails_the_map_side_join(spark):
    # Made-up products: id 3 names subcategory 99, which the lookup lacks.
    products = spark.createDataFrame(
        [(1, "A", "A-1", 1), (2, "B", "B-2", None), (3, "C", "C-3", 99), (4, "D", "D-4", -1)],
        "product_id long, product_name string, product_number string, product_subcategory_id long")
    lookup = spark.createDataFrame([(1, 1, "Road")], "product_subcategory_id long, product_category_id long, "
                                                     "subcategory_name string")
    with pytest.raises(MissingLookupKeyError):
        sales.enrich_products_frame(products, lookup, "error").collect()
    lenient = {r.product_id: r.subcategory_name for r in sales.enrich_products_frame(products, lookup, "null").collect()}
    assert lenient == {1: "Road", 2: "", 3: None, 4: ""}
    # A product without sales still fails the job.
    order_details = spark.createDataFrame([(1, 2, 5.0)], "product_id long, order_qty int, line_total double")
    with pytest.raises(MissingLookupKeyError):
        sales.product_sales_subcategory_frame(order_details, products, lookup, "error").collect()
    got = sales.product_sales_subcategory_frame(order_details, products, lookup, "null").collect()
    assert [(r.product_id, r.subcategory_name, r.total_qty) for r in got] == [(1, "Road", 2)]


def test_secondary_sort_colocates_and_orders_partitions(spark, sf001):
    df = sales.secondary_sort(spark, sf001)
    parts = df.select("product_id", "record_type").rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        keys = [(r.product_id, r.record_type) for r in rows]
        assert keys == sorted(keys)
        for pid, _ in keys:
            assert seen.setdefault(pid, i) == i
    assert sum(len(p) for p in parts) == df.count()
