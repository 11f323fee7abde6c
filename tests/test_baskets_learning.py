from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loom.operators.baskets import frequent_itemsets
from loom.plans import baskets as BK
from loom.plans import learning as LL
from oracle import assert_matches_sql, assert_same_rows, spark_rows


def py_baskets(con):
    rows = con.execute(f"SELECT sales_order_id, list(product_id) FROM {BK._BASKETS} GROUP BY 1").fetchall()
    return [frozenset(items) for _, items in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(BK.product_pairs_in_orders(spark, base), con, BK.PRODUCT_PAIRS_IN_ORDERS_SQL)


def apriori(baskets, min_count, max_size):
    counts = Counter(i for b in baskets for i in b)
    level = {frozenset([i]): n for i, n in counts.items() if n >= min_count}
    out = dict(level)
    k = 1
    while level and k < max_size:
        k += 1
        items = sorted({i for s in level for i in s})
        cands = Counter()
        for b in baskets:
            present = [i for i in items if i in b]
            for c in combinations(present, k):
                fs = frozenset(c)
                if all(fs - {x} in level for x in fs):
                    cands[fs] += 1
        level = {s: n for s, n in cands.items() if n >= min_count}
        out.update(level)
    return out


def test_frequent_sets_match_apriori(spark, sf001, duck_sf001):
    baskets = py_baskets(duck_sf001)
    min_support = 0.002
    import math
    min_count = math.ceil(min_support * len(baskets))
    want = apriori(baskets, min_count, 4)
    got = BK.frequent_product_sets(spark, sf001, min_support=min_support, max_size=4).collect()
    assert {tuple(r["items"]): r["n_orders"] for r in got} == {tuple(sorted(s)): n for s, n in want.items()}
    for r in got:
        assert r["support"] == pytest.approx(r["n_orders"] / len(baskets))


def test_sets_above_the_largest_size_are_never_formed(spark):
    # Two orders share 200 products, so every one of their 2**200 sets is frequent.
    rows = [(order, product) for order in (1, 2) for product in range(200)] + [(3, 1), (3, 500), (4, None)]
    items = spark.createDataFrame(rows, "o long, p long")
    got = {tuple(r["items"]): (r["n_orders"], r["support"]) for r in frequent_itemsets(items, "o", "p", 0.5, 2).collect()}
    want = {c: (2, 0.5) for size in (1, 2) for c in combinations(range(200), size)}
    assert got == want | {(1,): (3, 0.75)}
    assert frequent_itemsets(items.limit(0), "o", "p", 0.5, 3).collect() == []


def test_affinity_groups_match_union_find(spark, sf001, duck_sf001):
    edges = duck_sf001.execute(BK.PRODUCT_PAIRS_IN_ORDERS_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    want = [(v, min(members), len(members)) for members in comps.values() for v in members]
    assert_same_rows(spark_rows(BK.product_affinity_groups(spark, sf001)), want)


def test_connected_components_on_small_graph(spark):
    from loom.operators.baskets import connected_components
    edges = spark.createDataFrame([(5, 9), (9, 2), (7, 8), (11, 12), (12, 13), (13, 14)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {5: 2, 9: 2, 2: 2, 7: 7, 8: 7, 11: 11, 12: 11, 13: 11, 14: 11}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_subcategory_holdout_accuracy(spark, scale):
    from oracle import scale_dir
    assert LL.holdout_accuracy(spark, scale_dir(scale)) >= 0.9


def test_subcategory_prediction_ignores_case_and_blanks(spark, sf001):
    pred = LL.subcategory_from_name(spark, sf001)
    current = spark.read.parquet(f"{sf001}/products.parquet").select("product_id").distinct()
    assert pred.count() == current.count()
    assert pred.where(F.col("predicted_subcategory_id").isNull()).count() == 0
    from loom.plans.cleaning import current_products_frame
    from loom.plans.sales import subcategory_lookup_frame
    from loom.sources import tables as T
    cur = current_products_frame(T.products(spark, sf001),
                                 ["product_id", "product_name", "product_subcategory_id", "modified_date"])
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, sf001))
    shouted = cur.withColumn("product_name", F.concat(F.lit("  "), F.upper("product_name"), F.lit(" ")))
    a = {r.product_id: r.predicted_subcategory_id for r in LL.subcategory_from_name_frame(cur, lookup).collect()}
    b = {r.product_id: r.predicted_subcategory_id for r in LL.subcategory_from_name_frame(shouted, lookup).collect()}
    same = sum(a[k] == b[k] for k in a)
    assert same == len(a)


def test_forecast_covers_horizon(spark, sf001):
    f = LL.daily_product_demand_forecast(spark, sf001, horizon_days=30)
    rows = f.collect()
    per_product = Counter(r.product_id for r in rows)
    assert per_product and set(per_product.values()) == {30}
    assert all(r.forecast_units >= 0 for r in rows)
    days = sorted({r.forecast_day for r in rows})
    assert len(days) == 30


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_zero_and_flat_on_held_out_month(spark, scale):
    from oracle import scale_dir
    from loom.sources import tables as T
    daily = LL.daily_demand_frame(T.order_details(spark, scale_dir(scale)))
    r = LL.forecast_backtest(daily, 30).first()
    print(scale, r)
    assert r.rmse < r.rmse_zero and r.month_mae < r.month_mae_zero
    assert r.rmse <= r.rmse_flat * 1.1 and r.month_mae <= r.month_mae_flat * 1.1


def test_connected_components_on_a_long_path(spark):
    from loom.operators.baskets import connected_components
    # A 200-vertex path in scrambled id order plus a separate triangle.
    ids = [(i * 37) % 211 + 1000 for i in range(200)]
    edges = [(a, b) for a, b in zip(ids, ids[1:])] + [(5, 6), (6, 7), (7, 5)]
    got = {r.vertex: r.component for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{v: min(ids) for v in ids}, 5: 5, 6: 5, 7: 5}


def test_finished_components_take_few_stages(spark):
    from loom.operators.baskets import connected_components
    edges = [(100 * k, 100 * k + i) for k in range(1, 20) for i in range(1, 10)]
    spark.sparkContext.setJobGroup("stars", "components that are stars already")
    try:
        got = {r.vertex: r.component for r in
               connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {**{a: a for a, _ in edges}, **{b: a for a, b in edges}}
    jobs = spark.sparkContext.statusTracker()
    assert sum(len(jobs.getJobInfo(j).stageIds) for j in jobs.getJobIdsForGroup("stars")) <= 12
