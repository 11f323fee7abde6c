"""Plan shapes and laws that must hold whatever the data."""

import pytest
from pyspark.sql import functions as F

from loom.plans import baskets, cleaning, reports, sales, wordcount
from loom.sources import tables as T
from oracle import assert_same_rows, spark_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast(spark, sf001):
    lookup = sales.subcategory_lookup_frame(T.product_subcategories(spark, sf001))
    enriched = sales.enrich_products_frame(T.products(spark, sf001), lookup)
    assert "BroadcastHashJoin" in plan_text(enriched) or "BroadcastExchange" in plan_text(enriched)


def test_word_count_has_one_exchange_and_partial_counts(spark, sf001):
    counts = wordcount.count_words_frame(T.corpus_lines(spark, sf001).select("line"))
    text = counts._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1
    assert "partial_count" in text


def test_sales_are_aggregated_before_the_join(spark, sf001):
    df = sales.product_sales_frame(T.order_details(spark, sf001), T.products(spark, sf001))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join")
    assert join_at >= 0 and "Aggregate" in text[join_at:]


def test_row_filter_reaches_the_scan(spark, sf001):
    df = sales.product_sales_documented(spark, sf001)
    assert "GreaterThan(order_qty,0)" in plan_text(df)


@pytest.mark.parametrize("query", [sales.product_sales_documented, wordcount.tokenize, reports.daily_sales,
                                   cleaning.current_products, sales.union_tagged])
def test_no_python_in_plans(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_results_do_not_depend_on_partition_count(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(wordcount.count_words_frame(T.corpus_lines(spark, sf001).repartition(7)))
        b = spark_rows(sales.product_sales_frame(T.order_details(spark, sf001).repartition(5),
                                                 T.products(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert_same_rows(a, spark_rows(wordcount.count_words_frame(T.corpus_lines(spark, sf001))))
        assert_same_rows(b, spark_rows(sales.product_sales_frame(T.order_details(spark, sf001),
                                                                 T.products(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_subcategory_job_keeps_the_reduce_side_totals(spark, sf001):
    od, pr = T.order_details(spark, sf001), T.products(spark, sf001)
    lookup = sales.subcategory_lookup_frame(T.product_subcategories(spark, sf001))
    a = sales.product_sales_frame(od, pr).select("product_id", "n_matches", "total_qty", "total_amount")
    b = sales.product_sales_subcategory_frame(od, pr, lookup).select(
        "product_id", "n_matches", "total_qty", "total_amount")
    assert_same_rows(spark_rows(a), spark_rows(b))


def test_code_and_documented_joins_agree_on_clean_input(spark, sf001):
    # Clean input: one row per product id and only positive quantities of known products.
    pr = cleaning.current_products_frame(T.products(spark, sf001), ["product_id", "product_name", "product_number",
                                                                  "product_subcategory_id", "modified_date"])
    od = T.order_details(spark, sf001).where(F.col("order_qty") > 0).join(pr.select("product_id"), "product_id",
                                                                         "left_semi")
    code = sales.product_sales_frame(od, pr).drop("n_matches")
    documented = sales.documented_frame(od, pr)
    assert_same_rows(spark_rows(code), spark_rows(documented))


def test_input_words_equals_sum_of_counts(spark, sf001, scratch):
    lines = T.corpus_lines(spark, sf001).select("line")
    run = wordcount.run_word_count(lines, f"{scratch}/wc", case_sensitive=False)
    assert run.input_words == run.counts.agg(F.sum("n")).first()[0]
    assert run.input_words == wordcount.input_words_frame(lines, True).first()[0]


def test_broadcast_only_within_bounds(spark):
    from loom.operators.relational import checked_broadcast, estimated_size
    df = spark.createDataFrame([(1, "abc"), (2, None)], "k long, v string")
    assert estimated_size(df) == (2, 2 * (16 + 8) + 3)
    fact = spark.range(100).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = fact.join(checked_broadcast(df), "k")
        assert "BroadcastHashJoin" in plan_text(small)
        big = fact.join(checked_broadcast(df, max_rows=1), "k")
        assert "BroadcastHashJoin" not in plan_text(big)
        big = fact.join(checked_broadcast(df, max_bytes=10), "k")
        assert "BroadcastHashJoin" not in plan_text(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_calendar_results_do_not_depend_on_session_time_zone(spark, sf001):
    base = spark_rows(reports.daily_sales(spark, sf001))
    late = spark_rows(cleaning.late_order_details(spark, sf001))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same_rows(spark_rows(reports.daily_sales(spark, sf001)), base)
        assert_same_rows(spark_rows(cleaning.late_order_details(spark, sf001)), late)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latest_by_picks_the_greatest_order_tuple(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from loom.operators.relational import latest_by

    rows_strategy = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3)),
                                       st.integers(1, 3), st.sampled_from(["a", "b", "B"])), min_size=1, max_size=25)

    @settings(max_examples=10, deadline=None, derandomize=True)
    @given(rows_strategy)
    def check(rows):
        # Made-up versions of a few keys; a payload derived from every field
        # makes rows that tie on all order fields exact copies.
        data = [(k, m, r, g, f"{k}{m}{r}{g}") for k, m, r, g in rows]
        df = spark.createDataFrame(data, "k int, m int, r int, g string, payload string")
        got = {x.k: x.payload for x in latest_by(df, "k", ["m", "r", "g"], ["k", "payload"]).collect()}

        def order(t):
            return tuple((0,) if v is None else (1, v) for v in t[1:4])

        want = {}
        for t in data:
            if t[0] not in want or order(t) > order(want[t[0]]):
                want[t[0]] = t
        assert got == {k: t[4] for k, t in want.items()}

    check()


def test_basket_and_keyword_queries_work_on_staged_tables(spark, sf001):
    for query, table in ((baskets.product_pairs_in_orders, "order_details"), (wordcount.document_keywords, "corpus_lines")):
        files = query(spark, sf001).inputFiles()
        assert files and not any(table in f for f in files)


def test_duplicate_lines_are_shuffled_once(spark, sf001):
    assert plan_text(cleaning.duplicate_order_lines(spark, sf001)).count("Exchange") == 1


def test_revenue_ranks_run_over_many_ranges(spark, sf001):
    rows = reports.product_rank_in_subcategory(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["subcategory_id"], []).append(r)
    for group in groups.values():
        group.sort(key=lambda r: (-r["total_amount"], r["product_id"]))
        assert [r["rank"] for r in group] == list(range(1, len(group) + 1))
        assert abs(sum(r["share"] for r in group) - 1) < 1e-9
