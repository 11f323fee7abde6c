"""The reduce-side join on generated products and sales (made up for the
test), checked against a direct Python implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from loom.plans import sales

NAMES = ["Tent", "Tent, 2p", "tent", "Été", "Zelt ", "Axe"]
PRODUCTS = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(NAMES), st.sampled_from(["A-1", "B-2", "a-1"])),
                    max_size=12)
SALES = st.lists(st.tuples(st.integers(1, 8), st.integers(-3, 5),
                           st.sampled_from([None, 1.5, 2.25, -1.0, 10.0, 0.5])), max_size=30)


def expected(products, sales_rows):
    totals = {}
    for pid, qty, amount in sales_rows:
        q, a, seen = totals.get(pid, (0, None, False))
        totals[pid] = (q + qty, a if amount is None else (amount if a is None else a + amount), True)
    rows, lines = {}, {}
    for pid, (qty, amount, _) in totals.items():
        if qty <= 0:
            continue
        matches = sorted(((n, m) for p, n, m in products if p == pid), key=lambda t: (t[0].encode(), t[1].encode()))
        first = matches[0] if matches else (None, None)
        rows[pid] = (first[0], first[1], len(matches), qty, amount)
        tail = f"{qty}, {'' if amount is None else repr(float(amount))}"
        prefix = ", ".join(f"{pid}, {n}, {m}" for n, m in matches)
        lines[pid] = f"{prefix}, {tail}" if prefix else tail
    return rows, lines


@settings(max_examples=12, deadline=None, derandomize=True)
@given(PRODUCTS, SALES)
def test_reduce_side_join_matches_python(spark, products, sales_rows):
    pr = spark.createDataFrame(products, "product_id long, product_name string, product_number string")
    od = spark.createDataFrame(sales_rows, "product_id long, order_qty int, line_total double")
    want_rows, want_lines = expected(products, sales_rows)
    got = {r.product_id: (r.product_name, r.product_number, r.n_matches, r.total_qty, r.total_amount)
           for r in sales.product_sales_frame(od, pr).collect()}
    assert got.keys() == want_rows.keys()
    for pid, (name, number, n, qty, amount) in want_rows.items():
        g = got[pid]
        assert g[:4] == (name, number, n, qty)
        assert (g[4] is None and amount is None) or abs(g[4] - amount) < 1e-9
    lines = {r.product_id: r.line for r in sales.report_lines_frame(od, pr).collect()}
    assert lines == want_lines


LOOKUP = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["Road", "road ", "Trail", "Old"])), max_size=8)
SUB_PRODUCTS = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(NAMES), st.sampled_from(["A-1", "B-2"]),
                                  st.sampled_from([None, 0, -1, 1, 2, 3, 4, 9])), max_size=10)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(SUB_PRODUCTS, SALES, LOOKUP)
def test_map_side_join_lenient_matches_python(spark, products, sales_rows, lookup_lines):
    pr = spark.createDataFrame(products, "product_id long, product_name string, product_number string, "
                                         "product_subcategory_id long")
    od = spark.createDataFrame(sales_rows, "product_id long, order_qty int, line_total double")
    lk_rows = [(sid, 1, name, i + 1) for i, (sid, name) in enumerate(lookup_lines)]
    lk = spark.createDataFrame(lk_rows, "product_subcategory_id long, product_category_id long, "
                                        "subcategory_name string, line_no long")
    lookup = {}
    for sid, _, name, _ in lk_rows:
        lookup[sid] = name
    enriched = [(p, n, m, "" if (s or 0) <= 0 else lookup.get(s)) for p, n, m, s in products]

    def key(t):
        return (t[0].encode(), t[1].encode(), b"" if t[2] is None else b"\x01" + t[2].encode())

    want_rows, _ = expected([(p, n, m) for p, n, m, _ in products], sales_rows)
    got = {r.product_id: r for r in sales.product_sales_subcategory_frame(
        od, pr, sales.subcategory_lookup_frame(lk), "null").collect()}
    assert got.keys() == want_rows.keys()
    for pid in want_rows:
        matches = sorted(((n, m, s) for p, n, m, s in enriched if p == pid), key=key)
        want_name = matches[0] if matches else (None, None, None)
        r = got[pid]
        assert (r.product_name, r.product_number, r.subcategory_name) == want_name
        assert r.n_matches == len(matches) and r.total_qty == want_rows[pid][3]
