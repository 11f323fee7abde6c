import pytest
from pyspark.sql import functions as F

from loom.plans import landing as L
from loom.sources import delimited as D
from oracle import assert_matches_sql, assert_same_rows, scale_dir, spark_rows

CASES = [
    (L.validate_landing_lines, L.VALIDATE_LANDING_LINES_SQL),
    (L.landing_file_summary, L.LANDING_FILE_SUMMARY_SQL),
    (L.load_order_detail_files, L.LOAD_ORDER_DETAIL_FILES_SQL),
    (L.load_product_files, L.LOAD_PRODUCT_FILES_SQL),
    (L.scan_subcategories_tsv, L.SCAN_SUBCATEGORIES_TSV_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(query(spark, base), con, sql)


@pytest.mark.parametrize("query", [L.scan_sales_tsv, L.scan_products_tsv])
def test_strict_scans_fail_on_bad_lines(spark, sf001, query):
    with pytest.raises(Exception, match="unparseable"):
        query(spark, sf001).collect()


def test_duplicate_delivery_found(spark):
    from oracle import duck_for
    base = scale_dir("sf0.1")
    con = duck_for(base)
    want = con.execute(f"""
        WITH ok AS (SELECT feed, file_name, list(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END
                                                 ORDER BY CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END)
                      AS content
                    FROM {L._STATUS} WHERE status = 'ok' GROUP BY 1, 2)
        SELECT a.file_name, min(b.file_name) FROM ok a JOIN ok b
          ON a.feed = b.feed AND a.content = b.content AND b.file_name < a.file_name
        GROUP BY 1""").fetchall()
    got = spark_rows(L.duplicate_landing_files(spark, base))
    assert got and sorted(got) == sorted(want)


def _landing(spark, rows):
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, line string")


def _f2_landing(spark):
    # Made-up delivered product, sales and lookup lines; other fields hold "x".
    def product(pid, name, number, sub):
        f = ["x"] * 25
        f[0], f[1], f[2], f[18] = str(pid), name, number, sub
        return "\t".join(f)

    def sale(pid, qty, total):
        f = ["x"] * 11
        f[3], f[4], f[8] = str(qty), str(pid), total
        return "\t".join(f)

    products = [(1, "Alpha", "A-1", "1"), (2, "Beta", "B-2", ""), (3, "Gamma", "G-3", "2"),
                (4, "Delta", "D-4", "2"), (5, "Echo, 58", "E-5", "2"), (6, "Fox", "F-6", "1"),
                (6, "Fox2", "F-7", "2")]
    sales = [(1, 2, "10.5"), (1, 3, "4.25"), (1, -1, "-2.5"), (2, 1, "7.0"), (4, 2, "5.0"),
             (4, -2, "-5.0"), (5, 1, "12345678.5"), (6, 4, "8.0"), (9, 3, "1.5")]
    lookup = [(1, "Road"), (2, "Old"), (2, "Trail")]
    rows = [("product", "p.tsv", i + 1, product(*p)) for i, p in enumerate(products)]
    rows += [("sales_order_detail", "s.tsv", i + 1, sale(*s)) for i, s in enumerate(sales)]
    rows += [("product_subcategory", "c.tsv", i + 1, f"{k}\tx\t{v}\tx\tx\r") for i, (k, v) in enumerate(lookup)]
    # A header and a blank line, both quarantined rather than fatal.
    rows += [("sales_order_detail", "s.tsv", 100, "SalesOrderID\tx"), ("sales_order_detail", "s.tsv", 101, "")]
    return _landing(spark, rows)


def test_report_lines_golden(spark):
    landing = _f2_landing(spark)
    got = [r.line for r in L.product_sales_report_lines(landing).orderBy("product_id").collect()]
    assert got == ["1, Alpha, A-1, 4, 12.25", "2, Beta, B-2, 1, 7.0", "5, Echo, 58, E-5, 1, 1.23456785E7",
                   "6, Fox, F-6, 6, Fox2, F-7, 4, 8.0", "3, 1.5"]
    got = [r.line for r in L.product_sales_report_lines(landing, True).orderBy("product_id").collect()]
    assert got == ["1, Alpha, A-1, Road, 4, 12.25", "2, Beta, B-2, , 1, 7.0",
                   "5, Echo, 58, E-5, Trail, 1, 1.23456785E7",
                   "6, Fox, F-6, Road, 6, Fox2, F-7, Trail, 4, 8.0", "3, 1.5"]


def test_unknown_subcategory_product_is_quarantined(spark):
    f = ["x"] * 25
    f[0], f[1], f[2], f[18] = "7", "Odd", "O-7", "99"
    extra = _landing(spark, [("product", "p.tsv", 50, "\t".join(f))])
    landing = _f2_landing(spark).unionByName(extra)
    bad = L.unknown_subcategory_lines(landing).collect()
    assert [(r.line_no, r.status) for r in bad] == [(50, "unknown_subcategory")]


def test_line_status_rules(spark):
    # Made-up delivered lines, one per status rule.
    ok_sale = "\t".join(["1", "2", "", "3", "4", "1", "9.5", "0.0", "28.5", "g", "2024-01-01 00:00:00.000"])
    rows = [
        ("sales_order_detail", "a", 1, ok_sale + "\r"),
        ("sales_order_detail", "a", 2, "\r"),
        ("sales_order_detail", "a", 3, "SalesOrderID\tSalesOrderDetailID"),
        ("sales_order_detail", "a", 4, ok_sale + "\textra"),
        ("sales_order_detail", "a", 5, ok_sale.replace("\t3\t", "\t3.5\t")),
        ("sales_order_detail", "a", 6, ok_sale.replace("\t4\t", "\tN/A\t")),
        ("product_subcategory", "b", 1, "x\t1\tName\tg\td"),
    ]
    got = {(r.file_name, r.line_no): r.status for r in L.validated_frame(_landing(spark, rows)).collect()}
    assert got == {("a", 1): "ok", ("a", 2): "blank", ("a", 3): "header", ("a", 4): "bad_field_count",
                   ("a", 5): "bad_number", ("a", 6): "bad_number", ("b", 1): "bad_number"}
    typed = D.parse_sales_lines(L.validated_frame(_landing(spark, rows[:1]))).first()
    assert typed.carrier_tracking_number is None and typed.order_qty == 3 and typed.line_total == 28.5
    assert typed.modified_date.isoformat() == "2024-01-01T00:00:00"


def test_loads_are_idempotent(spark, sf001, scratch):
    first = L.load_order_detail_files(spark, sf001, f"{scratch}/t", f"{scratch}/q").count()
    again = L.load_order_detail_files(spark, sf001, f"{scratch}/t", f"{scratch}/q")
    assert again.count() == first
    assert again.select("file_name", "line_no").distinct().count() == first
    assert spark.read.parquet(f"{scratch}/q").count() == \
        spark.read.parquet(f"{scratch}/q").select("file_name", "line_no").distinct().count()


def test_upsert_merge_rules_and_idempotence(spark):
    cols = "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, " \
           "order_qty int, product_id bigint, special_offer_id int, unit_price double, " \
           "unit_price_discount double, line_total double, rowguid string, modified_date timestamp, " \
           "received_at timestamp"
    import datetime as dt
    # Made-up target and delivered versions of four order lines.
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame([
        (1, 10, None, 1, 5, 1, 1.0, 0.0, 1.0, "b", t0, t0),
        (1, 11, None, 1, 5, 1, 1.0, 0.0, 1.0, "b", t0, t0),
        (1, 12, None, 1, 5, 1, 1.0, 0.0, 1.0, "b", t1, t1)], cols)
    source = spark.createDataFrame([
        (1, 10, None, 2, 5, 1, 1.0, 0.0, 2.0, "a", t1, None),
        (1, 11, None, 3, 5, 1, 1.0, 0.0, 3.0, "z", t0, None),
        (1, 12, None, 4, 5, 1, 1.0, 0.0, 4.0, "c", t0, None),
        (1, 13, None, 5, 5, 1, 1.0, 0.0, 5.0, "a", t0, None),
        (1, 13, None, 6, 5, 1, 1.0, 0.0, 6.0, "b", t0, None)], cols)
    merged = L.merge_latest(target, source)
    got = {r.sales_order_detail_id: r.order_qty for r in merged.collect()}
    assert got == {10: 2, 11: 1, 12: 1, 13: 6}
    again = L.merge_latest(merged, source)
    assert_same_rows(spark_rows(again), spark_rows(merged))


def test_duplicate_files_are_compared_as_line_multisets(spark):
    # Made-up delivered sales files; "c.tsv" differs from "a.tsv" only in the multiset of its lines.
    sale = lambda qty: "\t".join(["1", "2", "", str(qty), "4", "1", "9.5", "0.0", "28.5", "g", "d"])
    rows = []
    for name, qtys in [("b.tsv", [1, 2, 2]), ("a.tsv", [2, 1, 2]), ("c.tsv", [2, 1, 1]), ("d.tsv", [2, 2, 1])]:
        rows += [("sales_order_detail", name, i + 1, sale(q)) for i, q in enumerate(qtys)]
    # A resend with CR line ends and a header line is still a copy; header-only files never are.
    rows += [("sales_order_detail", "e.tsv", 1, "SalesOrderID\tx")]
    rows += [("sales_order_detail", "f.tsv", i + 2, sale(q) + "\r") for i, q in enumerate([2, 2, 1])]
    rows += [("sales_order_detail", "f.tsv", 1, "SalesOrderID\tx"), ("sales_order_detail", "g.tsv", 1, "SalesOrderID\tx")]
    got = sorted(map(tuple, L.duplicate_files_frame(_landing(spark, rows)).collect()))
    assert got == [("b.tsv", "a.tsv"), ("d.tsv", "a.tsv"), ("f.tsv", "a.tsv")]
