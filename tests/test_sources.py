"""Strict positional scans and text sinks on made-up delivered lines."""

import pytest

from loom.functions.report import java_double_text
from loom.sources import delimited as D
from loom.sources import sinks

SALE = "\t".join(["1", "2", "", "3", "4", "1", "9.5", "0.0", "28.5", "g", "2024-01-01 00:00:00.000"])


def lines(spark, *texts):
    rows = [("f.tsv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_strict_sales_scan_reads_positions(spark):
    got = D.scan_sales_strict(lines(spark, SALE, SALE + "\r", SALE + "\textra")).collect()
    assert [(r.product_id, r.order_qty, r.line_total) for r in got] == [(4, 3, 28.5)] * 3


@pytest.mark.parametrize("bad", ["SalesOrderID\tSalesOrderDetailID\tx\tOrderQty\tProductID\tx\tx\tx\tLineTotal",
                                 "", "1\t2\t\t3.5\t4\t1\t9.5\t0.0\t28.5", "1\t2\t\t3\t4"])
def test_strict_sales_scan_fails_on_bad_line(spark, bad):
    with pytest.raises(Exception, match="unparseable sales line f.tsv:2"):
        D.scan_sales_strict(lines(spark, SALE, bad)).collect()


def test_strict_product_scan_accepts_empty_trailing_fields(spark):
    f = ["7", "Tent, 2p", "TE-1"] + ["x"] * 15 + [""] * 7
    got = D.scan_products_strict(lines(spark, "\t".join(f))).first()
    assert (got.product_id, got.product_name, got.product_number, got.subcategory_id) == (7, "Tent, 2p", "TE-1", None)
    with pytest.raises(Exception, match="unparseable product line"):
        D.scan_products_strict(lines(spark, "\t".join(f[:10]))).collect()


def test_strict_lookup_scan_keeps_file_order(spark):
    got = D.scan_subcategories_strict(lines(spark, "1\t1\tRoad \tg\td\r", "1\t1\troad\tg\td")).collect()
    assert [(r.subcategory_id, r.subcategory_name, r.pos) for r in got] == [(1, "Road ", 1), (1, "road", 2)]
    with pytest.raises(Exception, match="unparseable lookup line"):
        D.scan_subcategories_strict(lines(spark, "x\t1\tRoad")).collect()


def test_key_value_sink_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "word string, n long")
    sinks.sink_key_value_text(df, f"{scratch}/kv")
    assert [r.value for r in spark.read.text(f"{scratch}/kv").collect()] == ["a\t1", "b\t2"]
    with pytest.raises(sinks.OutputExistsError):
        sinks.sink_key_value_text(df, f"{scratch}/kv")


def test_report_sink_replaces_existing_folder(spark, scratch):
    first = spark.createDataFrame([(2, "two"), (1, "one")], "product_id long, line string")
    sinks.sink_report_text(first, f"{scratch}/r", order_by="product_id")
    second = spark.createDataFrame([(3, "three")], "product_id long, line string")
    sinks.sink_report_text(second, f"{scratch}/r", order_by="product_id")
    assert [r.value for r in spark.read.text(f"{scratch}/r").collect()] == ["three"]
    # A folder this library did not write is refused, not replaced.
    import os
    os.makedirs(f"{scratch}/foreign")
    with open(f"{scratch}/foreign/keep.txt", "w") as fh:
        fh.write("x")
    with pytest.raises(sinks.OutputExistsError):
        sinks.sink_report_text(second, f"{scratch}/foreign", order_by="product_id")
    assert os.path.exists(f"{scratch}/foreign/keep.txt")


def test_double_text_is_jvm_form(spark):
    df = spark.createDataFrame([(7.0,), (12.25,), (12345678.5,), (0.0001,), (None,)], "d double")
    assert [r[0] for r in df.select(java_double_text("d")).collect()] == ["7.0", "12.25", "1.23456785E7",
                                                                          "1.0E-4", None]


@pytest.mark.parametrize("path,marker", [("report", "_report_LOOM_REPORT"), ("out/report/", "out/_report_LOOM_REPORT"),
                                         ("/out/report", "/out/_report_LOOM_REPORT"), ("/report", "/_report_LOOM_REPORT")])
def test_marker_lies_beside_the_report(path, marker):
    assert sinks.unfinished_marker(path) == marker
