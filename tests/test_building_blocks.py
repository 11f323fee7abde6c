import pytest

from loom.plans import building_blocks as BB
from loom.plans import landing as L
from loom.plans import sales
from loom.sources import delimited as D
from oracle import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (BB.sink_key_value_text, BB.SINK_KEY_VALUE_TEXT_SQL),
    (BB.project_delimited, BB.PROJECT_DELIMITED_SQL),
    (BB.default_missing_key, BB.DEFAULT_MISSING_KEY_SQL),
    (BB.having_positive_qty, BB.HAVING_POSITIVE_QTY_SQL),
    (BB.join_fact_dimension, BB.JOIN_FACT_DIMENSION_SQL),
    (BB.lookup_last_wins, BB.LOOKUP_LAST_WINS_SQL),
    (sales.collect_matches, sales.COLLECT_MATCHES_SQL),
    (L.landing_status_counts, L.LANDING_STATUS_COUNTS_SQL),
    (L.duplicate_landing_files, L.DUPLICATE_LANDING_FILES_SQL),
    (L.upsert_order_details, L.UPSERT_ORDER_DETAILS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(query(spark, base), con, sql)


def test_fold_case_matches_python(spark, sf001):
    want = [(r.doc_path, r.line_no, r.line.lower())
            for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect()]
    assert_same_rows(spark_rows(BB.fold_case(spark, sf001)), want)


def test_sort_by_key_orders_by_utf8_bytes(spark, sf001):
    words = [r.word for r in BB.sort_by_key(spark, sf001).collect()]
    assert words == sorted(words, key=lambda w: w.encode())


def test_report_text_lines_in_product_order(spark, sf001):
    got = [r.line for r in BB.sink_report_text(spark, sf001).collect()]
    want = [r.line for r in sales.format_report(spark, sf001).orderBy("product_id").collect()]
    assert got == want


def test_project_delimited_is_strict(spark):
    # Made-up delivered lines; the second holds a quantity that is no integer.
    lines = spark.createDataFrame([("a\tb\t1\t2",), ("a\tb\t1\t2.5",)], "line string")
    good = spark.createDataFrame([("a\tb\t1\t2\r",)], "line string")
    assert D.project_delimited(good, {"q": (3, "int")}).first().q == 2
    with pytest.raises(Exception, match="does not parse"):
        D.project_delimited(lines, {"q": (3, "int")}).collect()
    with pytest.raises(Exception, match="missing"):
        D.project_delimited(lines, {"q": (9, "int")}).collect()
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception, match="does not parse"):
            D.project_delimited(lines, {"q": (3, "int")}).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_text_scan_splits_on_every_line_end(spark, scratch):
    # A made-up file with a byte-order mark and LF, CRLF and CR line ends.
    path = f"{scratch}/t.txt"
    with open(path, "wb") as fh:
        fh.write(b"\xef\xbb\xbfone\ntwo\r\nthree\rfour")
    assert [r.line for r in BB.scan_text_lines_of(spark, path).collect()] == ["one", "two", "three", "four"]
