"""Jobs over past versions, the sales mart, the word index and clean deliveries.

All rows built here are made up for the tests."""

import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loom.operators.timelines import as_of_join
from loom.plans import delivery, history, landing, mart, word_index, wordcount
from loom.sources import delimited as D
from oracle import assert_matches_sql, spark_rows

CASES = [
    (history.order_details_as_sold, history.ORDER_DETAILS_AS_SOLD_SQL),
    (history.product_delivery_changes, history.PRODUCT_DELIVERY_CHANGES_SQL),
    (history.order_detail_retention, history.ORDER_DETAIL_RETENTION_SQL),
    (mart.refresh_sales_mart, mart.REFRESH_SALES_MART_SQL),
    (delivery.clean_delivered_files, delivery.CLEAN_DELIVERED_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(query(spark, base), con, sql)


def test_as_of_join_equals_a_plain_search_and_spreads_a_hot_key(spark):
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    moment = lambda: start + timedelta(days=rng.randint(-40, 700), seconds=rng.choice([0, 1]))
    versions = [(rng.choice([1, 1, 2, 3, None]), rng.choice([moment(), None]), f"g{i:03d}", f"v{i}") for i in range(120)]
    versions += versions[:5] + [(1, versions[0][1], "zz", "tie")]
    facts = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([moment(), moment(), moment(), None])) for i in range(1500)]
    facts += [(2000 + i, v[0], v[1]) for i, v in enumerate(versions)]  # exactly at a definition's time
    v = spark.createDataFrame(versions, "k int, t timestamp, guid string, name string")
    f = spark.createDataFrame(facts, "id int, k int, t timestamp")
    joined = as_of_join(f, v, "k", "t", "guid", {"name": "valid_name", "t": "valid_from"}, range_days=30)

    def plain(k, t):
        known = [(vt, guid, name) for vk, vt, guid, name in versions if None not in (k, t, vt) and vk == k and vt <= t]
        return max(known)[::-2] if known else (None, None)

    want = {i: plain(k, t) for i, k, t in facts}
    rows = joined.collect()
    assert len(rows) == len(facts)
    assert {r["id"]: (r["valid_name"], r["valid_from"]) for r in rows} == want
    ranges = f.where("k = 1").select(F.floor(F.unix_micros("t") / (30 * 86_400_000_000))).distinct().count()
    assert ranges > 20  # so many parts may hold the most frequent key


def test_later_definition_changes_no_past_sale(spark, sf001):
    base = history.as_of_join
    lines = spark.createDataFrame([(1, 7, datetime(2024, 5, 1))], "id int, product_id int, t timestamp")
    old = [(7, datetime(2024, 1, 1), "a", "old")]
    new = old + [(7, datetime(2024, 5, 2), "b", "new")]
    got = [base(lines, spark.createDataFrame(d, "product_id int, t timestamp, g string, n string"), "product_id", "t", "g",
                {"n": "n"}).collect() for d in (old, new)]
    assert got[0] == got[1]


def test_retention_equals_a_plain_version(spark):
    rng = random.Random(6)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(1500):
        table = rng.choice(["a"] * 8 + ["b", "c"])
        kind = rng.choice(["batch"] * 9 + ["snapshot", "other"])
        began = start + timedelta(minutes=rng.randint(0, 60_000))
        rows.append((table, f"f{i}", kind, rng.randint(0, 4000), began, rng.choice([None, began + timedelta(minutes=5)])))
    frame = spark.createDataFrame(rows, "table_path string, folder string, kind string, batch_id long, "
                                        "created_at timestamp, completed_at timestamp")
    as_of = start + timedelta(days=30)
    want = {}
    for t, folder, kind, b, _, _ in rows:
        ends = [e for t2, _, k2, b2, _, e in rows if k2 == "snapshot" and t2 == t and b2 >= b and e]
        if kind == "batch" and ends:
            free = min(ends) + timedelta(hours=12)
            want[t, folder] = (free, free <= as_of)
    utc = lambda t: t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t
    got = history.removable_folders(frame, 12, as_of)
    got = got.withColumn("removable_from", F.unix_micros("removable_from")).collect()
    assert {(r["table_path"], r["folder"]): (r["removable_from"], r["removable"]) for r in got} == {
        k: (round(utc(t).timestamp() * 1e6), r) for k, (t, r) in want.items()}


def test_changes_between_versions_by_hand(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 2.0), (5, None, None)], "k int, n string, p double")
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 2.0), (5, None, 0.0)], "k int, n string, p double")
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in history.changed_rows(old, new, "k", ["n", "p"]).collect()}
    assert got == {2: ("changed", ["n", "p"]), 3: ("missing", []), 4: ("added", []), 5: ("changed", ["p"])}


def test_mart_survives_a_stop_and_a_second_delivery(spark, sf001, scratch, monkeypatch):
    folders = [f"{scratch}/{x}" for x in ("orders", "mart", "quarantine")]
    first = mart.run_refresh(spark, sf001, *folders)
    want = sorted(spark_rows(first.mart), key=repr)
    assert first.lines_read == first.lines_merged + first.lines_quarantined
    assert first.lines_quarantined == spark.read.parquet(folders[2]).count()
    assert first.rows_published == len(want)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # stops after the order lines are merged
        m.setattr(mart, "mart_rows", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            mart.run_refresh(spark, sf001, *folders)
    assert sorted(spark_rows(mart.published_mart(spark, folders[1])), key=repr) == want
    again = mart.run_refresh(spark, sf001, *folders)
    assert sorted(spark_rows(again.mart), key=repr) == want
    assert spark.read.parquet(folders[2]).count() == first.lines_quarantined
    assert mart.published_mart(spark, f"{scratch}/none") is None


def test_word_index_agrees_with_the_word_count(spark, sf001):
    index = word_index.word_line_index(spark, sf001)
    per_word = index.groupBy("word").agg(F.sum("n").alias("n"))
    want = wordcount.word_count_case_insensitive(spark, sf001)
    assert sorted(spark_rows(per_word)) == sorted(spark_rows(want))
    assert index.where((F.size("line_nos") == 0) | (F.col("n") < F.size("line_nos"))).count() == 0


def test_word_index_by_hand_and_small_reads(spark, scratch):
    rows = [("f1", 1, "Sun sun moon"), ("f1", 2, " "), ("f1", 10, "the SUN, sun"), ("f2", 3, "sun"), ("f3", 1, "")]
    rows += [(f"g{i % 7}", i, f"w{i} w{i * 7 % 400} x") for i in range(400)]
    lines = spark.createDataFrame(rows, "doc_path string, line_no long, line string")
    path = f"{scratch}/index"
    whole = word_index.write_word_index(lines, path)
    found = word_index.find_word(spark, path, "sun")
    assert sorted(spark_rows(found)) == [("sun", "f1", 3, (1, 10)), ("sun", "f2", 1, (3,))]
    assert word_index.find_word(spark, path, "nowhere").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    folder = re.search(r"PartitionFilters: \[.*?bucket#\d+ = (\d+)", plan).group(1)
    opened = [f for f in whole.inputFiles() if f"/bucket={folder}/" in f]
    assert "EqualTo(word,sun)" in plan
    assert 0 < len(opened) <= 0.05 * len(whole.inputFiles())  # a search opens few of the files


def test_clean_files_pass_the_strict_scans(spark, sf001, scratch):
    delivered = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    kept = delivery.clean_files(delivered, f"{scratch}/files", f"{scratch}/aside")
    aside = spark.read.parquet(f"{scratch}/aside")
    assert kept.count() + aside.count() == delivered.count()
    assert aside.where("reason is null").count() == 0
    scans = {D.SALES_FEED: D.scan_sales_strict, D.PRODUCT_FEED: D.scan_products_strict, D.SUBCATEGORY_FEED: D.scan_subcategories_strict}
    for feed, scan in scans.items():
        lines = D.read_text_lines(spark, f"{scratch}/files/{feed}", feed)
        assert len(scan(lines.withColumn("line_no", F.lit(0))).collect()) == kept.where(F.col("feed") == feed).count()
    texts = [r["value"] for r in spark.read.text(f"{scratch}/files/{D.SUBCATEGORY_FEED}").collect()]
    assert texts == [r["line"] for r in kept.where(F.col("feed") == D.SUBCATEGORY_FEED).orderBy("line_no").collect()]


def test_reasons_for_lines_set_aside(spark):
    def product(pid, sub):
        f = ["x"] * 25
        f[0], f[18] = str(pid), sub
        return "\t".join(f)

    rows = [("product", "p1", 1, product(1, "5")), ("product", "p1", 2, product(2, "9")), ("product", "p1", 3, ""),
            ("product", "p1", 4, product(3, "-1")), ("product", "p1", 5, product(4, "")),
            ("product_subcategory", "s1", 1, "5\t1\tname\tx\tx\r"), ("product_subcategory", "s2", 1, "5\t1\tname\tx\tx")]
    frame = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in delivery.judged_lines(frame).collect()}
    assert got == {("p1", 1): None, ("p1", 2): "unknown_subcategory", ("p1", 3): "blank", ("p1", 4): None, ("p1", 5): None,
                   ("s1", 1): None, ("s2", 1): "duplicate_file"}
    assert landing.validated_frame(frame).count() == len(rows)
