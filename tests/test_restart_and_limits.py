"""Jobs on inputs beyond usual limits and after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from loom.functions.text import strip_patterns
from loom.plans import learning, reports, wordcount
from loom.session import fresh_work_dir
from loom.sources import delimited, sinks
from loom.sources import tables as T


def test_long_skip_list(spark):
    patterns = [f"w{i}x" for i in range(5000)]
    rows = [("a w17x b w4999x", "a  b "), ("w5000x", "w5000x"), (None, None)]
    out = spark.createDataFrame(rows, "line string, expected string") \
        .select("expected", strip_patterns("line", patterns).alias("got")).collect()
    assert all(r["got"] == r["expected"] for r in out)


def test_quantity_beyond_32_bits_is_a_bad_number(spark):
    line = "\t".join(["1", "2", "", "3000000000", "5", "1", "1.0", "0.0", "1.0", "x", "2024-01-01 00:00:00.000"])
    row = spark.createDataFrame([("sales_order_detail", line)], "feed string, line string") \
        .select(delimited.line_status("feed", "line").alias("s")).first()
    assert row["s"] == "bad_number"


def test_sample_of_a_copied_table(spark, sf001, scratch):
    path = f"{scratch}/order_details.parquet"
    os.symlink(T.table_path(sf001, "order_details"), path)
    here, there = (reports.sample_order_details(spark, base).collect() for base in (sf001, scratch))
    assert here and sorted(map(str, here)) == sorted(map(str, there))


def test_report_after_a_stop(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    out = f"{scratch}/report"
    os.makedirs(f"{out}/_temporary")
    with pytest.raises(sinks.OutputExistsError):
        sinks.sink_report_text(lines, out, "line")
    open(f"{scratch}/_report{sinks.REPORT_MARKER}", "w").close()  # as a stopped run leaves it
    sinks.sink_report_text(lines, out, "line")
    assert [r[0] for r in spark.read.text(out).collect()] == ["a", "b"]
    assert not os.path.exists(f"{scratch}/_report{sinks.REPORT_MARKER}")


def test_word_count_leaves_nothing_beside_its_output(spark, scratch):
    wordcount.run_word_count(spark.createDataFrame([("a b a",)], "line string"), f"{scratch}/out")
    assert os.listdir(scratch) == ["out"]


def test_every_sold_product_has_a_forecast(spark, sf001):
    daily = learning.daily_demand_frame(T.order_details(spark, sf001)).where("units > 0")
    forecast = learning.daily_product_demand_forecast(spark, sf001)
    assert forecast.select("product_id").distinct().count() == daily.select("product_id").distinct().count()
    assert forecast.where(F.col("forecast_units").isNull()).count() == 0


def test_cluster_without_shared_folder(spark, monkeypatch):
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fresh_work_dir(Session(), "x")
