"""The three jobs over text files, run through the command line, and reruns of the loads."""

import os

import pytest
from pyspark.sql import functions as F

from loom.__main__ import main
from loom.plans import landing as L
from loom.plans import wordcount as W
from loom.sources import tables as T


def write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)
    return f"{folder}/{name}"


def text_of(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_word_count_of_text_files(spark, scratch, capsys):
    write(f"{scratch}/in", "a.txt", b"\xef\xbb\xbfHello, world!\r\nhello Spark.\rend")
    write(f"{scratch}/in/below", "b.txt", b"World; hello\n\n")
    skip = write(scratch, "skip.txt", b"\\.\n\\,\n\\!\n;\n")
    main(["word-count", "--input", f"{scratch}/in", "--output", f"{scratch}/out", "--case-insensitive",
          "--skip-file", skip], spark=spark)
    assert capsys.readouterr().out == "input_words=7\n"
    assert text_of(spark, f"{scratch}/out") == ["end\t1", "hello\t3", "spark\t1", "world\t2"]
    with pytest.raises(W.SkipListError):
        W.read_skip_file(spark, write(scratch, "bad.txt", b"fine\n(open\n"))


def sale(product, qty, total):
    return f"1\t1\t\t{qty}\t{product}\t1\t1.0\t0\t{total}\tguid\t2024-01-01 00:00:00.000\n"


def product(number, name, subcategory):
    return "\t".join([str(number), name, f"N-{number}"] + [""] * 15 + [str(subcategory)] + [""] * 6) + "\n"


def test_join_jobs_of_text_files(spark, scratch):
    # Made-up deliveries with a header, a damaged line and an unknown subcategory.
    write(f"{scratch}/sales", "1.tsv", ("SalesOrderID\tx\n" + sale(1, 2, 10) + sale(2, 1, 5)).encode())
    write(f"{scratch}/sales", "2.tsv", (sale(1, 3, 2.5) + sale(3, -1, -5) + "broken\n" + sale(4, 1, 7)).encode())
    write(f"{scratch}/products", "p.tsv", (product(1, "Chain", 7) + product(2, "Bell", 99)).encode())
    lookup = write(scratch, "lookup.tsv", b"7\t1\tOld name\tg\td\n7\t1\tChains\tg\td\n")
    inputs = ["--sales", f"{scratch}/sales", "--products", f"{scratch}/products", "--output", f"{scratch}/report"]
    for _ in range(2):  # the second run replaces the first one's report
        main(["product-sales", *inputs], spark=spark)
    lines = text_of(spark, f"{scratch}/report")
    assert len(lines) == 3 and "Chain" in lines[0] and "12.5" in lines[0] and "Bell" in lines[1]
    main(["product-sales-subcategory", *inputs, "--subcategories", lookup], spark=spark)
    lines = text_of(spark, f"{scratch}/report")
    assert len(lines) == 3 and "Chains" in lines[0] and "Bell" not in lines[1]
    L.product_sales_text_files(spark, f"{scratch}/sales", f"{scratch}/products", f"{scratch}/report", lookup,
                               quarantine_dir=f"{scratch}/bad")
    bad = {(r["file_name"].rsplit("/", 1)[1], r["status"]) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {("1.tsv", "header"), ("2.tsv", "bad_field_count"), ("p.tsv", "unknown_subcategory")}


def test_command_line_needs_all_text_inputs(spark, scratch):
    for given in ([], ["--sales", scratch], ["--sales", scratch, "--products", scratch, "--base-dir", scratch]):
        with pytest.raises(SystemExit):
            main(["product-sales", "--output", f"{scratch}/report", *given], spark=spark)


def test_delivery_without_a_good_line_loads_an_empty_table(spark, scratch):
    lines = spark.createDataFrame([("sales_order_detail", "a.tsv", 1, "broken")],
                                  "feed string, file_name string, line_no long, line string")
    lines.write.parquet(f"{scratch}/landing_lines.parquet")
    for load in (L.load_order_detail_files, L.load_product_files):
        for _ in range(2):
            out = load(spark, scratch, f"{scratch}/{load.__name__}", f"{scratch}/{load.__name__}-bad")
            assert out.count() == 0 and "product_id" in out.columns


def test_upsert_merges_into_its_target(spark, odd, scratch):
    target = f"{scratch}/table"
    first = L.upsert_order_details(spark, odd, target)
    # A made-up later state of the table: one line corrected after every delivery, in a version of its own.
    line = first.agg(F.min("sales_order_detail_id")).first()[0]
    late = first.withColumn("order_qty", F.when(F.col("sales_order_detail_id") == line, 77).otherwise(F.col("order_qty"))) \
        .withColumn("modified_date", F.when(F.col("sales_order_detail_id") == line, F.lit("2100-01-01").cast("timestamp"))
                    .otherwise(F.col("modified_date")))
    late.write.parquet(f"{target}/version-00000002-corrected")
    os.makedirs(f"{target}/version-00000003-stopped/_temporary")  # what a stopped run leaves
    again = L.upsert_order_details(spark, odd, target)
    assert again.where(F.col("sales_order_detail_id") == line).first()["order_qty"] == 77
    assert again.count() == first.count()
    assert again.exceptAll(late).count() == 0
    assert T.ORDER_DETAIL_COLUMNS == again.columns
