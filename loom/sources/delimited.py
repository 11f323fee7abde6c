"""Tab-separated delivered files, read by position.

Delivered files arrive as rows ``(feed, file_name, line_no, line)``, one per
physical line; ``read_text_lines`` gives that shape for a folder of files.  Fields are separated by tab, unquoted, and an empty field
means null.  Nothing here uses the CSV reader, which drops blank lines and
lets a leading quote swallow tabs.

Two reading modes:

* **validated** -- every line gets a status (``ok``, ``blank``, ``header``,
  ``bad_field_count``, ``bad_number``); loaders keep ``ok`` lines and quarantine
  the rest.
* **strict** -- the behaviour of the classic jobs: the first unparseable line
  stops the job (``raise_error`` inside the projected columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.calendar import parse_utc_timestamp

SALES_FEED = "sales_order_detail"
PRODUCT_FEED = "product"
SUBCATEGORY_FEED = "product_subcategory"

# Field counts of each feed's layout.
FIELD_COUNTS = {SALES_FEED: 11, PRODUCT_FEED: 25, SUBCATEGORY_FEED: 5}

# First field of a header line in each layout.
HEADER_FIRST_FIELDS = ["SalesOrderID", "ProductID", "ProductSubcategoryID"]

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

STATUS_OK = "ok"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as ``(line)`` rows; LF, CR and CRLF all end a line."""
    return spark.read.text(path).toDF("line")


def read_text_lines(spark: SparkSession, path: str, feed: str, ordered: bool = False) -> DataFrame:
    """``(feed, file_name, line_no, line)`` of every text file at or below ``path``.

    Large files are read in parts, so lines have no number: ``line_no`` is null,
    or with ``ordered`` a value that only sorts the lines of a file."""
    files = spark.read.option("recursiveFileLookup", "true").text(path)
    place = F.lit(None).cast("bigint")
    if ordered:
        place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("n"))
    return files.select(F.lit(feed).alias("feed"), F.col("_metadata.file_path").alias("file_name"),
                        place.alias("line_no"), F.col("value").alias("line"))


def without_trailing_cr(line: Column | str = "line") -> Column:
    """The line with one trailing carriage return removed."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"\r\z", "")


def fields(line: Column | str = "line") -> Column:
    """The tab-separated fields of a line, trailing empty fields kept."""
    return F.split(without_trailing_cr(line), "\t", -1)


def field(arr: Column, pos: int) -> Column:
    """Field ``pos`` (0-based), null when the line is shorter."""
    return F.get(arr, pos)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def fits_int(c: Column) -> Column:
    """An integer that a 32-bit column holds, as quantities are."""
    return c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def project_delimited(lines: DataFrame, spec: dict[str, tuple[int, str]], sep: str = "\t",
                      line: str = "line") -> DataFrame:
    """Split each line on the literal ``sep`` (one trailing CR dropped, empty
    fields kept) and project ``{name: (position, type)}``.  Strict in any
    session: a missing field or a value that does not parse fails the job."""
    parts = F.split(without_trailing_cr(line), "\\Q" + sep + "\\E", -1)
    cols = []
    for name, (pos, kind) in spec.items():
        raw = F.get(parts, pos)
        value = raw if kind == "string" else raw.try_cast(kind)
        ok = (F.size(parts) > pos) & (F.lit(kind == "string") | value.isNotNull())
        msg = F.concat(F.lit(f"field {pos} ({name}) does not parse as {kind}: "), F.coalesce(raw, F.lit("<missing>")))
        cols.append(F.when(ok, value).otherwise(F.raise_error(msg)).alias(name))
    return lines.select(*cols)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def line_status(feed: Column | str = "feed", line: Column | str = "line") -> Column:
    """Classify a delivered line; the first rule that applies wins."""
    feed_c = F.col(feed) if isinstance(feed, str) else feed
    text = without_trailing_cr(line)
    f = F.split(text, "\t", -1)
    n = F.size(f)
    expected = F.coalesce(*[F.when(feed_c == k, F.lit(v)) for k, v in FIELD_COUNTS.items()], F.lit(-1))
    sales_ok = fits_int(field(f, 3)) & is_integer_text(field(f, 4)) & is_decimal_text(field(f, 8))
    product_ok = is_integer_text(field(f, 0)) & ((field(f, 18) == "") | is_integer_text(field(f, 18)))
    subcat_ok = is_integer_text(field(f, 0))
    numbers_ok = (F.when(feed_c == SALES_FEED, sales_ok)
                  .when(feed_c == PRODUCT_FEED, product_ok)
                  .when(feed_c == SUBCATEGORY_FEED, subcat_ok)
                  .otherwise(F.lit(False)))
    return (F.when(text == "", F.lit("blank"))
            .when(field(f, 0).isin(HEADER_FIRST_FIELDS), F.lit("header"))
            .when(n != expected, F.lit("bad_field_count"))
            .when(~numbers_ok, F.lit("bad_number"))
            .otherwise(F.lit(STATUS_OK)))


def with_status(landing: DataFrame) -> DataFrame:
    return landing.withColumn("status", line_status("feed", "line"))


# ----------------------------------------------------------- typed layouts


def parse_sales_lines(ok_lines: DataFrame) -> DataFrame:
    """Typed sales order lines from validated lines, keyed by (file_name, line_no)."""
    f = fields("line")

    def s(i: int) -> Column:
        return field(f, i)

    return ok_lines.select(
        "file_name", "line_no",
        s(0).try_cast("bigint").alias("sales_order_id"),
        s(1).try_cast("bigint").alias("sales_order_detail_id"),
        empty_to_null(s(2)).alias("carrier_tracking_number"),
        s(3).try_cast("int").alias("order_qty"),
        s(4).try_cast("bigint").alias("product_id"),
        s(5).try_cast("int").alias("special_offer_id"),
        s(6).try_cast("double").alias("unit_price"),
        s(7).try_cast("double").alias("unit_price_discount"),
        s(8).try_cast("double").alias("line_total"),
        empty_to_null(s(9)).alias("rowguid"),
        parse_utc_timestamp(s(10)).alias("modified_date"),
    )


def _flag(c: Column) -> Column:
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


# Product layout: (name, kind) by position; kinds are the parsers below.
PRODUCT_LAYOUT = [
    ("product_id", "bigint"), ("product_name", "string"), ("product_number", "string"),
    ("make_flag", "flag"), ("finished_goods_flag", "flag"), ("color", "string"),
    ("safety_stock_level", "int"), ("reorder_point", "int"), ("standard_cost", "double"),
    ("list_price", "double"), ("size", "string"), ("size_unit_measure_code", "string"),
    ("weight_unit_measure_code", "string"), ("weight", "double"), ("days_to_manufacture", "int"),
    ("product_line", "string"), ("product_class", "string"), ("product_style", "string"),
    ("product_subcategory_id", "bigint"), ("product_model_id", "bigint"), ("sell_start_date", "timestamp"),
    ("sell_end_date", "timestamp"), ("discontinued_date", "timestamp"), ("rowguid", "string"),
    ("modified_date", "timestamp"),
]


def _parse(c: Column, kind: str) -> Column:
    if kind == "string":
        return empty_to_null(c)
    if kind == "flag":
        return _flag(c)
    if kind == "timestamp":
        return parse_utc_timestamp(c)
    return c.try_cast(kind)


def parse_product_lines(ok_lines: DataFrame) -> DataFrame:
    """All 25 product columns from validated lines, keyed by (file_name, line_no)."""
    f = fields("line")
    cols = [_parse(field(f, i), kind).alias(name) for i, (name, kind) in enumerate(PRODUCT_LAYOUT)]
    return ok_lines.select("file_name", "line_no", *cols)


def parse_subcategory_lines(ok_lines: DataFrame) -> DataFrame:
    """``(subcategory_id, subcategory_name, pos)`` from validated lookup lines."""
    f = fields("line")
    return ok_lines.select("file_name", field(f, 0).try_cast("bigint").alias("subcategory_id"),
                           field(f, 2).alias("subcategory_name"), F.col("line_no").alias("pos"))


# ------------------------------------------------------------- strict scans


def _fail_unless(ok: Column, value: Column, what: str) -> Column:
    msg = F.concat(F.lit(f"unparseable {what} line "), F.coalesce(F.col("file_name"), F.lit("?")),
                   F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    return F.when(ok, value).otherwise(F.raise_error(msg))


def scan_sales_strict(lines: DataFrame) -> DataFrame:
    """``(product_id, order_qty, line_total)`` from fields 4, 3 and 8; any blank,
    header, short or unparseable line fails the job."""
    f = fields("line")
    text = without_trailing_cr("line")
    ok = ((text != "") & (F.size(f) >= 9) & fits_int(field(f, 3)) & is_integer_text(field(f, 4))
          & is_decimal_text(field(f, 8)))
    return lines.select(
        _fail_unless(ok, field(f, 4).try_cast("bigint"), "sales").alias("product_id"),
        _fail_unless(ok, field(f, 3).try_cast("int"), "sales").alias("order_qty"),
        _fail_unless(ok, field(f, 8).try_cast("double"), "sales").alias("line_total"))


def scan_products_strict(lines: DataFrame) -> DataFrame:
    """``(product_id, product_name, product_number, subcategory_id)`` from fields
    0, 1, 2 and 18 (empty -> null); any unparseable line fails the job."""
    f = fields("line")
    text = without_trailing_cr("line")
    sub = field(f, 18)
    ok = ((text != "") & (F.size(f) >= 19) & is_integer_text(field(f, 0))
          & ((sub == "") | is_integer_text(sub)))
    return lines.select(
        _fail_unless(ok, field(f, 0).try_cast("bigint"), "product").alias("product_id"),
        _fail_unless(ok, field(f, 1), "product").alias("product_name"),
        _fail_unless(ok, field(f, 2), "product").alias("product_number"),
        _fail_unless(ok, empty_to_null(sub).try_cast("bigint"), "product").alias("subcategory_id"))


def scan_subcategories_strict(lines: DataFrame) -> DataFrame:
    """``(subcategory_id, subcategory_name, pos)`` from fields 0 and 2 with the
    line number as file position; any unparseable line fails the job."""
    f = fields("line")
    text = without_trailing_cr("line")
    ok = (text != "") & (F.size(f) >= 3) & is_integer_text(field(f, 0))
    return lines.select(
        _fail_unless(ok, field(f, 0).try_cast("bigint"), "lookup").alias("subcategory_id"),
        _fail_unless(ok, field(f, 2), "lookup").alias("subcategory_name"),
        _fail_unless(ok, F.col("line_no"), "lookup").alias("pos"))
