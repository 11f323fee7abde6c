"""Jobs over delivered tab-separated files: validation, quarantine, loading,
duplicate deliveries, and the two join jobs run straight from the files.

Loads are idempotent: a line is appended to a target table only when its key
``(file_name, line_no)`` is not there yet, and each append is one Spark job
whose files are committed together, so a rerun after a stop loads no line
twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import relational as R
from loom.plans.cleaning import latest_order_details_frame
from loom.plans.sales import PRODUCT_ATTRS, PRODUCT_SUB_ATTRS
from loom.functions.report import render_prefix, render_report_line
from loom.sources import delimited as D
from loom.sources import sinks
from loom.sources import tables as T
from loom.session import fresh_work_dir

LOAD_KEY = ["file_name", "line_no"]

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ frames


def validated_frame(landing: DataFrame) -> DataFrame:
    """Every delivered line with its status."""
    return landing.select("feed", "file_name", "line_no", "line", D.line_status("feed", "line").alias("status"))


def file_fingerprints(landing: DataFrame) -> DataFrame:
    """Per file: an order-independent fingerprint of its ``ok`` lines (trailing
    CR dropped): the line count, the sum of 64-bit xxHash values and the sum of
    (32-bit Murmur3 value, line length) combined.  Equal multisets of lines give
    equal fingerprints; candidates are then verified exactly."""
    ok = validated_frame(landing).where(F.col("status") == D.STATUS_OK) \
        .select("feed", "file_name", D.without_trailing_cr("line").alias("text"))
    h1 = F.xxhash64("text").cast("decimal(38,0)")
    h2 = F.hash("text").cast("decimal(38,0)") * F.lit(4294967311) + F.length("text")
    return ok.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def append_new(rows: DataFrame, target: str, key: list[str]) -> DataFrame:
    """Append the rows whose key is not yet in the Parquet table at ``target``
    (created on first use, also without rows) and return the table."""
    table = rows.sparkSession.read.schema(rows.schema)
    if sinks.path_exists(rows, target):
        existing = table.parquet(target).select(*key)
        files = rows.select(key[0]).distinct()
        existing = existing.join(files, key[0], "left_semi")
        rows = rows.join(existing, key, "left_anti")
    rows.write.mode("append").parquet(target)
    return table.parquet(target)


def quarantine_lines(validated: DataFrame, target: str) -> None:
    """Append non-ok lines, with their status, to the quarantine table."""
    bad = validated.where(F.col("status") != D.STATUS_OK).select("feed", "file_name", "line_no", "line", "status")
    append_new(bad, target, LOAD_KEY)


# ------------------------------------------------------------------ queries


def validate_landing_lines(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every delivered line, in one pass over the delivered text.
    Statuses are staged together with the text of the non-ok lines only (good
    lines are not copied); the quarantine table and the load report (line
    counts per feed and status, a handful of rows, logged) come from there."""
    work = fresh_work_dir(spark, "validate-landing")
    validated = validated_frame(T.landing_lines(spark, base_dir))
    slim = validated.select("feed", "file_name", "line_no", "status",
                            F.when(F.col("status") != D.STATUS_OK, F.col("line")).alias("line"))
    staged = sinks.write_staged_table(slim, f"{work}/validated")
    quarantine_lines(staged, quarantine_dir or f"{work}/quarantine")
    for row in R.count_by_key(staged, ["feed", "status"], "n_lines").collect():
        log.info("delivered lines: feed=%s status=%s n=%d", row["feed"], row["status"], row["n_lines"])
    return staged.select("feed", "file_name", "line_no", "status")


def landing_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per feed and status."""
    return R.count_by_key(validated_frame(T.landing_lines(spark, base_dir)), ["feed", "status"], "n_lines")


def landing_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: line counts by status and whether any line ends in CR."""
    v = validated_frame(T.landing_lines(spark, base_dir))

    def n_status(*names: str):
        return F.count(F.when(F.col("status").isin(*names), F.lit(1)))

    return v.groupBy("file_name").agg(
        F.min("feed").alias("feed"), F.count(F.lit(1)).alias("n_lines"), n_status("ok").alias("n_ok"),
        n_status("header").alias("n_header"), n_status("blank").alias("n_blank"),
        n_status("bad_field_count", "bad_number").alias("n_bad"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"))


def duplicate_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier-named file's content."""
    return duplicate_files_frame(T.landing_lines(spark, base_dir))


def duplicate_files_frame(landing: DataFrame) -> DataFrame:
    """Files whose ok lines equal, as a multiset, those of an earlier-named file
    of the same feed; ``original`` is the least name among the copies.

    Files are grouped by a fingerprint (line count and two hash sums), then
    each candidate pair is verified exactly by comparing its per-line counts,
    so a hash collision can never report a false copy.  Only lines of
    candidate files take part in the exact comparison."""
    fp = file_fingerprints(landing)
    groups = fp.groupBy("feed", "n", "h1", "h2").agg(F.min("file_name").alias("original"))
    pairs = fp.join(groups, ["feed", "n", "h1", "h2"]).where(F.col("file_name") != F.col("original")) \
        .select("file_name", "original")
    involved = pairs.select("file_name").unionByName(pairs.select(F.col("original").alias("file_name"))).distinct()
    ok = validated_frame(landing.join(involved, "file_name", "left_semi")).where(F.col("status") == D.STATUS_OK)
    per_line = ok.groupBy("file_name", D.without_trailing_cr("line").alias("text")).agg(F.count(F.lit(1)).alias("c"))
    mine = pairs.join(per_line, "file_name")
    theirs = pairs.join(per_line.withColumnRenamed("file_name", "original").withColumnRenamed("c", "c_orig"),
                        "original")
    differ = mine.join(theirs, ["file_name", "original", "text"], "full") \
        .where(F.coalesce(F.col("c"), F.lit(0)) != F.coalesce(F.col("c_orig"), F.lit(0))) \
        .select("file_name", "original").distinct()
    return pairs.join(differ, ["file_name", "original"], "left_anti")


def scan_sales_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict positional read of every delivered sales line."""
    lines = T.landing_lines(spark, base_dir).where(F.col("feed") == D.SALES_FEED)
    return D.scan_sales_strict(lines)


def scan_products_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict positional read of every delivered product line."""
    lines = T.landing_lines(spark, base_dir).where(F.col("feed") == D.PRODUCT_FEED)
    return D.scan_products_strict(lines)


def scan_subcategories_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict positional read of the delivered lookup lines, keeping file order."""
    lines = T.landing_lines(spark, base_dir).where(F.col("feed") == D.SUBCATEGORY_FEED)
    return D.scan_subcategories_strict(lines)


def load_order_detail_files(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Load ok sales lines into the typed order-line table; quarantine the rest."""
    work = None if target_dir and quarantine_dir else fresh_work_dir(spark, "load-order-details")
    target = target_dir or f"{work}/order_details"
    validated = validated_frame(T.landing_lines(spark, base_dir).where(F.col("feed") == D.SALES_FEED))
    quarantine_lines(validated, quarantine_dir or f"{work}/quarantine")
    typed = D.parse_sales_lines(validated.where(F.col("status") == D.STATUS_OK))
    return append_new(typed, target, LOAD_KEY)


PRODUCT_LOAD_COLUMNS = ["file_name", "line_no", "product_id", "product_name", "product_number",
                        "product_subcategory_id", "list_price", "sell_start_date", "sell_end_date", "rowguid",
                        "modified_date"]


def load_product_files(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Load ok product lines into a typed 25-column table; quarantine the rest."""
    work = None if target_dir and quarantine_dir else fresh_work_dir(spark, "load-products")
    target = target_dir or f"{work}/products"
    validated = validated_frame(T.landing_lines(spark, base_dir).where(F.col("feed") == D.PRODUCT_FEED))
    quarantine_lines(validated, quarantine_dir or f"{work}/quarantine")
    typed = D.parse_product_lines(validated.where(F.col("status") == D.STATUS_OK))
    return append_new(typed, target, LOAD_KEY).select(*PRODUCT_LOAD_COLUMNS)


def merge_latest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge order-line versions by line id: the greatest ``modified_date``
    wins; on a tie the target row stays; among tied source rows the greatest
    ``rowguid``.  Idempotent: merging the same source again changes nothing."""
    cols = T.ORDER_DETAIL_COLUMNS
    t = target.select(*cols).withColumn("_from_target", F.lit(1))
    s = source.select(*[F.col(c) if c in source.columns else F.lit(None).cast("timestamp").alias(c)
                        for c in cols]).withColumn("_from_target", F.lit(0))
    both = t.unionByName(s)
    return R.latest_by(both, "sales_order_detail_id", ["modified_date", "_from_target", "rowguid"], cols)


def upsert_order_details(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Merge the ok delivered sales lines into the current order-line table and
    return it; non-ok lines go to the quarantine table in ``quarantine_dir``.

    Every run writes a new version of the table to a folder of its own in
    ``target_dir``.  The last finished one is the table, so a stopped run
    changes nothing; the first run starts from the latest ``order_details``."""
    work = fresh_work_dir(spark, "upsert-order-details")
    target = target_dir or f"{work}/order_details"
    versions = sinks.finished_folders(spark, target)
    if versions:
        current, last = spark.read.parquet(f"{target}/{versions[-1]}"), int(versions[-1].split("-")[1])
    else:
        current, last = latest_order_details_frame(T.order_details(spark, base_dir)), 0
    validated = validated_frame(T.landing_lines(spark, base_dir).where(F.col("feed") == D.SALES_FEED))
    quarantine_lines(validated, quarantine_dir or f"{work}/quarantine")
    source = D.parse_sales_lines(validated.where(F.col("status") == D.STATUS_OK)).drop("file_name", "line_no")
    merged = merge_latest(current, source)
    return sinks.write_staged_table(merged, f"{target}/version-{last + 1:08d}-{uuid.uuid4().hex[:8]}",
                                    key="sales_order_detail_id")


# ---------------------------------------------------- join jobs from files


def _ok(validated: DataFrame, feed: str) -> DataFrame:
    return validated.where((F.col("feed") == feed) & (F.col("status") == D.STATUS_OK))


def delivered_lookup(validated: DataFrame) -> DataFrame:
    """The delivered subcategory lookup: ok lines, the later line winning."""
    sub = D.parse_subcategory_lines(_ok(validated, D.SUBCATEGORY_FEED))
    return R.lookup_last_wins(sub.withColumn("_pos", F.struct("pos", "file_name")), "subcategory_id",
                              ["subcategory_name"], "_pos")


def report_lines_from_validated(validated: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """``(product_id, line)`` of either join job from validated delivered
    lines.  With a lookup, product lines naming an unknown positive
    subcategory id are treated as absent (they belong in the quarantine)."""
    sales = D.parse_sales_lines(_ok(validated, D.SALES_FEED)).select("product_id", "order_qty", "line_total")
    prods = D.parse_product_lines(_ok(validated, D.PRODUCT_FEED)).select(
        "product_id", "product_name", "product_number", "product_subcategory_id")
    if lookup is None:
        dim, fields = prods.select("product_id", *PRODUCT_ATTRS), PRODUCT_ATTRS
    else:
        keyed = R.default_missing_key(prods, "product_subcategory_id", 0, alias="subcategory_id")
        named = R.join_broadcast_lookup(keyed, lookup, "subcategory_id", "subcategory_id", "subcategory_name",
                                        "subcategory_name", on_missing="null")
        dim = named.where(F.col("subcategory_name").isNotNull()).select("product_id", *PRODUCT_SUB_ATTRS)
        fields = PRODUCT_SUB_ATTRS
    totals = R.having_positive_qty(R.sum_by_key(sales))
    matches = R.collect_matches(dim, "product_id", fields)
    prefix = render_prefix("product_id", "matches", fields)
    return totals.join(matches, "product_id", "left").select(
        "product_id", render_report_line(prefix, "total_qty", "total_amount").alias("line"))


def product_sales_report_lines(landing: DataFrame, with_lookup: bool = False) -> DataFrame:
    """``(product_id, line)`` of either join job computed from delivered lines."""
    validated = validated_frame(landing)
    return report_lines_from_validated(validated, delivered_lookup(validated) if with_lookup else None)


def unknown_subcategory_from_validated(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Ok product lines whose positive subcategory id the lookup lacks."""
    sid = D.field(D.fields("line"), 18).try_cast("bigint")
    known = R.checked_broadcast(lookup.select(F.col("subcategory_id").alias("_sid")))
    return _ok(validated, D.PRODUCT_FEED).withColumn("_sid", sid).where(F.col("_sid") > 0) \
        .join(known, "_sid", "left_anti") \
        .select("feed", "file_name", "line_no", "line", F.lit("unknown_subcategory").alias("status"))


def unknown_subcategory_lines(landing: DataFrame) -> DataFrame:
    """Ok product lines whose positive subcategory id the delivered lookup lacks."""
    validated = validated_frame(landing)
    return unknown_subcategory_from_validated(validated, delivered_lookup(validated))


def _report_job(validated: DataFrame, lookup: DataFrame | None, output_dir: str | None,
                quarantine_dir: str | None = None) -> DataFrame:
    """Set bad lines aside, compute the report, write it as text and return its
    lines.  With a lookup, products of unknown subcategories are set aside too."""
    work = fresh_work_dir(validated.sparkSession, "report-files")
    bad = validated.where(F.col("status") != D.STATUS_OK)
    if lookup is not None:
        lookup = sinks.write_staged_table(lookup, f"{work}/lookup")
        bad = bad.unionByName(unknown_subcategory_from_validated(validated, lookup))
    bad.write.parquet(quarantine_dir or f"{work}/quarantine")
    staged = sinks.write_staged_table(report_lines_from_validated(validated, lookup), f"{work}/lines", key="product_id")
    sinks.sink_report_text(staged, output_dir or f"{work}/report", order_by="product_id")
    return staged


def product_sales_report_files(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The reduce-side join job from delivered files to a text report."""
    return _report_job(validated_frame(T.landing_lines(spark, base_dir)), None, output_dir)


def product_sales_subcategory_report_files(spark: SparkSession, base_dir: str,
                                           output_dir: str | None = None) -> DataFrame:
    """The map-side join job from delivered files, with subcategory names."""
    validated = validated_frame(T.landing_lines(spark, base_dir))
    return _report_job(validated, delivered_lookup(validated), output_dir)


def product_sales_text_files(spark: SparkSession, sales_dir: str, product_dir: str, output_dir: str,
                             lookup_file: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Either join job over folders of tab-separated text files: without
    ``lookup_file`` the reduce-side join, with it the map-side join, where a
    later line of that file wins.  ``quarantine_dir``, which must not exist,
    gets the lines set aside."""
    lines = D.read_text_lines(spark, sales_dir, D.SALES_FEED) \
        .unionByName(D.read_text_lines(spark, product_dir, D.PRODUCT_FEED))
    lookup = None
    if lookup_file:
        lines = lines.unionByName(D.read_text_lines(spark, lookup_file, D.SUBCATEGORY_FEED))
        lookup = delivered_lookup(validated_frame(D.read_text_lines(spark, lookup_file, D.SUBCATEGORY_FEED, ordered=True)))
    return _report_job(validated_frame(lines), lookup, output_dir, quarantine_dir)


# DuckDB statements computing the same results over the tables.

_STATUS = """(SELECT feed, file_name, line_no, line, f,
  CASE WHEN t = '' THEN 'blank'
       WHEN f[1] IN ('SalesOrderID', 'ProductID', 'ProductSubcategoryID') THEN 'header'
       WHEN len(f) <> CASE feed WHEN 'sales_order_detail' THEN 11 WHEN 'product' THEN 25
                                WHEN 'product_subcategory' THEN 5 ELSE -1 END THEN 'bad_field_count'
       WHEN NOT CASE feed
         WHEN 'sales_order_detail' THEN regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
                                        AND regexp_full_match(f[9], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         WHEN 'product' THEN regexp_full_match(f[1], '-?[0-9]+') AND (f[19] = '' OR regexp_full_match(f[19], '-?[0-9]+'))
         WHEN 'product_subcategory' THEN regexp_full_match(f[1], '-?[0-9]+')
         ELSE false END THEN 'bad_number'
       ELSE 'ok' END AS status
  FROM (SELECT *, string_split(t, chr(9)) AS f
        FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
              FROM landing_lines)))"""

VALIDATE_LANDING_LINES_SQL = f"SELECT feed, file_name, line_no, status FROM {_STATUS}"

LANDING_FILE_SUMMARY_SQL = f"""
SELECT file_name, min(feed) AS feed, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'header') AS n_header, count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status IN ('bad_field_count', 'bad_number')) AS n_bad,
       bool_or(suffix(line, chr(13))) AS has_crlf
FROM {_STATUS} GROUP BY file_name
"""

LOAD_ORDER_DETAIL_FILES_SQL = f"""
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS sales_order_id, TRY_CAST(f[2] AS BIGINT) AS sales_order_detail_id,
       nullif(f[3], '') AS carrier_tracking_number, TRY_CAST(f[4] AS INTEGER) AS order_qty,
       TRY_CAST(f[5] AS BIGINT) AS product_id, TRY_CAST(f[6] AS INTEGER) AS special_offer_id,
       TRY_CAST(f[7] AS DOUBLE) AS unit_price, TRY_CAST(f[8] AS DOUBLE) AS unit_price_discount,
       TRY_CAST(f[9] AS DOUBLE) AS line_total, nullif(f[10], '') AS rowguid,
       CAST(try_strptime(f[11], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMPTZ) AS modified_date
FROM {_STATUS} WHERE feed = 'sales_order_detail' AND status = 'ok'
"""

LOAD_PRODUCT_FILES_SQL = f"""
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS product_id, nullif(f[2], '') AS product_name,
       nullif(f[3], '') AS product_number, TRY_CAST(f[19] AS BIGINT) AS product_subcategory_id,
       TRY_CAST(f[10] AS DOUBLE) AS list_price,
       CAST(try_strptime(f[21], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMPTZ) AS sell_start_date,
       CAST(try_strptime(f[22], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMPTZ) AS sell_end_date,
       nullif(f[24], '') AS rowguid,
       CAST(try_strptime(f[25], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMPTZ) AS modified_date
FROM {_STATUS} WHERE feed = 'product' AND status = 'ok'
"""

SCAN_SUBCATEGORIES_TSV_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS subcategory_id, f[3] AS subcategory_name, line_no AS pos
FROM {_STATUS} WHERE feed = 'product_subcategory'
"""

LANDING_STATUS_COUNTS_SQL = f"SELECT feed, status, count(*) AS n_lines FROM {_STATUS} GROUP BY 1, 2"

_CONTENT = f"""(SELECT feed, file_name,
    list(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END
         ORDER BY CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END) AS content
  FROM {_STATUS} WHERE status = 'ok' GROUP BY 1, 2)"""

DUPLICATE_LANDING_FILES_SQL = f"""
SELECT a.file_name, min(b.file_name) AS original
FROM {_CONTENT} a JOIN {_CONTENT} b ON a.feed = b.feed AND a.content = b.content AND b.file_name < a.file_name
GROUP BY a.file_name
"""

UPSERT_ORDER_DETAILS_SQL = f"""
WITH target AS (
  SELECT * EXCLUDE (rn), 1 AS from_target FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
                                 ORDER BY modified_date DESC, received_at DESC, rowguid DESC) AS rn
    FROM order_details) WHERE rn = 1),
source AS (
  SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id, special_offer_id,
         unit_price, unit_price_discount, line_total, rowguid, modified_date,
         CAST(NULL AS TIMESTAMPTZ) AS received_at, 0 AS from_target
  FROM ({LOAD_ORDER_DETAIL_FILES_SQL})),
both_sides AS (SELECT * FROM target UNION ALL BY NAME SELECT * FROM source)
SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id, special_offer_id,
       unit_price, unit_price_discount, line_total, rowguid, modified_date, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
                                   ORDER BY modified_date DESC NULLS LAST, from_target DESC, rowguid DESC) AS rn
      FROM both_sides) WHERE rn = 1
"""
