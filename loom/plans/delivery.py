"""Clean copies of delivered files for jobs that stop at the first bad line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.relational import checked_broadcast
from loom.plans.landing import DUPLICATE_LANDING_FILES_SQL, VALIDATE_LANDING_LINES_SQL, duplicate_files_frame, validated_frame
from loom.session import fresh_work_dir
from loom.sources import delimited as D
from loom.sources import sinks
from loom.sources import tables as T


def judged_lines(landing: DataFrame) -> DataFrame:
    """Every delivered line with the ``reason`` to set it aside, null for good
    lines: its validation status, ``duplicate_file`` for the lines of a file
    delivered before, or ``unknown_subcategory`` for products whose positive
    subcategory id no good lookup line defines."""
    lines = validated_frame(landing)
    ok = F.col("status") == D.STATUS_OK
    copies = checked_broadcast(duplicate_files_frame(landing).select("file_name", F.lit(True).alias("_copy")))
    known = checked_broadcast(lines.where(ok & (F.col("feed") == D.SUBCATEGORY_FEED))
                              .select(D.field(D.fields("line"), 0).try_cast("bigint").alias("_sid"),
                                      F.lit(True).alias("_known")).distinct())
    sid = F.when(ok & (F.col("feed") == D.PRODUCT_FEED), D.field(D.fields("line"), 18).try_cast("bigint"))
    reason = F.when(~ok, F.col("status")).when(F.col("_copy"), "duplicate_file") \
        .when((F.col("_sid") > 0) & F.col("_known").isNull(), "unknown_subcategory")
    return lines.withColumn("_sid", sid).join(copies, "file_name", "left").join(known, "_sid", "left") \
        .select("feed", "file_name", "line_no", "line", reason.alias("reason"))


def clean_files(landing: DataFrame, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the good lines as text, one folder for each feed in ``output_dir``,
    ordered by file and line; write all others with their reason to the table
    ``quarantine_dir``.  Returns the good lines, without a trailing carriage
    return.  Both folders must be new."""
    spark = landing.sparkSession
    judged = sinks.write_staged_table(judged_lines(landing), fresh_work_dir(spark, "judged-lines"))
    judged.where(F.col("reason").isNotNull()).write.parquet(quarantine_dir)
    kept = judged.where(F.col("reason").isNull()) \
        .select("feed", "file_name", "line_no", D.without_trailing_cr("line").alias("line"))
    for feed in D.FIELD_COUNTS:
        kept.where(F.col("feed") == feed).orderBy("file_name", "line_no").select("line").write.text(f"{output_dir}/{feed}")
    return kept


def clean_delivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines that the strict join jobs accept."""
    work = fresh_work_dir(spark, "clean-files")
    return clean_files(T.landing_lines(spark, base_dir), f"{work}/files", f"{work}/quarantine")


# DuckDB statement computing the same result over the tables.

CLEAN_DELIVERED_FILES_SQL = f"""
WITH ok AS (SELECT l.feed, l.file_name, l.line_no,
                   CASE WHEN suffix(l.line, chr(13)) THEN l.line[1:-2] ELSE l.line END AS line
            FROM landing_lines l JOIN ({VALIDATE_LANDING_LINES_SQL}) s
              ON l.file_name = s.file_name AND l.line_no = s.line_no AND s.status = 'ok')
SELECT feed, file_name, line_no, line FROM ok
WHERE file_name NOT IN (SELECT file_name FROM ({DUPLICATE_LANDING_FILES_SQL}))
  AND NOT (feed = 'product' AND coalesce(TRY_CAST(string_split(line, chr(9))[19] AS BIGINT), 0) > 0
           AND TRY_CAST(string_split(line, chr(9))[19] AS BIGINT) NOT IN (
             SELECT CAST(string_split(line, chr(9))[1] AS BIGINT) FROM ok WHERE feed = 'product_subcategory'))
"""
