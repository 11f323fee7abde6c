"""Sinks: text reports, word-tab-count files and staged Parquet tables.

Text is written with Spark's text writer, never the CSV writer (which would
quote fields holding commas or quotes).  Ordered outputs are sorted globally
before writing, so the part files read in key order one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Marker file that identifies a folder as a report written by this library.
REPORT_MARKER = "_LOOM_REPORT"


class OutputExistsError(FileExistsError):
    """Raised when a sink that refuses existing output finds its folder."""


def _fs_path(df: DataFrame, path: str):
    jvm = df.sparkSession._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())


def path_exists(df: DataFrame, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark would write it to."""
    p, fs = _fs_path(df, path)
    return fs.exists(p)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names, in order, of the folders in ``path`` that a finished write left."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [x.getPath().getName() for x in fs.listStatus(folder)]
    return sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS")))


def sink_key_value_text(df: DataFrame, path: str, key: str = "word", value: str = "n",
                        single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines ordered by key (strings in UTF-8 byte
    order).  Refuses to run when ``path`` already exists, before any work."""
    if path_exists(df, path):
        raise OutputExistsError(f"output folder already exists: {path}")
    ordered = df.orderBy(key)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")) \
        .write.mode("errorifexists").text(path)


def unfinished_marker(path: str) -> str:
    """The file beside the folder ``path`` that marks it as ours while it is written."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}_{name}{REPORT_MARKER}"


def sink_report_text(lines: DataFrame, path: str, order_by: str | Sequence[str] | None = None,
                     line: str = "line") -> None:
    """Write value-only report lines, replacing ``path`` when it holds an
    earlier report of this library (marked by ``_LOOM_REPORT``) or one that a
    stop left unfinished (marked beside the folder).  Any other existing folder
    is refused, never deleted."""
    begun = unfinished_marker(path)
    if path_exists(lines, path) and not path_exists(lines, f"{path.rstrip('/')}/{REPORT_MARKER}") \
            and not path_exists(lines, begun):
        raise OutputExistsError(f"refusing to replace {path}: it is not a report written by this library")
    note, fs = _fs_path(lines, begun)
    fs.create(note, True).close()
    out = lines
    if order_by:
        keys = [order_by] if isinstance(order_by, str) else list(order_by)
        out = out.orderBy(*keys)
    out.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
    marker, fs = _fs_path(lines, f"{path.rstrip('/')}/{REPORT_MARKER}")
    fs.create(marker, True).close()
    fs.delete(note, False)


def write_staged_table(df: DataFrame, path: str, key: str | Sequence[str] | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table, each file sorted by ``key`` (so scans can
    skip row groups by key), and return the table read back.  Reading back cuts
    the lineage: later stages start from the written files, which survive the
    loss of any executor."""
    out = df
    if key:
        keys = [key] if isinstance(key, str) else list(key)
        out = out.sortWithinPartitions(*keys)
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
