"""Word and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.session import fresh_work_dir

# Bytes of UTF-8 text with A-Z lower-cased and every ASCII character that is
# neither a letter nor a digit turned into a blank.  Bytes of other scripts stay.
_PLAIN = bytes(
    b if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def blank_separated_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of anything but the six ASCII white-space characters."""
    return (text or "").encode().lower().split()


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identifies a document by its id and its text, so that tables with null or
    repeated ids can be joined back: rows equal in both are one document.  Keys
    sort by id, null ids first."""
    return F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"),
                    F.xxhash64(F.col(text_col)).alias("hash"))


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of tables that ``staged`` wrote


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: later steps start from files that outlive any executor."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``staged`` returned, once everything that
    reads them has been written."""
    for df in tables:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id, taken as text, falls in ``fold``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def chunks(texts: pd.Series, chars: int = 4_000_000) -> Iterator[pd.Series]:
    """Consecutive parts of a batch of about ``chars`` characters each, so that
    what a task holds at once does not depend on the batch."""
    part = texts.str.len().fillna(0).cumsum() // chars
    for _, chunk in texts.groupby(part, sort=False):
        yield chunk
