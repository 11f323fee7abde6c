"""Rendering of the join jobs' unquoted report lines.

A report line lists, for every product row matching an id, ``ID, NAME, NUMBER``
(plus ``SUBCATEGORY`` in the subcategory job), then ``QTY, TOTAL``.  Separators
are a comma and one space; nothing is quoted, so commas inside names stay.
TOTAL is written the way the JVM writes a double (``7.0``, ``12.25``,
``1.23456785E7``), which is exactly Spark's double-to-string cast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_double_text(value: Column | str) -> Column:
    """A double as text in the JVM's ``Double.toString`` form."""
    return _col(value).cast("double").cast("string")


def render_match(product_id: Column | str, match: Column, fields: Sequence[str]) -> Column:
    """``ID, NAME, NUMBER[, SUBCATEGORY]`` for one matching product row; a null
    field prints as an empty field so later fields never shift."""
    parts = [_col(product_id).cast("string")] + [F.coalesce(match[f], F.lit("")) for f in fields]
    return F.concat_ws(SEPARATOR, *parts)


def render_prefix(product_id: Column | str, matches: Column | str, fields: Sequence[str]) -> Column:
    """All matching rows rendered and joined; null when there is no match."""
    arr = _col(matches)
    rendered = F.transform(arr, lambda m: render_match(product_id, m, fields))
    return F.when(F.size(arr) > 0, F.array_join(rendered, SEPARATOR))


def render_report_line(prefix: Column | str, total_qty: Column | str, total_amount: Column | str) -> Column:
    """``PREFIX, QTY, TOTAL``; without a prefix just ``QTY, TOTAL``.  A null total
    prints as empty text."""
    tail = F.concat_ws(SEPARATOR, _col(total_qty).cast("string"),
                       F.coalesce(java_double_text(total_amount), F.lit("")))
    return F.concat_ws(SEPARATOR, _col(prefix), tail)
