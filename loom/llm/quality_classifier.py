"""Document quality by regularised quadratic discriminant analysis.

A document becomes a short vector of transformed statistics.  Each class is a
Gaussian over these vectors whose covariance is shrunk towards the pooled one
and its diagonal; the score is the posterior of the good class, from the
difference of the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = ["upper", "digit", "mark", "sentence_mark", "non_ascii", "word_length", "words_per_line",
            "repeated_words", "doubled_words", "marked_words"]

# Byte classes: 0 lower-case letters, 1 upper-case letters, 2 digits, 3 white
# space, 4 sentence punctuation, 5 other ASCII marks, 6 first and 7 later bytes
# of other characters.
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"-"]] = 4
_CLASS[128:192] = 7
_CLASS[192:] = 6
_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def document_statistics(text: str | None) -> list[float]:
    """The features of one text.  Every share is smoothed towards a usual value
    by a few pseudo-counts, so short and empty texts stay near the centre."""
    raw = (text or "").encode()
    n = np.bincount(_CLASS[np.frombuffer(raw, dtype=np.uint8)], minlength=8)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    letters, n_words = n[0] + n[1] + n[6], len(words)
    marked = sum(len(w) > 1 and w[-1] in _MARKS and w[-2] in _MARKS for w in words) \
        + sum(w in (b"|", b"*", b"#", b"-") for w in words)
    shown = letters + n[2] + n[4] + n[5]
    repeated = n_words - len(set(words))
    return [
        float(np.log((n[1] + 6) / (letters + 200))),
        float(np.log((n[2] + 1) / (shown + 100))),
        float(np.log((n[5] + 1) / (shown + 100))),
        float(np.log((n[4] + 3) / (shown + 100))),
        float(np.sqrt((n[6] + 1) / (letters + 100))),
        float(np.log((letters + 100) / (n_words + 20))),
        float(np.log((n_words + 40) / (len(lines) + 1))),
        float(repeated / (n_words + 200) / np.log(n_words + 200)),
        float(np.log((sum(map(eq, words, words[1:])) + 1) / (n_words + 50))),
        float(np.log((marked + 1) / (n_words + 50))),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Log prior odds of the good class and, per class, the mean and the inverse
    Cholesky factor of the covariance.  Without classes the score is constant."""

    log_odds: float
    means: tuple = ()
    factors: tuple = ()

    def scores(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.log_odds)
        for sign, mean, factor in zip((-1, 1), self.means, self.factors):
            z = (x - mean) @ factor.T
            odds += sign * (np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_udf(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", shrink_pooled: float = 0.1, shrink_diagonal: float = 0.1) -> QualityModel:
    """Learn both classes from all labelled documents.

    ``labels`` holds ``id_col`` and a 0/1 ``label``; other values and nulls are
    left out.  Statistics, not texts, are joined with the labels.  Means and
    covariances are Spark aggregates, so the driver sees two rows.  With fewer than two documents in a class, every score is the
    share of good labels (1 when there are none)."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label).alias("_y"))
    x = docs.select(F.col(id_col).alias("_id"), statistics_udf(F.col(text_col)).alias("x")).join(known, "_id")
    d = range(len(FEATURES))
    pairs = list(combinations_with_replacement(d, 2))
    moments = x.groupBy("_y").agg(
        F.count("*").alias("n"), F.array(*[F.avg(F.col("x")[i]) for i in d]).alias("mean"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("cov")).collect()
    by = {int(r["_y"]): r for r in moments}
    n = {y: by[y]["n"] if y in by else 0 for y in (0, 1)}
    if min(n.values()) < 2:
        share = n[1] / sum(n.values()) if sum(n.values()) else 1.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(float(np.log(share / (1 - share))))
    cov = {}
    for y in (0, 1):
        c = np.zeros((len(FEATURES),) * 2)
        for (i, j), v in zip(pairs, by[y]["cov"]):
            c[i, j] = c[j, i] = v
        cov[y] = c
    pooled = (n[0] * cov[0] + n[1] * cov[1]) / (n[0] + n[1])
    factors = []
    for y in (0, 1):
        c = (1 - shrink_pooled) * cov[y] + shrink_pooled * pooled
        c = (1 - shrink_diagonal) * c + shrink_diagonal * np.diag(np.diag(c)) + 1e-6 * np.eye(len(c))
        factors.append(np.linalg.inv(np.linalg.cholesky(c)))
    return QualityModel(float(np.log(n[1] / n[0])), tuple(np.array(by[y]["mean"]) for y in (0, 1)), tuple(factors))


def score(model: QualityModel, text_col: str = "text") -> Column:
    """Score of a text, 0 to 1, higher for the good class; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([document_statistics(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.scores(x))

    return scored(F.col(text_col))
