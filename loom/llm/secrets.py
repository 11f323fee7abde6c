"""Secret scan: fixed patterns for known forms, and character Markov models for
the rest.

Two first-order models, one of random strings and one of ordinary text, are
counted from labelled samples.  A long token is a secret where its
log-likelihood ratio between both is high.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN_CHARS = string.ascii_letters + string.digits + "+/_=-"
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Characters of tokens are numbered from 1; all others end a token and are 0.
_CODE = np.zeros(256, dtype=np.int64)
_CODE[[ord(c) for c in _TOKEN_CHARS]] = np.arange(1, len(_TOKEN_CHARS) + 1)
_BLANKS = bytes(b if chr(b) in _TOKEN_CHARS and b < 128 else 32 for b in range(256))
_N = len(_TOKEN_CHARS) + 1


def known_spans(text: str, raw: bytes, longest: int) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of assignments, access keys and long hexadecimal
    numbers.  ``longest`` is the length of the longest token in ``raw``, the
    text's bytes; it and the key words spare most texts a search."""
    spans, low = [], raw.lower()
    if any(h in low for h in _HINTS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if longest >= 16 and "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if longest >= 32:
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return spans


def _longest_token(raw: bytes) -> int:
    return max(map(len, raw.translate(_BLANKS).split()), default=0)


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(sample, secret)``: what the fixed patterns find in each text, and the text without it."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                raw = text.encode()
                spans, end, rest = known_spans(text, raw, _longest_token(raw)), 0, []
                for _, a, b in sorted(spans, key=lambda s: s[1:]):
                    rows.append((_ASSIGN.sub(r"\1", text[a:b]), True))
                    rest.append(text[end:max(a, end)])
                    end = max(b, end)
                rows.append(("\n".join([*rest, text[end:]]), False))
            yield pd.DataFrame(rows, columns=["sample", "secret"])

    return docs.select(F.col(text_col).alias("text")).mapInPandas(split, "sample string, secret boolean")


def fit(samples: DataFrame, prior: float = 20.0) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, random
    strings against ordinary text, from ``(sample, secret)``.

    Counts cover all samples; each row of the random model starts with ``prior``
    uniform observations and the ordinary one with a single one, so tables
    without secrets give a usable model."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, _N * _N), dtype=np.int64)
        for batch in batches:
            for secret, own in batch.dropna().groupby("secret")["sample"]:
                for at in range(0, len(own), 500):
                    code = _CODE[np.frombuffer("\n".join(own[at:at + 500]).encode(), dtype=np.uint8)]
                    total[int(secret)] += np.bincount(code[:-1] * _N + code[1:], minlength=_N * _N)
        secret, pair = np.nonzero(total)
        yield pd.DataFrame({"secret": secret, "pair": pair, "n": total[secret, pair]})

    # At most 2 * 69 * 69 rows, whatever the corpus.
    rows = samples.mapInPandas(pairs, "secret int, pair int, n long").groupBy("secret", "pair").agg(F.sum("n").alias("n"))
    n = np.zeros((2, _N, _N))
    for r in rows.collect():
        n[r["secret"], r["pair"] // _N, r["pair"] % _N] = r["n"]
    n = n[:, :, 1:] + np.array([1.0, prior])[:, None, None] / (_N - 1)
    log_p = np.log(n / n.sum(axis=2, keepdims=True))
    return np.pad(log_p[1] - log_p[0], ((0, 0), (1, 0)))


def scan(model: np.ndarray, text_col: str = "text", threshold: float = 25.0) -> Column:
    """All secrets of a text as an array of ``(kind, first, last)`` by start,
    then by kind in the order of ``KINDS``: code points, end exclusive.

    Kind ``random`` marks tokens of 20 characters and more that overlap no
    other span and whose log-likelihood ratio reaches ``threshold``.  Null and
    empty texts have no spans."""

    @F.pandas_udf("array<struct<kind: string, first: int, last: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            raw = (text or "").encode()
            longest = _longest_token(raw)
            own = known_spans(text or "", raw, longest)
            if longest >= 20:
                fixed = list(own)
                for m in _TOKEN.finditer(text):
                    code = _CODE[np.frombuffer(("\n" + m[0]).encode(), dtype=np.uint8)]
                    if model[code[:-1], code[1:]].sum() >= threshold \
                            and not any(a < m.end() and m.start() < b for _, a, b in fixed):
                        own.append(("random", *m.span()))
            own.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            out.append([{"kind": k, "first": a, "last": b} for k, a, b in own])
        return pd.Series(out)

    return spans(F.col(text_col))
