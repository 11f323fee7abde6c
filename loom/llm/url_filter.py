"""URL filter: explicit host and path rules first, boosted trees for the rest.

URLs that a rule decides are the labelled ones.  Gradient-boosted trees learn
from their lexical features and judge the URLs that no rule fits.  Everything
is DataFrame functions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters",
            "encrypted", "suffix_share", "domain_share"]


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty without ``://`` and for null."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.org/en/``; it
    fits the host and its subdomains."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def with_features(urls: DataFrame, url: Column, host: Column) -> DataFrame:
    """Add the columns ``FEATURES``.  Statistics of suffixes and domains are
    their shares of all URLs."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: F.replace(url, c, F.lit(""))
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total + F.when(
        c == "", 0.0).otherwise(-(1 - F.length(share(c)) / size) * F.log2(1 - F.length(share(c)) / size)))
    out = urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "depth": _count(path(url), "/"),
        "labels": _count(host, "."), "hyphens": _count(host, "-"),
        "digit_ratio": (F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))) / size, "entropy": entropy,
        "parameters": _count(url, "="), "encrypted": url.startswith("https:").cast("int"),
        "_suffix": F.substring_index(host, ".", -1), "_domain": F.substring_index(host, ".", -2)})
    total = out.agg(F.count("*").alias("_all"))
    for key, name in (("_suffix", "suffix_share"), ("_domain", "domain_share")):
        # One row in each statistic for a suffix; adaptive execution picks the join.
        out = out.join(out.groupBy(key).agg(F.count("*").alias(name)), key)
    n = max(total.first()["_all"], 1)
    return out.withColumns({c: F.col(c) / n for c in ("suffix_share", "domain_share")}).drop("_suffix", "_domain")


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", train_rows: int = 200_000,
               trees: int = 10, depth: int = 3, seed: int = 0) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow
    or block) and ``FEATURES`` to every row, replacing columns of these names.

    The trees learn from the URLs that ``rules`` decide, about ``train_rows`` of
    them sampled if there are more.  If rules decide none or all alike, the
    others get that verdict, or are allowed.  Null URLs have an empty host."""
    new = ["host", "path", "rule", "verdict", *FEATURES, "block", "lexical", "probability", "rawPrediction", "prediction"]
    kept = urls.select(*[c for c in urls.columns if c not in new or c == url_col])
    url = F.col(url_col)
    judged = kept.withColumns({"host": host(url), "path": path(url)}) \
        .withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules)) \
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.col("_rule.verdict")}).drop("_rule")
    judged = VectorAssembler(inputCols=FEATURES, outputCol="lexical").transform(with_features(judged, url, F.col("host")))
    known = judged.where("verdict is not null").select("lexical", (F.col("verdict") == "block").cast("double").alias("block"))
    count = {r["block"]: r["count"] for r in known.groupBy("block").count().collect()}
    if len(count) < 2:
        other = F.lit("block" if 1.0 in count else "allow")
        return judged.withColumn("verdict", F.coalesce("verdict", other)).drop("lexical")
    share = min(1.0, train_rows / sum(count.values()))
    learner = GBTClassifier(featuresCol="lexical", labelCol="block", maxIter=trees, maxDepth=depth, seed=seed)
    model = learner.fit(known.sample(share, seed) if share < 1 else known)
    return model.transform(judged).withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))) \
        .drop("lexical", "probability", "rawPrediction", "prediction")
