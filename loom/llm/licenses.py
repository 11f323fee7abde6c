"""License scan by ordered signature rules, in SQL functions only.

Every rule is a regular expression over a text's words with a key word, a
priority and a confidence.  Texts without any key word skip all rules, and a rule
runs only where its own key word occurs.  Rules apply from the most to the
least specific; the words a rule has claimed are masked, so a detection whose
interval lies in an earlier one is suppressed.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# label: key word, names (words; ?: optional), versions
FAMILIES = {
    "agpl": ("affero", ["gnu? affero general public", "affero gpl"], ["3", "1"]),
    "lgpl": ("lesser", ["gnu? lesser general public", "lesser gpl"], ["3", "2 1"]),
    "gpl": ("general", ["gnu? general public"], ["3", "2", "1"]),
    "apache": ("apache", ["apache software?", "asl"], ["2 0", "2", "1 1"]),
    "mpl": ("mozilla", ["mozilla public"], ["2 0", "1 1"]),
    "epl": ("eclipse", ["eclipse public"], ["2 0", "1 0"]),
    "cddl": ("distribution", ["common development and distribution"], ["1 1", "1 0"]),
    "eupl": ("european", ["european union public"], ["1 2", "1 1"]),
    "artistic": ("artistic", ["artistic", "perl artistic"], ["2 0", "1 0"]),
    "bsl": ("boost", ["boost software?"], ["1 0"]),
    "mit": ("mit", ["mit", "mit x11", "mit expat"], []),
    "bsd": ("bsd", ["bsd", "2 clause bsd", "3 clause bsd", "new bsd", "simplified bsd", "bsd 2 clause", "bsd 3 clause"], []),
    "isc": ("isc", ["isc"], []),
    "zlib": ("zlib", ["zlib", "zlib libpng"], []),
    "ofl": ("font", ["sil? open font"], ["1 1"]),
    "cc": ("commons", ["creative commons", "creative commons attribution",
                       "creative commons attribution sharealike", "creative commons attribution noncommercial"],
           ["4 0", "3 0"]),
}
# Notices that name no license in the usual form: label, key word, words, confidence.
NOTICES = [
    ("agpl", "agpl", "agpl", 0.8), ("lgpl", "lgpl", "lgpl", 0.8), ("gpl", "gpl", "gpl", 0.8),
    ("cc", "cc", "cc by nc? nd? sa? 4 0", 0.95), ("cc", "cc", "cc by nc? nd? sa? 3 0", 0.95),
    ("cc", "cc", "cc by nc? nd? sa?", 0.7), ("cc0", "cc0", "cc0", 0.8),
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", 0.95),
    ("public domain", "domain", "released? into? the? public domain", 0.7),
    ("unlicense", "unlicense", "the unlicense", 0.9), ("wtfpl", "wtfpl", "wtfpl", 0.8),
    ("proprietary", "reserved", "all rights reserved", 0.5), ("copyright", "copyright", "copyright", 0.3),
]
# Identifiers of the SPDX license list, as words.  A tag may name any; in other
# text, those of one word are left to the notices above.
IDENTIFIERS = {
    "mit": ["mit", "x11"],
    "bsd": ["0bsd", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause"],
    "apache": ["apache 1 1", "apache 2 0"],
    "gpl": ["gpl 1 0", "gpl 2 0", "gpl 3 0"],
    "lgpl": ["lgpl 2 0", "lgpl 2 1", "lgpl 3 0"],
    "agpl": ["agpl 1 0", "agpl 3 0"],
    "mpl": ["mpl 1 1", "mpl 2 0"],
    "epl": ["epl 1 0", "epl 2 0"],
    "cddl": ["cddl 1 0", "cddl 1 1"],
    "eupl": ["eupl 1 1", "eupl 1 2"],
    "artistic": ["artistic 1 0", "artistic 2 0"],
    "bsl": ["bsl 1 0"],
    "isc": ["isc"],
    "zlib": ["zlib"],
    "ofl": ["ofl 1 0", "ofl 1 1"],
    "cc": ["cc by 3 0", "cc by 4 0", "cc by sa 3 0", "cc by sa 4 0", "cc by nc 4 0"],
    "cc0": ["cc0 1 0"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl"],
    "postgresql": ["postgresql"],
    "python": ["python 2 0", "psf 2 0"],
}
_VERBS = "(?: licensed | licenced | released | distributed | available | published | provided )"


def _words(phrase: str) -> str:
    """A pattern for consecutive words in which each word has a blank on both sides."""
    return "".join(f"(?: {w[:-1]} )?" if w.endswith("?") else f" {w} " for w in phrase.split())


def signature_rules() -> list[dict]:
    """All rules, the most specific first: every name of a license with its
    versions, as a grant ("licensed under ...") and as a plain mention, the SPDX
    identifiers and the other notices.  Before all others, a rule without a label
    claims what a text says it is not licensed under."""
    rules = []
    kind = "(?: license | licence )"
    for label, (key, names, versions) in FAMILIES.items():
        for name, version in product(names, [*versions, ""]):
            tail = f"(?: version | v )?{_words(version)}" if version else ""
            for grant, after in product((True, False), (kind, "")):
                if not after and not version:
                    continue  # a bare name says too little
                regex = (f"{_VERBS} under (?: the | a )?" if grant else "") + _words(name) + after + tail
                rules.append({"label": label, "key": f" {key if key in name else name.split()[0].strip('?')} ",
                              "regex": regex, "confidence": 0.6 + 0.15 * grant + 0.15 * bool(version) + 0.05 * bool(after),
                              "size": len(name.split()) + 4 * grant + 2 * len(version.split()) + bool(after)})
    rules += [{"label": label, "key": f" {key} ", "regex": _words(words), "confidence": confidence,
               "size": len(words.split())} for label, key, words, confidence in NOTICES]
    for label, names in IDENTIFIERS.items():
        for name in names:
            rules.append({"label": label, "key": " spdx ", "regex": _words(f"spdx license identifier {name}"),
                          "confidence": 1.0, "size": 10 + len(name.split())})
            if " " in name:
                rules.append({"label": label, "key": f" {name.split()[0]} ", "regex": _words(name), "confidence": 0.8,
                              "size": len(name.split())})
    denied = (f"(?: not | never | longer ){_VERBS} under (?: (?!but )[^ ]+ ){{1,8}}?"
              "(?:(?<= license | licence | gpl | lgpl | agpl )|(?= but ))")
    rules.append({"label": None, "key": " under ", "regex": denied, "confidence": 0.0, "size": 99})
    return sorted(rules, key=lambda r: -r["size"])


def spaced_words(text: Column) -> Column:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters, each
    with a blank on both sides; an empty string where there are none."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "  ")
    lower = F.when(words.rlike(r"^[\x00-\x7F]*$"), F.lower(words)).otherwise(
        F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    trimmed = F.trim(lower)
    return F.when(trimmed == "", F.lit("")).otherwise(F.concat(F.lit(" "), trimmed, F.lit(" ")))


def word_count(spaced: Column) -> Column:
    """Number of words in the form of ``spaced_words``."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def phrase_places(spaced: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase's words stand together, and the first and last
    position (in words, from 0) where they do, null if nowhere."""
    text = _text(phrase)
    own = F.lit(text)
    found = F.contains(spaced, own)
    n = F.when(found, ((F.length(spaced) - F.length(F.replace(spaced, own, F.lit("")))) / F.length(own)).cast("long"))
    total = word_count(spaced)
    first = F.when(found, word_count(F.substring_index(spaced, text, 1)))
    last = F.when(found, total - word_count(F.substring_index(spaced, text, -1)) - len(phrase.split()))
    return F.coalesce(n, F.lit(0).cast("long")), first, last


def _text(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())


def detect(spaced: Column) -> Column:
    """``struct(labels, score)`` for a column of ``spaced_words``: sorted labels
    of the rules that hold, and the highest confidence among them (0 if none, as
    for null and empty texts).  Every row is judged on its own."""
    kind = "array<struct<label: string, key: string, regex: string, confidence: double>>"
    rules = F.from_json(F.lit(json.dumps(signature_rules())), kind)
    start = F.struct(spaced.alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def apply(state: Column, rule: Column) -> Column:
        masked = F.regexp_replace(state["text"], rule["regex"], F.lit(" # "))
        return F.when(F.regexp_like(state["text"], rule["regex"]), F.struct(
            masked.alias("text"), F.array_union(state["labels"], F.array_compact(F.array(rule["label"]))).alias("labels"),
            F.greatest(state["score"], rule["confidence"]).alias("score"))).otherwise(state)

    gate = spaced.rlike(f" (?:{'|'.join(sorted({r['key'].strip() for r in signature_rules() if r['label']}))}) ")
    none = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    found = F.aggregate(F.filter(rules, lambda r: F.contains(spaced, r["key"])), start, apply,
                        lambda s: F.struct(F.array_sort(s["labels"]).alias("labels"), s["score"].alias("score")))
    return F.when(gate, found).otherwise(none)
