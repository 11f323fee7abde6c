"""Column expressions for the word-count family: tokens, case folding and
regular-expression deletion.  All of them are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters of the classic word count: space, tab, line feed, carriage
# return and form feed.  Vertical tab, no-break space and other Unicode spaces
# are ordinary characters.  The pattern is a Java regular expression.
DELIMITER_RUN = r"[ \t\n\r\f]+"

# Spark compiles about this many nested replacements; longer lists are folded.
MAX_NESTED_PATTERNS = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(line: Column | str) -> Column:
    """The tokens of a line, in order, as ``array<string>`` (never an empty token)."""
    return F.array_remove(F.split(_col(line), DELIMITER_RUN), "")


def token_count(line: Column | str) -> Column:
    """Number of tokens of a line, computed without materialising rows."""
    return F.size(token_array(line))


def fold_case(line: Column | str) -> Column:
    """Lower-case a whole line with the locale-independent Unicode mapping."""
    return F.lower(_col(line))


def effective_patterns(patterns: Sequence[str]) -> list[str]:
    """The patterns that actually change text: blanks dropped, repeats dropped,
    first occurrence kept, order preserved."""
    seen: set[str] = set()
    out: list[str] = []
    for p in patterns:
        if p == "" or p in seen:
            continue
        seen.add(p)
        out.append(p)
    return out


def strip_patterns(line: Column | str, patterns: Sequence[str]) -> Column:
    """Delete every match of each pattern, applying the patterns one after the
    other in the given order (never merged into one alternation, since order
    changes the result).  In a short list each pattern is a literal, compiled
    once per task; a long one is folded over as an array, since a plan cannot
    nest thousands of expressions."""
    out, own = _col(line), effective_patterns(patterns)
    if len(own) > MAX_NESTED_PATTERNS:
        listed = F.from_json(F.lit(json.dumps(own)), "array<string>")
        return F.aggregate(listed, out, lambda text, p: F.regexp_replace(text, p, F.lit("")))
    for p in own:
        out = F.regexp_replace(out, F.lit(p), F.lit(""))
    return out


def java_regex_is_valid(pattern: Column | str) -> Column:
    """True when ``pattern`` compiles as a Java regular expression, evaluated
    on the executors by the same regex engine that ``regexp_replace`` uses."""
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                               F.lit("compile"), _col(pattern))
    return compiled.isNotNull()
