"""Tokenisers and line renderers as JVM-side Column expressions.

Both tokenisers follow the JVM ``String.split`` convention that line-oriented
word counts are defined by: trailing empty tokens are dropped, a leading
separator yields an empty first token, an empty line yields one empty token,
and a non-empty line made only of separators yields no token at all.  Spark's
own ``split`` keeps trailing empty tokens, so the line is right-trimmed of its
separators first; the whole expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as matched by the JVM's \s: space, tab, line feed,
# vertical tab, form feed and carriage return.  U+3000, NBSP and other
# Unicode spaces are deliberately not separators.
WHITESPACE_RUN = "[ \\t\\n\\u000B\\f\\r]+"

# The single-space tokeniser splits at every U+0020, so repeated spaces give
# empty tokens; only the trailing run is trimmed.
SPACE = " "
SPACE_RUN = " +"


def _split_jvm_style(value: Column, split_pattern: str, trailing_pattern: str) -> Column:
    return split_trimmed(value, trimmed_body(value, trailing_pattern), split_pattern)


def trimmed_body(value: Column, trailing_pattern: str) -> Column:
    """``value`` without its trailing separators."""
    # \z (not $) so that a final U+2028 or NEL is never mistaken for the end.
    return F.regexp_replace(value, trailing_pattern + "\\z", "")


def split_trimmed(value: Column, body: Column, split_pattern: str) -> Column:
    """Tokens of a line given its trimmed ``body``: none if only separators, else ``split``."""
    return F.when((body == "") & (value != ""), F.array().cast("array<string>")).otherwise(
        F.split(body, split_pattern, -1)
    )


# (split pattern, trailing pattern) of each tokeniser.
PATTERNS = {"whitespace": (WHITESPACE_RUN, WHITESPACE_RUN), "space": (SPACE, SPACE_RUN)}


def whitespace_tokens(value: Column | str) -> Column:
    """Array of tokens split on runs of ASCII whitespace; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return _split_jvm_style(col, WHITESPACE_RUN, WHITESPACE_RUN)


def space_tokens(value: Column | str) -> Column:
    """Array of tokens split at every single space; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return _split_jvm_style(col, SPACE, SPACE_RUN)


def arrow_line(word: Column | str, cnt: Column | str) -> Column:
    """``word====count``, the row rendering handed to per-row callbacks."""
    return F.concat(_c(word), F.lit("===="), _c(cnt).cast("string"))


def tuple_line(word: Column | str, cnt: Column | str) -> Column:
    """``(word,count)``, the rendering of a saved count pair."""
    return F.concat(F.lit("("), _c(word), F.lit(","), _c(cnt).cast("string"), F.lit(")"))


def offset_range_line(topic, partition, from_offset, until_offset) -> Column:
    """``[topic]t[partition]p[fromOffset]f[untilOffset]u``, the offset report line."""
    return F.concat(
        F.lit("[topic]"), _c(topic),
        F.lit("[partition]"), _c(partition).cast("string"),
        F.lit("[fromOffset]"), _c(from_offset).cast("string"),
        F.lit("[untilOffset]"), _c(until_offset).cast("string"),
    )


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
