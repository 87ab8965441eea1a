"""UTF-8 handling of log record bytes, JVM-side.

Decoding replaces each maximal ill-formed subsequence with one U+FFFD (the
Unicode substitution practice), keeps null as null and turns empty bytes into
``''``.  Validity is strict: no overlong forms, no surrogates, nothing above
U+10FFFF and no truncated sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column | str) -> Column:
    """Text of ``raw`` bytes with ill-formed sequences replaced by U+FFFD."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(col.cast("string"))


def is_invalid_utf8(raw: Column | str) -> Column:
    """True when ``raw`` holds bytes that are not well-formed UTF-8; null and empty are valid."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(~F.is_valid_utf8(col.cast("string")), F.lit(False))
