"""Tokenisers and renderers on hand-made lines, including irregular whitespace."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.text import arrow_line, offset_range_line, space_tokens, tuple_line, whitespace_tokens

# Made-up lines with irregular whitespace: line, whitespace tokens, space tokens.
CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("a\x0bb\x0c", ["a", "b"], ["a\x0bb\x0c"]),
    ("x\r", ["x"], ["x\r"]),
    ("a  ", ["a", " "], ["a", " "]),
    (" a", [" a"], [" a"]),
]


def jvm_split(value: str, pattern: str) -> list[str]:
    """String.split(regex) of the JVM: trailing empty tokens removed, "" gives [""]."""
    if value == "":
        return [""]
    parts = re.split(pattern, value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_fixed_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "value string")
    rows = df.select("value", whitespace_tokens("value").alias("ws"), space_tokens("value").alias("sp")).collect()
    got = {r["value"]: (r["ws"], r["sp"]) for r in rows}
    for value, ws, sp in CASES:
        assert got[value] == (ws, sp), repr(value)


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "value string")
    assert df.select(F.explode(whitespace_tokens("value"))).count() == 0


ALPHABET = st.sampled_from(list("ab ,\t\n\x0b\x0c\r　  é"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=12))
def test_matches_jvm_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(whitespace_tokens("value").alias("ws"), space_tokens("value").alias("sp")).collect()
    for v, r in zip(values, rows):
        assert r["ws"] == jvm_split(v, "[ \t\n\x0b\x0c\r]+"), repr(v)
        assert r["sp"] == jvm_split(v, " "), repr(v)


def test_renderers(spark):
    df = spark.createDataFrame([("a", 2, "t", 0, 15, 17)], "w string, c bigint, t string, p int, f bigint, u bigint")
    row = df.select(
        arrow_line("w", "c").alias("arrow"), tuple_line("w", "c").alias("pair"),
        offset_range_line("t", "p", "f", "u").alias("range"),
    ).first()
    assert row["arrow"] == "a====2"
    assert row["pair"] == "(a,2)"
    assert row["range"] == "[topic]t[partition]0[fromOffset]15[untilOffset]17"
