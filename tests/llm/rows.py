"""Small document tables for tests, with the odd rows that real tables have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \n\t ", "a", "word " * 3000, "x" * 30_000, "naïve 你好 👍🏽 é", "\x00\x85ſ"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0, lang: str | None = None) -> DataFrame:
    rows = [(first_id + i, text, lang, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
