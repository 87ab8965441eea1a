"""Readers for the corpus tables: documents, labels, benchmark items, web pages and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` with the columns named in ``SCHEMAS``, cast to their types."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return table.selectExpr(*(f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}" for c in SCHEMAS[name].split(", ")))
