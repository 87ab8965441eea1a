"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from streamtally.llm.shared_storage import new_folder
from tests.llm.rows import SCHEMA

ITEM = "Which of the seven rivers crosses the old border twice before noon? It is the river Ambolo near the northern gate."
HARBOUR = "the harbour master counts every boat that comes in after dark and writes its name into a long green book"
ORCHARD = "most apples in this orchard ripen late because cold air gathers between both hills during the whole of spring"


def _rows(spark, rows):
    return spark.createDataFrame([(doc_id, text, None, None, None) for doc_id, text in rows], SCHEMA)


def _kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_near_duplicates_do_not_depend_on_ids(spark):
    docs = _rows(spark, [(None, HARBOUR), (9, HARBOUR), (7, HARBOUR), (7, ORCHARD), (None, ITEM), (None, ITEM)])
    assert _kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [(7, ORCHARD), (7, HARBOUR), (None, ITEM)]


def test_leaked_documents_go_with_or_without_an_id(spark):
    tables = new_folder(spark, "pipeline-test")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = _rows(spark, [(None, ITEM), (None, HARBOUR), (3, f"Read this. {ITEM}"), (3, ORCHARD), (4, None)])
    assert _kept(corpus_pipeline.drop_leaked(spark, docs, tables)) == [(3, ORCHARD), (4, None), (None, HARBOUR)]
