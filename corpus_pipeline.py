"""Prepare documents for training: filter, deduplicate, decontaminate, redact, tokenise.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import decontamination, piece_codec, secret_scan, simhash, toxicity
from streamtally.llm.jobs import TOXIC_FROM
from streamtally.llm.shared_storage import stored
from streamtally.llm.tables import read_corpus_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` does not find toxic; empty ones stay."""
    model = toxicity.fit(docs, read_corpus_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs, model, {"document": F.struct("*")})
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("document.*")


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, since ids may be missing or repeated.

    They are stored, so that a row has the same key each time it is read.
    """
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id if none has any."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicate_groups(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(by_id).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    keyed = with_row_key(docs)
    leaks = decontamination.find_leaks(keyed, read_corpus_table(spark, tables_dir, "benchmark"), "row_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    rest = F.struct(*(name for name in docs.columns if name != "text"))
    found = secret_scan.scan(docs, secret_scan.read_ranks(), {"document": rest}, with_redacted=True)
    redacted = found.select("document.*", F.col("redacted").alias("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, and the text that they decode to."""
    model = piece_codec.PieceModel.load(piece_codec.model_path())
    columns = {name: F.col(name) for name in ("doc_id", "lang", "source")}
    return piece_codec.round_trip(docs, model, columns).select(*columns, "n_tokens", "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
