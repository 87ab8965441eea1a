"""The corpus jobs: each applies one operator to its whole table.

Every function takes the session and the folder that holds the tables, and
returns one row for each document (or page) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import decontamination, language_id, phrase_fingerprints, piece_codec, repeated_passages, secret_scan, sharding, simhash, source_mix, toxicity, warc_archive
from streamtally.llm.shared_storage import new_folder
from streamtally.llm.tables import read_corpus_table
from streamtally.llm.words import word_count

TOXIC_FROM = 0.7
SHARDS = 8


def fold(doc_id: str, folds: int) -> Column:
    """Number of the fold that a document belongs to, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents, model, {"doc_id": F.col("doc_id")})
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two of three folds."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit(documents, read_corpus_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score(documents, model, {"doc_id": F.col("doc_id")})
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    path = new_folder(spark, "archives")
    warc_archive.write_archives(read_corpus_table(spark, tables_dir, "pages"), path)
    records = warc_archive.read_archives(spark, path, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the secrets in every document."""
    return secret_scan.scan(read_corpus_table(spark, tables_dir, "documents"), secret_scan.read_ranks(), {"doc_id": F.col("doc_id")})


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = piece_codec.PieceModel.load(piece_codec.model_path())
    return piece_codec.round_trip(read_corpus_table(spark, tables_dir, "documents"), model, {"doc_id": F.col("doc_id")}, with_values=False)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among eight, and among nine."""
    tree = sharding.shard_tree(SHARDS)
    return sharding.assign(read_corpus_table(spark, tables_dir, "documents"), tree, sharding.with_new_region(tree))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with its neighbour."""
    return phrase_fingerprints.compare_with_edits(read_corpus_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long passages that stand elsewhere too."""
    return repeated_passages.remove_repeated(read_corpus_table(spark, tables_dir, "documents")).drop("kept")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source takes from every document; sources weigh 1, 2 and 3 in turn."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    weights = source_mix.cycled_weights(documents)
    mixed = source_mix.mix(documents, F.array("source"), word_count("text"), weights, ["doc_id", "text"], {"doc_id": F.col("doc_id")})
    source = F.col("sources")[0]
    return mixed.select("doc_id", "size", source["source_size"].alias("source_size"), source["target"].alias("target"), "taken")
