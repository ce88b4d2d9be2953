"""Ready-to-run jobs: each applies one corpus operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (
    alignment,
    chat,
    decontamination,
    extraction,
    filter_audit,
    language,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality,
    tokens,
    toxicity,
)

QUERY_SHARE = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_and_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page, judged together so that they share evidence."""
    documents = language.document_records(_table(spark, folder, "documents")).drop("text_hash")
    pages = language.page_records(_table(spark, folder, "pages"))
    return language.identify_languages(documents.unionByName(pages, allowMissingColumns=True)).select(
        "doc_id", "page_id", "declared", "language", "confidence", "accepted"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they come from."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        decontamination.items_digest("item_ids").alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.drop("text_hash")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extraction.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % QUERY_SHARE == 0), k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.link_near_duplicates(_table(spark, folder, "documents")).drop("text_hash", "root")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    documents = _table(spark, folder, "documents")
    return alignment.align_vocabularies(documents, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
