"""Turn a folder of raw documents into packed training sequences.

The stages run in order; each reads what the one before it kept, and its result
is written to the session's shared folder, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import drop_benchmark_passages
from deskpulse.llm.jobs import tokenizer_file
from deskpulse.llm.language import document_records, identify_languages
from deskpulse.llm.near_duplicates import link_near_duplicates
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import keep_good_documents
from deskpulse.llm.text import may_be_among, stored


def _rows_with(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (``left_semi``) or without (``left_anti``) their id and text among ``keys``.

    Rows whose text cannot be among the keys are not joined, so their texts are not shuffled.
    """
    is_likely = may_be_among(keys)("text_hash").alias("likely")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).select("*", is_likely)
    likely = rows.where("likely")
    same = likely["row"]["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (likely["text_hash"] == keys["text_hash"])
    joined = likely.join(keys, same, how).select("row.*")
    return joined if how == "left_semi" else joined.unionByName(rows.where("NOT likely").select("row.*"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _rows_with(docs, stored(rejected.select("doc_id", "text_hash").distinct(), "rejected"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the known languages."""
    return _without(docs, identify_languages(document_records(docs)).where("NOT accepted"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels in ``sf_dir``, scores below its threshold."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Documents without words belong to no group and stay. A document without an id stays
    if none of its group has one. Of rows with the same id and text one stays.
    """
    rows = link_near_duplicates(docs).where("n_shingles > 0")
    rows = stored(rows.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("n")), "groups")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    chosen = rows.groupBy("root").agg(F.min(rank).alias("chosen"))
    marked = rows.join(chosen, "root").select("doc_id", "text_hash", "n", rank.eqNullSafe(F.col("chosen")).alias("stays"))
    repeated = stored(marked.where("stays AND n > 1").select("doc_id", "text_hash"), "repeated")
    once = _without(docs, marked.where("NOT stays OR n > 1"))
    return once.unionByName(_rows_with(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark in ``sf_dir``."""
    return drop_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, packed into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
