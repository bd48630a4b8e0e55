"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables folder). Its result is written as Parquet and read
back as the next stage's documents. All but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.llm import decontamination, language, packing, secrets, simhash
from stakelake.llm.common import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null and empty texts and those without letters.

    The languages are learned from the labelled documents themselves. If no document with letters has
    a label, there is none to learn, and every document with letters stays.
    """
    samples = language.labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_language(docs, samples)
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id and its text count as one. Rows without an id are kept, once per text.
    """
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    extra = saved(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_items(docs, benchmark)
    leaks = saved(found.select("doc_id").distinct(), "benchmark-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's `documents` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
