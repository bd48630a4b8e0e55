"""Corpus jobs over a folder of tables (`<table>.parquet`), each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.llm import decontamination, filter_audit, html_text, language, packing, secrets, sharding, simhash, substrings, topk, warc, whole_packing
from stakelake.llm.common import saved
from stakelake.runtime import fresh_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, pages that repeat another as revisits, and list what is read back."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = table(spark, tables_dir, "pages").select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest")
    )
    repeats = saved(
        pages.where(F.octet_length("payload") >= 100)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    path = fresh_dir(spark, "warc")
    warc.write_warc(
        warc.with_revisits(pages, repeats).select(
            name("page_id").alias("record_id"), F.col("url").alias("uri"), "payload", "payload_digest",
            name("refers_to").alias("refers_to"),
        ),
        path,
    )
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return (
        warc.read_warc(spark, path)
        .where("kind = 'record'")
        .select(
            page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
            page("refers_to").alias("refers_to"),
        )
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents, uniformly shuffled, in eight shards of equal row counts, and list their places."""
    shards = saved(sharding.shuffle_into_shards(table(spark, tables_dir, "documents"), 8), "shards")
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words and more that occur elsewhere."""
    found = substrings.remove_repeated_sequences(table(spark, tables_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_benchmark_items(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents, without repeating them."""
    return secrets.find_secrets(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from the training text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    samples = language.labelled_samples(docs.where(fold != 1))
    return language.identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", (fold == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product with each embedding whose id 50 divides."""
    vectors = topk.quantize(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 256)
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def whole_packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies if none is cut needlessly and the sequences are as few as can be found."""
    pieces = whole_packing.pack_whole_documents(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes at each place of each order, by language."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
