"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import new_work_dir
from riskledger.llm import (
    bpe,
    collocations,
    decontaminate,
    licences,
    line_dedup,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    substring_dedup,
    vector_codes,
    web_archive,
)
from riskledger.llm.texts import documents


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition counts and whether the quality rules keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.judge(documents(spark, folder)).select(*columns, "perplexity")


def trusted_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under models of the texts labelled good and not toxic, and the verdict."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.classify(documents(spark, folder), labels.where("quality = 1 AND toxic = 0"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of what they decode to."""
    return bpe.round_trip(documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of three-line windows that occur earlier in the corpus."""
    columns = ["doc_id", "text", "n_lines", "n_removed", "removed"]
    return line_dedup.remove_repeated_lines(documents(spark, folder)).select(*columns)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that whole documents or whole lines of them state."""
    return licences.find_licences(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that documents hold, word for word or with a few edits."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 50 bytes that earlier documents hold leaves of every document."""
    left = substring_dedup.remove_repeated_strings(documents(spark, folder))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the basic kinds, their digest, and all spans."""
    found = secrets.find_secrets(documents(spark, folder))
    basic = F.filter("secrets", lambda s: s["place"] < len(secrets.BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(rule.kind) for rule in secrets.BASE_RULES],
        F.sha2(secrets.written(basic), 256).alias("base_sha256"), secrets.written(F.col("secrets")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words stand together most unlike chance."""
    return collocations.collocations(documents(spark, folder))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of 16 bytes and how far it is from what the code stands for."""
    return vector_codes.code_errors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as read back from web archives that store equal payloads once."""
    path = new_work_dir(spark, "archives")
    web_archive.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = web_archive.resolve(web_archive.read_archives(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
