"""Corpus jobs over the tables in a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.llm.contamination import contaminated
from telemetry_spark.llm.language import identify_languages
from telemetry_spark.llm.licenses import license_report
from telemetry_spark.llm.packing import packing_report
from telemetry_spark.llm.passages import drop_repeated_passages
from telemetry_spark.llm.phrases import phrase_fingerprints
from telemetry_spark.llm.resampling import resample
from telemetry_spark.llm.secrets import scan_documents
from telemetry_spark.llm.sharding import shard_documents
from telemetry_spark.llm.simhash import near_duplicates
from telemetry_spark.llm.urls import UrlRule, judge_urls
from telemetry_spark.llm.vectors import compression_report
from telemetry_spark.sources.tables import read_table

SHARDS = 8
URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4)


def compared_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, and how like it its edited copy and its successor are."""
    return phrase_fingerprints(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight equal shards, and its shard if a ninth is added."""
    return shard_documents(read_table(spark, sf_dir, "documents"), [1.0] * SHARDS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials and keys in every document."""
    return scan_documents(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens as sequences of power-of-two length."""
    return packing_report(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where."""
    return license_report(read_table(spark, sf_dir, "documents"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error."""
    return compression_report(read_table(spark, sf_dir, "embeddings"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
