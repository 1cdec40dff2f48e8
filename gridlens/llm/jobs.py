"""One runnable job per corpus operator, each over a data folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.backoff_model import score_texts
from gridlens.llm.benchmark_leaks import benchmark_leaks
from gridlens.llm.language_mixture import language_of, train_languages
from gridlens.llm.licences import find_licences
from gridlens.llm.minhash_groups import minhash_groups
from gridlens.llm.parity_join import near_duplicate_groups
from gridlens.llm.passage_dedup import drop_repeated_passages
from gridlens.llm.secret_scan import find_secrets, span_list
from gridlens.llm.source_mix import mix_sources
from gridlens.llm.token_alignment import align_tokens, count_links
from gridlens.llm.url_templates import judge_urls
from gridlens.llm.weighted_sampling import fingerprints

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by its id's checksum, or without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, min_percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    return drop_repeated_passages(_table(spark, folder, "documents"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return find_licences(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, ~_held_out(10, 0)).withColumn("held_out", _held_out(10, 0))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other random strings."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(F.col("known_spans")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and its share, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = train_languages(docs.where(~_held_out(3, 1)))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.share").alias("score"), "found.languages")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and how alike they are."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """One fingerprint for every document and distinct text of it."""
    return fingerprints(_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_key")))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers cut each document, and how common the links between their tokens are.

    ``tokenizers`` is the folder with the tokenizers' files, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which of them to keep."""
    return minhash_groups(_table(spark, folder, "documents"), shingle_words=3, min_percent=85)
