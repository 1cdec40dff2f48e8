"""Prepare a text corpus: language, near duplicates, benchmark leaks, secrets, mix.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before kept, and the folder with the other tables; ``run`` applies them all and
writes every step's result as Parquet in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.benchmark_leaks import benchmark_leaks
from gridlens.llm.language_mixture import UNDETERMINED, language_of, train_languages
from gridlens.llm.parity_join import near_duplicate_groups
from gridlens.llm.secret_scan import redact
from gridlens.llm.source_mix import emit_copies, mix_sources
from gridlens.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be told.

    If no document has a language to learn from, all texts with a letter stay.
    """
    model = train_languages(docs)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["language"] != UNDETERMINED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share an id the one that sorts first stays. Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(*docs.columns)
    first = F.min(F.struct(*docs.columns)).alias("first")
    return left.groupBy("doc_id").agg(first).select("first.*").union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without an id; equal texts share their fate."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    key = F.xxhash64("text")
    leaks = benchmark_leaks(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, key == F.col("leaked"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their weights."""
    return emit_copies(mix_sources(docs))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
