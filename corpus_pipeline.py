"""From raw documents to token files: a training corpus in five stages.

Each stage takes ``(spark, docs, base)`` and works on all its predecessor kept.
``base`` is the folder of the tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm import decontaminate, jobs, mixing, quality, simhash, token_store
from gridcast.session import materialize, shared_path


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and sample documents so that the sources come near their weights."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the token store; returns its documents with their place and length in tokens."""
    folder = shared_path(spark, "corpus")
    shards = token_store.write_store(docs, folder, jobs.tokenizer_file())
    return token_store.read_store(shards, folder).select("doc_id", "start", "n_tokens")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), "corpus-stage")
    return STAGES[-1][1](spark, docs, base)
