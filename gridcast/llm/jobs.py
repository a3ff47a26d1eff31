"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, base)``, reads whole tables (``documents``, ``benchmark``,
``labels``, ``pages``) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    decontaminate,
    html_text,
    language_model,
    licenses,
    manifest,
    mixing,
    packing,
    periodic_runs,
    pseudonyms,
    quality,
    simhash,
    token_store,
    toxicity,
)
from gridcast.session import materialize, shared_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that jobs use unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int):
    """Which of so many parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Which licenses each document names, and where the wordings that must match exactly stand."""
    found = licenses.find_notices(_table(spark, base, "documents"))
    phrases = F.array(*(F.lit(text) for _, text in licenses.PHRASES))
    exact = F.filter("notices", lambda x: (x["edits"] == 0) & F.array_contains(phrases, x["notice"]))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min(F.transform("exact", lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda x: x["first_word"])).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to a token store and report each document as it is read back."""
    folder = shared_path(spark, "tokens")
    shards = token_store.write_store(_table(spark, base, "documents"), folder, tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_store.read_store(shards, folder).select("doc_id", "start", "n_tokens", checksum)


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The ledger of quality rules with the verdict of the current policy."""
    ledger = quality.rule_ledger(_table(spark, base, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.rejected_by("base").alias("base_failed"),
        (~quality.rejected_by("v1")).alias("kept"),
        "failed",
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymized(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced; set ``PSEUDONYM_KEY`` to keep pseudonyms secret."""
    key = os.environ.get("PSEUDONYM_KEY", "not a secret").encode()
    return pseudonyms.pseudonymize(_table(spark, base, "documents"), key)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """How probable each document is by what four fifths of the documents teach."""
    return language_model.score_texts(_table(spark, base, "documents"), _fold(5) == 1)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of two thirds of the documents."""
    docs = _table(spark, base, "documents")
    labels = _table(spark, base, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    sizes = docs.select(F.col("doc_id").alias("id"), F.length("text").alias("size"))
    chosen = materialize(toxicity.sample_ids(sizes.join(labels.withColumnRenamed("doc_id", "id"), "id")), "sample")
    # The sample has a fixed size, so it goes to the texts and not the texts to it.
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    labelled = texts.join(F.broadcast(chosen), "id")
    return toxicity.score_documents(docs, labelled).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base, "pages")
    # The address comes along as part of the key, so no join has to bring it back.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = html_text.extract_text(keyed, "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a mix of the sources by weight takes."""
    return mixing.mix(_table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words those cover."""
    found = decontaminate.find_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    covered = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )


def manifest_check(docs: DataFrame, now: DataFrame) -> DataFrame:
    """Write the manifest of ``docs`` and prove for each row whether ``now`` holds it unchanged."""
    folder = shared_path(docs.sparkSession, "manifest")
    manifest.write_manifest(docs, folder)
    return manifest.check_rows(now, folder)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of a document stands in token sequences of a fixed length."""
    return packing.pack(_table(spark, base, "documents"), tokenizer_file())


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, the longest of them, and checksums of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    # Of equally long runs the first counts, then the one with the shortest period.
    order = lambda r: F.struct(-r["length"], r["start"], r["period"])
    longest = F.array_min(F.transform("runs", order))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
