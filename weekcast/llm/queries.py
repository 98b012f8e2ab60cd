"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document
with ids, counts and digests, small enough to compare or join.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import (
    bpe,
    decontaminate,
    exact,
    language,
    licenses,
    quality,
    repeats,
    search,
    simhash,
    token_files,
    toxicity,
)
from weekcast.sources.storage import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fold for every document that depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back where each document lies and a checksum of its ids."""
    path = f"{shared_root(spark)}/weekcast/llm/token-files-{uuid.uuid4().hex}"
    token_files.write(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.checksums(spark, path)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model fitted on two of three folds."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = language.fit(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document by a model fitted on three of four folds of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_sample(documents.join(labels, "doc_id"))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that earlier documents have are cut."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document are benchmark passages, and of which items."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(documents, _table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", "license_sentences")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact.find_copies(_table(spark, data_dir, "documents"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), size=50)
