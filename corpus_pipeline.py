"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage works on what the one before it has kept. All but the last return
the columns of the documents, with ``n_chars`` counted anew where the text has
changed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import bpe, decontaminate, quality, repeats, simhash
from weekcast.llm.tables import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, document)``, so that no other column can clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def _unpacked(packed: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with a new text where one is given."""
    new = {"text": F.col("text")}
    if text is not None:
        new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return packed.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return _unpacked(quality.judge(_packed(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay.

    Different texts under one id are judged each on its own.
    """
    # Sorts by id and tells texts apart; ids beyond 51 bits lose their order, not their difference.
    key = F.shiftleft("doc_id", 12).bitwiseOR(F.xxhash64("text").bitwiseAND(F.lit(4095)))
    rows = _packed(docs).withColumn("key", key)
    found = simhash.near_duplicates(rows, shingle_words=4, distance=4, doc_id="key")
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    return _unpacked(rows.join(others, "key", "left_anti").dropDuplicates(["doc_id", "text"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that earlier documents have.

    A character that a cut goes through is removed whole. Null texts become empty.
    """
    cut = repeats.remove_repeats(_packed(docs), length=50)
    text = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return _unpacked(cut, docs, F.when(F.size("spans") > 0, whole).otherwise(text))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words that are passages of benchmark items; null and empty texts stay as they are."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unpacked(decontaminate.find_passages(_packed(docs), benchmark), docs, F.col("cleaned"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document; null and empty texts have no ids."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
