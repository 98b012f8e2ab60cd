"""Exact duplicates, found by two passes over a Bloom filter.

The first pass enters every text's hash into a filter and keeps the positions
that more than one row has hit. The second tests all rows against these
positions: rows that miss one are unique and pass straight through, and only
the others are shuffled to be grouped by their digests. The filter's size is
bounded. On a corpus too large for it more unique rows are shuffled along, but
the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import stored

#: Positions per row, and the most positions a filter has: 16 MB, which each executor holds once.
POSITIONS_PER_ROW, MAX_POSITIONS = 16, 1 << 27
#: At most so many groups count as large; their summaries go to all executors instead of their rows to one task.
LARGE_GROUPS = 10_000
_BITMAP = 1 << 15  # bits in one bitmap of the bitmap functions
WHITESPACE = " \t\n\x0b\x0c\r"


def _positions(size: int) -> list[Column]:
    """A row's two places in a filter of ``size`` positions, a power of two."""
    key = F.xxhash64("text_sha256")
    return [half.bitwiseAND(F.lit(size - 1)) for half in (key, F.shiftrightunsigned(key, 32))]


def _repeated_positions(rows: DataFrame, size: int) -> DataFrame:
    """``(bucket, bits)``: a bitmap of the filter positions that several rows have hit."""
    hits = rows.select(F.explode(F.array_distinct(F.array(*_positions(size)))).alias("position"))
    return (
        hits.groupBy("position")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy(F.floor(F.col("position") / _BITMAP).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("position") % _BITMAP).alias("bits"))
    )


def _with_suspicion(rows: DataFrame, bitmaps: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``suspect``: whether all of a row's positions were hit by several rows."""
    found = []
    for k, position in enumerate(_positions(size)):
        side = bitmaps.select(F.col("bucket").alias(f"bucket_{k}"), F.col("bits").alias(f"bits_{k}"))
        rows = rows.join(F.broadcast(side), F.floor(position / _BITMAP) == F.col(f"bucket_{k}"), "left")
        place = (position % _BITMAP).cast("int")
        byte = F.conv(F.hex(F.substring(f"bits_{k}", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        found.append(F.coalesce(F.getbit(byte.cast("int"), place % 8) == 1, F.lit(False)))
    return rows.withColumn("suspect", found[0] & found[1])


def find_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``documents``.

    Texts are equal if they are the same without their ASCII whitespace; null
    counts as empty. Of equal texts the longest original stays, then the one
    with the smallest id. Rows without an id come after those with one, and of
    rows that agree in length and id exactly one stays. Other columns of
    ``documents`` are ignored.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.char_length(given).alias("n_chars"),
            F.sha2(F.translate(given, WHITESPACE, ""), 256).alias("text_sha256"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    n_rows = rows.count()
    size = min(MAX_POSITIONS, max(_BITMAP, 1 << (POSITIONS_PER_ROW * n_rows - 1).bit_length()))
    tested = _with_suspicion(rows, stored(_repeated_positions(rows, size), "filter"), size)
    suspects = tested.where("suspect").select("doc_id", "n_chars", "text_sha256", "row")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = stored(
        suspects.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size")), "copy-groups"
    )
    large = F.col("group_size") * LARGE_GROUPS > n_rows
    in_large = suspects.join(F.broadcast(groups.where(large)), "text_sha256", "left")
    others = in_large.where("first is null").drop("first", "group_size").join(groups.where(~large), "text_sha256")
    grouped = (
        in_large.where("first is not null")
        .unionByName(others)
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            "text_sha256",
        )
    )
    unique = tested.where("not suspect").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    return unique.unionByName(grouped)
