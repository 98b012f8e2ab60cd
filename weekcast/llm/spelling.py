"""Spelling variants of words, found by the trie nodes on both sides of one changed letter.

A trie over all words and one over the reversed words number every beginning
and every ending. Skipping the letter at a position leaves a pair of nodes: the
beginning before it and the ending after it. Two words with the same pair
differ by that letter only, and a word whose beginning and ending meet at the
same pair without a skipped letter is the shorter spelling. So a join on
integer pairs finds exactly the words that are one edit apart. As a pair leaves
one letter open, it has no more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import stored

#: Letters of words; all have code points below 256, so that short beginnings fit into an integer.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Nodes down to this depth are numbered by their letters; the tries below them are walked apart from each other.
HEAD = 5
_NO_NODE = 0  # only one word passes here, so nothing can match


def words_of(documents: DataFrame, min_letters: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, word)`` for every run of ``min_letters`` letters or more, with A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"([{LETTERS}]{{{min_letters},}})"))
    words = documents.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))
    return words.withColumn("word", F.translate("word", UPPER, LOWER))


def _common(a: str, b: str) -> int:
    """How many letters two words share from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _walk(words: Iterator[str], first_number: int) -> Iterator[list[int]]:
    """The numbers of the nodes on each word's path, for distinct words in sorted order."""
    path: list[int] = []
    number, shared, word = first_number, 0, next(words, None)
    while word is not None:
        following = next(words, None)
        ahead = _common(word, following) if following is not None else 0
        top = [int.from_bytes(b"\x01" + word[:d].encode("latin-1")) for d in range(min(HEAD, len(word) + 1))]
        known = path[HEAD : shared + 1]
        new = max(shared, ahead) + 1 - HEAD - len(known)
        path = top + known + [number - k for k in range(max(0, new))]
        number -= max(0, new)
        yield path + [_NO_NODE] * (len(word) + 1 - len(path))
        shared, word = ahead, following


def _with_nodes(words: DataFrame, key: str, name: str) -> DataFrame:
    """``words`` with the numbers of the trie nodes that the column ``key`` passes, from the root on."""
    names = [*words.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def spellings() -> Iterator[str]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    yield from batch.column(key).to_pylist()

        paths = _walk(spellings(), -1 - (TaskContext.get().partitionId() << 40))
        for path in paths:
            batch = waiting.pop(0)
            own = [path, *(next(paths) for _ in range(batch.num_rows - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.list_(pa.int64()))], names)

    schema = words.withColumn(name, F.lit(None).cast("array<long>")).schema
    return words.repartition(F.substring(key, 1, HEAD)).sortWithinPartitions(key).mapInArrow(run, schema)


def _node_pairs(words: DataFrame) -> DataFrame:
    """``(before, after, skips, first_of_run, n, place)``: the node pairs of every word, with a letter skipped or not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n, place, before, after in zip(*(batch.column(c).to_pylist() for c in names)):
                for i in range(len(word) + 1):
                    left, ends = before[i], len(word) - i
                    if left and after[ends]:
                        rows.append((left, after[ends], False, False, n, place))
                    if left and ends and after[ends - 1]:
                        # Dropping any letter of a run gives the same shorter word: it counts at the first one.
                        rows.append((left, after[ends - 1], True, i == 0 or word[i] != word[i - 1], n, place))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], fields)

    names = ["word", "n", "place", "before", "after"]
    fields = ["before", "after", "skips", "first_of_run", "n", "place"]
    return words.select(names).mapInArrow(
        run, "before long, after long, skips boolean, first_of_run boolean, n long, place long"
    )


def _neighbours(pairs: DataFrame) -> DataFrame:
    """``(place, n_near, best)``: how many words are one edit away, and the most frequent of them."""
    # By frequency, then by the place of the word that sorts first.
    rank = F.struct("n", (-F.col("place")).alias("turn"))
    groups = (
        pairs.groupBy("before", "after")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("skips"), F.struct(rank.alias("rank"), "first_of_run"))), False).alias("long"),
            F.max(F.when(~F.col("skips"), rank)).alias("short"),
        )
        .where("size(long) + int(short is not null) > 1")
    )
    longs = groups.select("short", F.size("long").alias("size"), F.slice("long", 1, 2)["rank"].alias("top"), F.explode("long").alias("own"))
    # Words with a skipped letter are near each other; the word without it is near those it is counted for.
    short = F.when(F.col("own.first_of_run"), F.col("short"))
    other = F.when(F.col("own.rank") == F.col("top")[0], F.get("top", F.lit(1))).otherwise(F.col("top")[0])
    near = longs.select(
        F.col("own.rank.turn").alias("turn"),
        (F.col("size") - 1 + short.isNotNull().cast("int")).alias("n_near"),
        F.greatest(other, short).alias("best"),
    )
    firsts = groups.where("short is not null").select("short", F.filter("long", lambda x: x["first_of_run"]).alias("long"))
    near = near.unionByName(
        firsts.select(F.col("short.turn").alias("turn"), F.size("long").alias("n_near"), F.get("long", F.lit(0))["rank"].alias("best"))
    )
    return (
        near.where("n_near > 0")
        .groupBy((-F.col("turn")).alias("place"))
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(place, root)``: where following ``forms(place, form)`` from word to word ends."""
    links = stored(forms.select("place", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("place").alias("root"), F.col("root").alias("next"))
        jumped = stored(links.join(further, "root", "left"), "roots")
        if jumped.where("next is not null").isEmpty():
            return links
        links = jumped.select("place", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, min_letters: int = 7, min_n: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word of ``words``.

    Words count if they have ``min_letters`` letters and ``min_n`` rows. Two are
    near if one inserted, deleted or replaced letter makes one the other. A
    word's ``form`` is the most frequent word near it, of equally frequent ones
    the first in code-point order, if that is at least ``ratio`` times (more
    than once) as frequent; otherwise null. ``root`` is where forms of forms
    end, and the word itself if it has none. Null words and other columns are
    ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_n))
    listed = stored(counted.orderBy("word").withColumn("place", F.monotonically_increasing_id()), "words")
    nodes = _with_nodes(listed.withColumn("turned", F.reverse("word")), "word", "before")
    near = _neighbours(_node_pairs(_with_nodes(nodes, "turned", "after")))
    form = F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.turn"))
    known = stored(listed.join(near, "place", "left").withColumn("form", form), "near-words")
    roots = _roots(known.where("form is not null"))

    def spelled(place: str, name: str) -> DataFrame:
        return listed.select(F.col("place").alias(place), F.col("word").alias(name))

    return (
        known.join(roots, "place", "left")
        .withColumnRenamed("form", "form_place")
        .withColumnRenamed("root", "root_place")
        .join(spelled("form_place", "form"), "form_place", "left")
        .join(spelled("root_place", "root"), "root_place", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("form").isNotNull(), F.col("best.n")).alias("form_n"),
        )
    )
