"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it set, so texts that share most shingles differ in few bits. Pairs within
a bit distance are found with the pigeonring principle: cut 64 bits into a ring
of ``distance + 1`` segments; if two fingerprints differ in at most ``distance``
bits, then from some segment on, every chain of consecutive segments holds no
more differences than its share of the distance. The first segment of such a
chain must be equal and the second may differ in one bit, so one of its halves
is equal too: these bits form the key under which candidates meet. The budgets
of the longer chains discard most candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.tables import stored

BITS = 64
SEED = 42
#: Fingerprints compared in one task at a time; larger groups are cut into blocks that meet pairwise.
BLOCK = 2048
#: Groups up to this size are compared many at once.
SMALL_GROUP = 8
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes = np.fromiter(map(digest, shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _ring(distance: int) -> list[int]:
    """Bit positions at which the ring's segments begin, with the end of the last one."""
    return [round(BITS * s / (distance + 1)) for s in range(distance + 2)]


def _mask(low: int, high: int) -> int:
    """A signed 64-bit mask of the bits from ``low`` to before ``high``."""
    bits = (1 << high) - (1 << low)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _with_keys(nodes: DataFrame, distance: int) -> DataFrame:
    """One row for each chain start and half of the segment after it, with the bits that must agree."""
    at, m = _ring(distance), distance + 1
    keys = []
    for s in range(m):
        low, high = at[(s + 1) % m], at[(s + 1) % m + 1]
        middle = (low + high) // 2
        for half, (a, b) in enumerate(((low, middle), (middle, high))):
            agreeing = _mask(at[s], at[s + 1]) | _mask(a, b)
            keys.append(
                F.struct(
                    F.lit(2 * s + half).alias("chain"),
                    F.col("fingerprint").bitwiseAND(F.lit(agreeing).cast("long")).alias("bits"),
                )
            )
    return nodes.select("fingerprint", "node", F.inline(F.array(*keys)))


class _Matcher:
    """Compares fingerprints that meet under one key."""

    def __init__(self, distance: int) -> None:
        at = _ring(distance)
        self.distance, self.m = distance, distance + 1
        self.segments = np.array([(1 << b) - (1 << a) for a, b in zip(at, at[1:])], np.uint64)

    def close(self, xor: np.ndarray, start: np.ndarray | int) -> np.ndarray:
        """Positions of the differences that pass every chain budget and the full check."""
        left = np.arange(len(xor))
        seen = np.zeros(len(xor), np.int64)
        for length in range(1, self.m):
            first = start if isinstance(start, int) else start[left]
            part = self.segments[(first + length - 1) % self.m]
            seen = seen + np.bitwise_count(xor[left] & part)
            keep = seen <= length * self.distance // self.m
            left, seen = left[keep], seen[keep]
        return left[np.bitwise_count(xor[left]) <= self.distance]

    def stars(self, prints: np.ndarray, nodes: np.ndarray, start: int) -> tuple[list, list]:
        """Links that join each cluster of the group to one of its members, instead of all its pairs."""
        rest, a, b = np.arange(len(prints)), [], []
        while len(rest):
            centre, rest, front = rest[0], rest[1:], [rest[0]]
            while front and len(rest):
                found = self.close(prints[rest] ^ prints[front.pop()], start)
                near = rest[found]
                rest = np.delete(rest, found)
                front.extend(near)
                a.append(nodes[near])
                b.append(np.full(len(near), nodes[centre]))
        return a, b

    def pairs(self, prints: np.ndarray, nodes: np.ndarray, group: np.ndarray, start: np.ndarray) -> tuple[list, list]:
        """Links within many small groups, compared at growing distance in the concatenated rows."""
        a, b = [], []
        for step in range(1, SMALL_GROUP):
            i = np.flatnonzero(group[step:] == group[:-step])
            if not len(i):
                break
            near = i[self.close(prints[i] ^ prints[i + step], start[i])]
            a.append(nodes[near])
            b.append(nodes[near + step])
        return a, b


def _links_in_groups(groups: DataFrame, distance: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(distance)
        for batch in batches:
            chains = batch.column(0).to_numpy() // 2
            ends = np.concatenate([[0], np.cumsum(np.diff(batch.column(1).offsets.to_numpy()))])
            prints, nodes = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (1, 2))
            prints = prints.view(np.uint64)
            sizes = np.diff(ends)
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = sizes[group] <= SMALL_GROUP
            a, b = matcher.pairs(prints[small], nodes[small], group[small], chains[group[small]])
            for g in np.flatnonzero(sizes > SMALL_GROUP):
                own = slice(ends[g], ends[g + 1])
                more = matcher.stars(prints[own], nodes[own], int(chains[g]))
                a += more[0]
                b += more[1]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def _links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints lie within the distance."""
    key = ["chain", "bits"]
    keyed = _with_keys(nodes, distance)
    shared = stored(keyed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (
        keyed.join(shared, key)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("rows"))
        .select("chain", F.col("rows.fingerprint").alias("fingerprints"), F.col("rows.node").alias("nodes"))
    )
    return _links_in_groups(groups, distance)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Fingerprints within ``distance`` bits are linked, and ``component_id`` is
    the smallest doc_id that links lead to, the row's own included. Texts that
    are null or have no words share fingerprint 0 and are linked like others.
    Rows with a repeated id are kept; rows whose id is null belong to the
    component of their fingerprint. Other columns of ``documents`` are ignored.
    """
    prints = stored(fingerprints(documents, shingle_words, doc_id, text), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    found = connected_components(_links(nodes.where("node is not null"), distance)) if distance else None
    if found is not None:
        nodes = nodes.join(found, "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")
    named = stored(nodes.select("fingerprint", F.col("node").alias("component_id")), "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
