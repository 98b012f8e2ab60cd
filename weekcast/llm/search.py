"""Ranked search of whole documents for a set of stated queries.

Every document is reduced to its occurrences of the query terms. A task then
takes the documents in blocks: for each query it groups them by the mask of
terms they have, which bounds their scores, and scores the masks from the
highest bound down, until no other mask can enter the query's best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from weekcast.llm.tables import stored

#: Query text held by every task; larger query sets are searched for part by part.
PART_BYTES = 1 << 18
#: Documents whose scores are looked at together, and bytes of text cut into terms together.
BLOCK, PIECE = 1024, 1 << 20
_NO_ID = np.iinfo(np.int64).max
#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TO_TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def _count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text of any length."""
    found: Counter[bytes] = Counter()
    text, start = text.translate(_TO_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def _occurrences(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``(doc_id, length, terms, counts)``: a document's number of terms and the given ones among them."""
    places = {t: k for k, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, own, counts = [], [], []
            for text in batch.column(1):
                found = _count_terms(text.as_buffer().to_pybytes()) if text.is_valid else Counter()
                known = [(places[t], n) for t, n in found.items() if t in places]
                lengths.append(found.total())
                own.append([k for k, _ in known])
                counts.append([n for _, n in known])
            columns = [batch.column(0), pa.array(lengths, pa.int64())]
            columns += [pa.array(own, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return documents.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def _grouped(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the columns of a bit matrix: one column of each group, and every column's group."""
    octets = np.packbits(bits, axis=0)
    octets = np.pad(octets, ((0, -len(octets) % 8), (0, 0)))
    group = np.zeros(bits.shape[1], np.int64)
    for word in np.ascontiguousarray(octets.T).view(np.uint64).T:
        _, part = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(part) + part, return_index=True, return_inverse=True)
    return first, group


class _Best:
    """The highest-scoring documents of one query so far."""

    def __init__(self, terms: np.ndarray, size: int) -> None:
        self.terms, self.size = terms, size
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A score that a document needs to be listed; at an equal score the smaller id wins."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[: self.size]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def search(self, gains: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block of documents; ``gains[rows[t]]`` is what term ``t`` adds to each document's score."""
        own = rows[self.terms]
        own = gains[own[own >= 0]]
        if not len(own):
            return
        first, mask = _grouped(own > 0)
        highest = ((own[:, first] > 0) * own.max(axis=1)[:, None]).sum(axis=0)
        order = np.argsort(-highest, kind="stable")
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order))
        by_turn = np.argsort(turn[mask], kind="stable")
        ends = np.cumsum(np.bincount(turn[mask], minlength=len(order)))
        done, documents = 0, self.size
        while done < len(by_turn):
            open_masks = np.searchsorted(-highest[order], -self.least(), side="right")
            last = ends[open_masks - 1] if open_masks else 0
            if last <= done:
                return
            # Whole masks until about as many documents as asked for are scored, then twice as many.
            upto = min(last, ends[np.searchsorted(ends, min(done + documents, last))])
            chosen = by_turn[done:upto]
            self.add(own[:, chosen].sum(axis=0), ids[chosen])
            done, documents = upto, 2 * documents


@dataclass
class _Queries:
    """Queries by place, with the places of their terms and what each term weighs."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray


def _candidates(found: DataFrame, queries: _Queries, id_type: T.DataType, lengths: tuple[int, int], size: int) -> DataFrame:
    """``(item_id, doc_id, score)``: every task's best documents for each query."""
    n_documents, total_length = lengths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(terms, size) for terms in queries.terms]
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            damping = 50 + 50 * batch.column("length").to_numpy() * n_documents // total_length
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            document = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            present, row = np.unique(terms, return_inverse=True)
            gains = np.zeros((len(present), len(ids)), np.int64)
            gains[row, document] = queries.weights[terms] * (
                1000000000 * counts // (1000 * counts + 20 * damping[document])
            )
            rows = np.full(len(queries.weights), -1)
            rows[present] = np.arange(len(present))
            for query in best:
                query.search(gains, rows, ids)
        owner = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(owner):
            ids, scores = (np.concatenate([getattr(b, name) for b in best]) for name in ("ids", "scores"))
            columns = [queries.ids.take(pa.array(owner)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    schema = T.StructType().add("item_id", id_type).add("doc_id", T.LongType()).add("score", T.LongType())
    return found.mapInArrow(run, schema)


def _search_part(documents: DataFrame, queries: DataFrame, size: int) -> DataFrame:
    """The candidates for queries that fit into a task."""
    texts: dict[object, set[bytes]] = {}
    for item_id, text in queries.collect():
        texts.setdefault(item_id, set()).update(_count_terms((text or "").encode()))
    terms = sorted(set().union(*texts.values()))
    places = {t: k for k, t in enumerate(terms)}
    found = stored(_occurrences(documents, terms), "query-terms")
    n, length = found.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    having = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * having.get(k, 0) + 1))) for k in range(len(terms))]
    id_type = queries.schema["item_id"].dataType
    known = _Queries(
        pa.array(list(texts), to_arrow_type(id_type)),
        [np.array(sorted(places[t] for t in own), np.int64) for own in texts.values()],
        np.array(weights, np.int64),
    )
    return _candidates(found, known, id_type, (n, length), size)


def best_documents(
    documents: DataFrame, queries: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``size`` best of ``documents`` for each of ``queries(item_id, text)``.

    A term's weight grows with its rarity among the documents that have any
    term; each further occurrence in a document adds less, and less in long
    documents. Only scores above 0 are listed, equal ones by ascending id, rows
    without an id last. Null texts have no terms. Query rows with equal ids are
    one query, and document rows with equal ids are ranked each for itself.
    Other columns are ignored.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select("item_id", "text")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    own_part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = [_search_part(documents, queries.where(own_part == k), size) for k in range(parts)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")
