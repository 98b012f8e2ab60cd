"""Benchmark passages in training documents, found with an FM-index per shard.

Documents are handled in shards of a few megabytes. The index of a shard holds
the runs of words that could match at all: neighbours that are also neighbours
in a benchmark item. Its wavelet matrix answers how often a word occurs before a
row of the sorted suffixes, which is all that backward search needs to find the
occurrences of every test phrase at once; their places follow from suffix
positions that are kept for every eighth word and for the start of each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 10
SHARD_BYTES = 8 << 20
#: Benchmark text held by every task at a time; a larger benchmark is searched for in blocks.
BLOCK_BYTES = 16 << 20
_SAMPLED = 8
#: Everything but digits, letters and non-ASCII bytes separates words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(_WORD_BYTES).split() if text else []


class FMIndex:
    """Occurrences of word sequences in a text of word numbers, where 0 separates runs."""

    def __init__(self, text: np.ndarray) -> None:
        # Separators differ from each other here, so that no comparison runs past one.
        breaks = np.flatnonzero(text == 0)
        rank = text + len(breaks)
        rank[breaks] = np.arange(len(breaks))
        order, step = self._sorted(rank), 1
        rank = self._ranks(rank[order], order)
        while rank.max(initial=-1) < len(text) - 1:
            later = np.zeros_like(rank)
            later[: len(rank) - step] = rank[step:] + 1
            key = rank * (len(text) + 1) + later
            order = self._sorted(key)
            rank, step = self._ranks(key[order], order), 2 * step
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = self.last
        for bit in reversed(range(int(text.max(initial=0)).bit_length())):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            row = np.concatenate([row[~ones], row[ones]])
        known = (order % _SAMPLED == 0) | (self.last == 0)
        self.sampled, self.place = known, np.where(known, order, -1)

    @staticmethod
    def _sorted(key: np.ndarray) -> np.ndarray:
        return np.argsort(key, kind="stable")

    @staticmethod
    def _ranks(ordered: np.ndarray, order: np.ndarray) -> np.ndarray:
        rank = np.zeros(len(order), np.int64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        return rank

    def before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word precedes the suffixes above each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            right = (word >> bit & 1).astype(bool)
            row, start = (np.where(right, zeros + ones[r], r - ones[r]) for r in (row, start))
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that begin with each phrase, one phrase to a line."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        here = phrases.max(axis=1, initial=0) < len(self.smaller) - 1
        for word in np.where(here[:, None], phrases, 0).T[::-1]:
            low, high = (self.smaller[word] + self.before(word, r) for r in (low, high))
        return low, np.where(here, np.maximum(low, high), low)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows begin."""
        found, walked = np.full(len(row), -1), np.arange(len(row))
        steps = 0
        while len(walked):
            known = self.sampled[row]
            found[walked[known]] = self.place[row[known]] + steps
            walked, row = walked[~known], row[~known]
            word = self.last[row]
            row, steps = self.smaller[word] + self.before(word, row), steps + 1
        return found


class Phrases:
    """The windows of benchmark items as word numbers from 1 on."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(name)
        self.by_length: dict[int, tuple[np.ndarray, list[list[str]]]] = {}
        for length in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(own, np.int64), [sorted(owners[p]) for p in own]
        self.size = len(self.number) + 1
        pairs = [p[:, k] * self.size + p[:, k + 1] for p, _ in self.by_length.values() for k in range(p.shape[1] - 1)]
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(1, np.int64)]))
        self.alone = np.zeros(self.size, bool)
        if 1 in self.by_length:
            self.alone[self.by_length[1][0][:, 0]] = True

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Words that stand beside the same word as in some window, or are a window themselves."""
        known = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        pair = text[known] * self.size + text[known + 1]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = known[self.pairs[at] == pair]
        keep = self.alone[text]
        keep[known] = keep[known + 1] = True
        return keep

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, list[list[str]]]]:
        """Start and phrase of every occurrence, with the phrases' length and their items."""
        keep = self.candidates(text)
        edges = np.flatnonzero(np.diff(keep, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= min(self.by_length, default=1)
        starts, size = starts[long], (ends - starts)[long]
        if not len(starts):
            return
        # Each run with the separator after it; place: where each word of the index is in the text.
        offset = np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
        place = np.arange(len(offset)) - offset + np.repeat(starts, size + 1)
        indexed = np.append(text, 0)[place]
        indexed[np.cumsum(size + 1) - 1] = 0
        index = FMIndex(indexed)
        for length, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            count = high - low
            phrase = np.repeat(np.arange(len(phrases)), count)
            row = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
            yield place[index.locate(row)], phrase, length, owners


def _cut(text: str, hit: np.ndarray) -> str:
    """The text without the stretches from the first to the last letter of neighbouring hit words."""
    data = text.encode("utf-8")
    letter = np.frombuffer(data.translate(_WORD_BYTES), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    gone = np.zeros(len(data), bool)
    for a, b in zip(edges[::2][runs[::2]], edges[1::2][runs[1::2] - 1]):
        gone[a:b] = True
    return np.frombuffer(data, np.uint8)[~gone].tobytes().decode("utf-8")


def _search_shard(phrases: Phrases, texts: list[str | None]) -> tuple[list[int], list[np.ndarray], list[set[str]]]:
    """For each text its number of words, which of them are hit, and the items found."""
    number, parts, sizes = phrases.number.get, [], []
    for t in texts:
        words = words_of(t)
        sizes.append(len(words))
        parts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))
    text = np.concatenate(parts)
    ends = np.cumsum(np.array(sizes) + 1)
    edge, items = np.zeros(len(text) + 1, np.int64), [set() for _ in texts]
    for start, phrase, length, owners in phrases.occurrences(text):
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
        document = np.searchsorted(ends, start, side="right")
        for d, p in np.unique(np.stack([document, phrase], axis=1), axis=0).tolist():
            items[d].update(owners[p])
    hit = np.cumsum(edge[:-1]) > 0
    return sizes, [hit[e - n - 1 : e - 1] for e, n in zip(ends.tolist(), sizes)], items


_ADDED = (
    T.StructType()
    .add("n_words", "long")
    .add("n_hit", "long")
    .add("items", T.ArrayType(T.StringType()))
    .add("cleaned", "string")
    .add("_hit", "binary")
)


def _search(documents: DataFrame, items: DataFrame, window: int, text: str) -> DataFrame:
    """One block of the benchmark against all documents, together with what earlier blocks have found."""
    own = [c for c in documents.columns if c not in _ADDED.names]
    place, earlier = own.index(text), "_hit" in documents.columns
    frame = documents.select(*(F.col(f"`{c}`") for c in own + ["items", "_hit"] * earlier))
    schema = T.StructType([*frame.schema.fields[: len(own)], *_ADDED.fields])
    shared = frame.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value, window)
        for batch in batches:
            lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(place)], np.int64)
            cuts = (np.flatnonzero(np.diff(np.cumsum(lengths) // SHARD_BYTES)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
                part = batch.slice(a, b - a)
                texts = part.column(place).to_pylist()
                sizes, hits, found = _search_shard(phrases, texts)
                if earlier:
                    for k, (names, bits) in enumerate(zip(*(c.to_pylist() for c in part.columns[len(own) :]))):
                        found[k].update(names)
                        hits[k] = hits[k] | np.unpackbits(np.frombuffer(bits, np.uint8))[: sizes[k]].astype(bool)
                counts = [int(h.sum()) for h in hits]
                columns = [
                    pa.array(sizes, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                    pa.array([_cut(t, h) if n else t for t, h, n in zip(texts, hits, counts)], pa.string()),
                    pa.array([np.packbits(h).tobytes() for h in hits], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(own)], *columns], schema.names)

    return frame.mapInArrow(run, schema)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """``documents`` with the words that belong to benchmark passages.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. Adds ``n_words``, ``n_hit`` (words inside any passage), ``items`` (the
    ids of items found, as sorted strings) and ``cleaned`` (the text without the
    hit words); existing columns of these names are replaced. Null texts and
    items have no words, items without an id are found under an empty one, and
    repeated rows are kept.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in _ADDED.names))
    for k in range(blocks):
        found = _search(found, items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k), window, text)
    return found.drop("_hit")
