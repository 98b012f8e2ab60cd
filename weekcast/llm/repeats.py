"""Removal of passages that repeat across documents, found by prefix doubling.

Every position of the corpus stands for the text that begins there. Names of
prefixes double in length by pairing the name at a position with the name at a
later offset, as in suffix sorting, and a position is dropped as soon as its
prefix is unique. Two things keep the work in proportion to the repeats rather
than to the corpus:

* Prefixes are compared across the corpus from ``prefix`` bytes on, and at first
  only at anchors: the position with the smallest name among the prefixes within
  a window of ``length`` bytes. Equal windows have equal anchors, so a window
  whose anchor is unique is unique itself.
* Neighbouring windows with the same anchor form one stretch, which is compared
  as a whole. Every window reaches some way beyond its anchor to the left or to
  the right; only where a prefix that is longer by that much also occurs in
  other stretches are these windows compared, each named by its pair of prefixes.

In every step Spark sorts the names, and only those that recur go on.

Documents are handled in packs of a few megabytes. A pack reports every name at
most twice, so a passage that a third of all documents share is no heavier than
any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.llm.tables import discard, release_shuffles, stored

PACK_BYTES = 8 << 20
#: Windows looked at together; bounds memory for documents of any length.
_SLICE = 1 << 18
_PLACE = np.uint64((1 << 21) - 1)
_REPORT = "a long, b long, value long, pack long"
_NO_ID = np.iinfo(np.int64).max
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def _pair(a: np.ndarray, b: np.ndarray, by: np.uint64 = _A) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    x = a * by
    x ^= x >> np.uint64(31)
    x += b
    x *= _B
    x ^= x >> np.uint64(29)
    return x


def _names(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """The names of the bytes from each position on, for growing lengths, by doubling from eight bytes."""
    known, found = 8, []
    name = np.ndarray(max(0, len(data) - 7), "<u8", data.tobytes(), strides=(1,))
    for length in lengths:
        while known < length:
            step = min(known, length - known)
            name = _pair(name[: len(name) - step], name[step:])
            known += step
        found.append(name)
    return found


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[: len(values) - step], values[step:])
        known += step
    return values


@dataclass
class _Slice:
    """Stretches of windows with a common anchor, from their first to their last window, by places in the slice."""

    start: int
    names: np.ndarray  # of the prefixes that anchors are chosen by
    halves: np.ndarray  # of prefixes that are at least half a window long
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    ids: np.ndarray

    def only(self, chosen: np.ndarray) -> _Slice:
        own = (a[chosen] for a in (self.first, self.last, self.anchor, self.ids))
        return _Slice(self.start, self.names, self.halves, *own)


class _Pack:
    """The concatenated documents of one pack."""

    def __init__(self, row: dict, length: int) -> None:
        self.length, self.half = length, 8
        while 2 * self.half < length:
            self.half *= 2
        self.prefix = max(8, self.half // 2)
        # A window begins at least ``left`` bytes before its anchor, or ends at least ``right`` bytes after it.
        self.left = -(-(length - self.prefix) // 2)
        self.right = length - self.prefix - self.left + 1
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        self.ids = np.array(row["doc_ids"], np.int64)
        self.ends = np.cumsum(np.array(row["sizes"], np.int64))

    def slices(self) -> Iterator[_Slice]:
        """All stretches, a slice of the pack at a time."""
        n, length = len(self.data), self.length
        broken = np.zeros(n + 1, bool)
        for end in self.ends.tolist():
            broken[max(0, end - length + 1) : end] = True
        for at in range(0, n - length + 1, _SLICE):
            part = self.data[at : at + _SLICE + length - 1]
            names, halves = _names(part, self.prefix, self.half)
            placed = names & ~_PLACE | np.arange(len(names), dtype=np.uint64)
            anchor = (_smallest_of(placed, length - self.prefix + 1) & _PLACE).astype(np.int64)
            cut = broken[at : at + len(anchor)]
            first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (cut[1:] != cut[:-1])]))
            last = np.append(first, len(anchor))[1:] - 1
            ids = self.ids[np.searchsorted(self.ends, at + first, side="right")]
            yield _Slice(at, names, halves, first, last, anchor[first], ids).only(~cut[first])

    def stretch_names(self, s: _Slice) -> tuple[np.ndarray, np.ndarray]:
        """Two names for the whole text of each stretch: three halves of a window cover it."""
        end = s.last + self.length - self.half
        parts = s.halves[s.first], s.halves[(s.first + end) // 2], s.halves[end] + (end - s.first).astype(np.uint64)
        return tuple(_pair(_pair(parts[0], parts[1], by), parts[2], by) for by in (_A, _C))

    def longer_names(self, s: _Slice) -> tuple[np.ndarray, np.ndarray]:
        """Names of the anchor's prefix extended to the left and to the right; 0 where no window reaches so far."""
        before, after = np.maximum(s.anchor - self.left, 0), np.minimum(s.anchor + self.right, len(s.names) - 1)
        left = np.where(s.first <= s.anchor - self.left, _pair(s.names[before], s.names[s.anchor]), 0)
        right = np.where(s.last > s.anchor - self.left, _pair(s.names[s.anchor], s.names[after], _C), 0)
        return left, right

    def windows(self, s: _Slice, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pair of names that makes up each window."""
        return s.halves[at], s.halves[at + self.length - self.half]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each first to its last one, and which pair each belongs to."""
    size = last - first + 1
    own = np.repeat(np.arange(len(size)), size)
    return np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + first[own], own


def _ends_of_groups(keys: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct key with its smallest value, and once more with its largest if that is another."""
    order = np.lexsort([values, *keys[::-1]])
    keys, values = [k[order] for k in keys], values[order]
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    chosen = np.concatenate([first, last[values[first] != values[last]]])
    return *(k[chosen] for k in keys), values[chosen]


class _Lookup:
    """Values by 64-bit key."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], [v[order] for v in values]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which keys are there, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), *(v[:0] for v in self.values)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, *(v[at[found]] for v in self.values)


def _signed(a: np.ndarray) -> pa.Array:
    return pa.array(a.view(np.int64) if a.dtype == np.uint64 else a)


def _each_pack(
    packs: DataFrame, length: int, work: Callable[[_Pack, dict], dict[str, pa.Array]], schema: str | T.StructType
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
                plain = {name: row[name].as_py() for name in ("pack", "doc_ids", "sizes", "data")}
                found = work(_Pack(plain, length), row)
                if found:
                    yield pa.RecordBatch.from_pydict(found)

    return packs.mapInArrow(run, schema)


def _column(value: pa.Scalar, field: str | None = None) -> np.ndarray:
    """The numbers in a list, or in one field of a list of structs; none for a null list."""
    if not value.is_valid:
        return np.zeros(0, np.int64)
    items = value.values
    return (items.field(field) if field else items).to_numpy(zero_copy_only=False)


def _pack_up(documents: DataFrame) -> DataFrame:
    """Ids, texts as UTF-8 and the struct ``others`` of ``documents``, some megabytes to a row."""
    schema = (
        T.StructType()
        .add("pack", T.LongType())
        .add("doc_ids", T.ArrayType(T.LongType()))
        .add("sizes", T.ArrayType(T.IntegerType()))
        .add("data", T.BinaryType())
        .add("others", T.ArrayType(documents.schema["others"].dataType))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze, number = zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        others: list[pa.Array] = []
        size = 0

        def row() -> pa.RecordBatch:
            rest = pa.concat_arrays(others)
            values = [
                pa.array([number]),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([list(map(len, texts))], pa.list_(pa.int32())),
                pa.array([squeeze.compress(b"".join(texts))], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(rest)], pa.int32()), rest),
            ]
            return pa.RecordBatch.from_arrays(values, schema.names)

        for batch in batches:
            rest, start = batch.column(2), 0
            for k, (i, t) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)), start=1):
                ids.append(_NO_ID if i is None else i)
                texts.append(t.as_buffer().to_pybytes() if t.is_valid else b"")
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    others.append(rest[start:k])
                    yield row()
                    ids, texts, others, size, number, start = [], [], [], 0, number + 1, k
            others.append(rest[start:])
        if ids:
            yield row()

    return documents.mapInArrow(run, schema)


def _report(names: str, row: dict, columns: list[np.ndarray]) -> dict[str, pa.Array]:
    """Columns of a pack's report, with the pack's number."""
    number = pa.array(np.full(len(columns[0]), row["pack"].as_py()))
    return dict(zip(names.split(), map(_signed, columns))) | {"pack": number}


def _shared_anchors(packs: DataFrame, length: int) -> DataFrame:
    """``(pack, anchors)``: the names of anchors that occur in several documents."""

    def work(pack: _Pack, row: dict) -> dict[str, pa.Array]:
        found = [(s.names[s.anchor], s.ids) for s in pack.slices()]
        if not found:
            return {}
        # An anchor that several documents of the pack have is reported twice.
        names, _ = _ends_of_groups([np.concatenate([f[0] for f in found])], np.concatenate([f[1] for f in found]))
        return _report("anchor", row, [names])

    reports = _each_pack(packs, length, work, "anchor long, pack long")
    judged = reports.withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
    return judged.where("n > 1").groupBy("pack").agg(F.collect_list("anchor").alias("anchors"))


def _recurring(reports: DataFrame, name: str, later_only: bool = True) -> DataFrame:
    """``(pack, name)``: for each name ``(a, b)`` with several values in ``reports``, its key and the smallest value.

    Packs that have nothing beyond that smallest value need no answer. Without
    ``later_only`` all packs get one, but with 0 for the value.
    """
    same = Window.partitionBy("a", "b")
    judged = reports.withColumns({"first": F.min("value").over(same), "last": F.max("value").over(same)})
    judged = judged.where("first < value" if later_only else "first < last")
    answer = F.struct(
        F.col("a").bitwiseXOR(F.shiftrightunsigned("b", 1)).alias("key"),
        (F.col("first") if later_only else F.lit(0).cast("long")).alias("first"),
    )
    return judged.groupBy("pack").agg(F.collect_list(answer).alias(name))


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The key by which a pack finds the answer for a pair of names."""
    return a ^ b >> np.uint64(1)


def _known(value: pa.Scalar) -> _Lookup:
    """The smallest value by key."""
    return _Lookup(_column(value, "key").view(np.uint64), _column(value, "first"))


def _stretches(packs: DataFrame, length: int) -> DataFrame:
    """``(pack, stretches)``: stretches that an earlier document has."""

    def work(pack: _Pack, row: dict) -> dict[str, pa.Array]:
        shared, found = _Lookup(_column(row["anchors"]).view(np.uint64)), []
        for s in pack.slices():
            s = s.only(shared.find(s.names[s.anchor])[0])
            found.append((*pack.stretch_names(s), s.ids))
        a, b, ids = map(np.concatenate, zip(*found))
        return _report("a b value", row, list(_ends_of_groups([a, b], ids)))

    return _recurring(_each_pack(packs, length, work, _REPORT), "stretches")


def _repeated(pack: _Pack, s: _Slice, stretches: _Lookup) -> np.ndarray:
    """Which stretches an earlier document has. What they share with others, that document shares as well."""
    found, first_id = stretches.find(_key(*pack.stretch_names(s)))
    repeated = np.zeros(len(s.ids), bool)
    repeated[found] = s.ids[found] > first_id
    return repeated


def _sides(packs: DataFrame, length: int) -> DataFrame:
    """``(pack, sides)``: longer prefixes that several different stretches have."""

    def work(pack: _Pack, row: dict) -> dict[str, pa.Array]:
        shared, stretches = _Lookup(_column(row["anchors"]).view(np.uint64)), _known(row["stretches"])
        found = []
        for s in pack.slices():
            s = s.only(shared.find(s.names[s.anchor])[0])
            s = s.only(~_repeated(pack, s, stretches))
            names = pack.stretch_names(s)[0].view(np.int64)
            found += [(side[side != 0], names[side != 0]) for side in pack.longer_names(s)]
        sides, names = map(np.concatenate, zip(*found))
        sides, names = _ends_of_groups([sides], names)
        return _report("a b value", row, [sides, np.zeros_like(sides), names])

    return _recurring(_each_pack(packs, length, work, _REPORT), "sides", later_only=False)


def _judge(pack: _Pack, row: dict) -> Iterator[tuple[_Slice, np.ndarray, np.ndarray]]:
    """Per slice: stretches that an earlier document has, and windows to be compared one by one, with their ids."""
    stretches, sides = _known(row["stretches"]), _known(row["sides"])
    for s in pack.slices():
        repeated, turn, parts = _repeated(pack, s, stretches), s.anchor - pack.left, []
        left, right = (sides.find(n)[0] for n in pack.longer_names(s))
        for own, a, b in ((left, s.first, np.minimum(s.last, turn)), (right, np.maximum(s.first, turn + 1), s.last)):
            own = own & ~repeated & (a <= b)
            windows, which = _spread(a[own], b[own])
            parts.append((windows, s.ids[own][which]))
        yield s.only(repeated), *(np.concatenate(p) for p in zip(*parts))


def _windows(packs: DataFrame, length: int) -> DataFrame:
    """``(pack, windows)``: windows that had to be compared one by one and that an earlier document has."""

    def work(pack: _Pack, row: dict) -> dict[str, pa.Array]:
        found = [(*pack.windows(s, at), ids) for s, at, ids in _judge(pack, row)]
        if not found:
            return {}
        a, b, ids = map(np.concatenate, zip(*found))
        return _report("a b value", row, list(_ends_of_groups([a, b], ids)))

    return _recurring(_each_pack(packs, length, work, _REPORT), "windows")


def _cut(packs: DataFrame, length: int) -> DataFrame:
    """Every document with the spans that earlier documents have, and what is left of it."""

    def work(pack: _Pack, row: dict) -> dict[str, pa.Array]:
        shared = _known(row["windows"])
        edge = np.zeros(len(pack.data) + 1, np.int32)
        for s, windows, ids in _judge(pack, row):
            found, first_id = shared.find(_key(*pack.windows(s, windows)))
            single = windows[found][ids[found] > first_id]
            np.add.at(edge, s.start + np.concatenate([s.first, single]), 1)
            np.add.at(edge, s.start + length + np.concatenate([s.last, single]), -1)
        gone = np.cumsum(edge[:-1]) > 0
        spans, kept, start = [], [], 0
        for end in pack.ends.tolist():
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, np.int64)
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            kept.append(pack.data[start:end][~own].tobytes())
            start = end
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return {
            "doc_id": pa.array([None if i == _NO_ID else i for i in pack.ids.tolist()], pa.int64()),
            "spans": pa.array(spans, pa.list_(span)),
            "kept": pa.array(kept, pa.binary()),
            "others": row["others"].values,
        }

    span = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
    schema = (
        T.StructType()
        .add("doc_id", T.LongType())
        .add("spans", T.ArrayType(span))
        .add("kept", T.BinaryType())
        .add("others", packs.schema["others"].dataType.elementType)
    )
    return _each_pack(packs, length, work, schema)


def remove_repeats(documents: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without their texts, with ``spans`` and ``kept``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by strings of
    ``length`` bytes that also begin in a document with a smaller id, and
    ``kept`` are the other bytes. Strings are judged on the input, so what one
    document loses still counts for later ones. Null and empty texts have no
    spans. Rows with equal ids do not count as each other's repeats; rows
    without an id come after all others. Existing columns of these names are
    replaced, the others are carried along.
    """
    if length < 16:
        raise ValueError("repeats shorter than 16 bytes are not supported")
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (doc_id, text, "doc_id", "spans", "kept")]
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.struct(*others, F.lit(True).alias("_row")).alias("others"),
    )
    whole = stored(_pack_up(rows), "packs")
    packs = whole.drop("others")

    def step(found: DataFrame, name: str) -> DataFrame:
        table = stored(found, name)
        release_shuffles(packs)
        return table

    anchors = step(_shared_anchors(packs, length), "shared-anchors")
    stretches = step(_stretches(packs.join(anchors, "pack"), length), "repeated-stretches")
    sides = step(_sides(packs.join(anchors, "pack").join(stretches, "pack", "left"), length), "shared-sides")
    discard(anchors)
    judged = stretches.join(sides, "pack", "full")
    windows = step(_windows(packs.join(judged, "pack"), length), "repeated-windows")
    cut = _cut(whole.join(judged, "pack", "left").join(windows, "pack", "left"), length)
    return cut.select("doc_id", "others.*", "spans", "kept").drop("_row")
