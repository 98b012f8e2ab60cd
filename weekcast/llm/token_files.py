"""Token ids of a corpus in a compact binary form, one long id sequence cut into blocks.

A data set holds blocks in ascending order of document id. A block has the
concatenated ids of its documents, in two bytes each where the vocabulary
allows, and the documents' ends as an Elias-Fano sequence: the low bits of each
end packed side by side, the high bits in unary, and the position of every
256th document for direct access. That takes about two bits a document plus the
low bits, instead of a 64-bit offset. Blocks are rows of a Parquet data set, so
any store Spark can write to can hold them, and a failed task leaves none behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from weekcast.llm.bpe import byte_characters

#: A block is closed once it has this many ids.
BLOCK_TOKENS = 1 << 20
TEXTS_AT_ONCE = 5_000
#: Distinct words from which on a task remembers no more of them.
WORDS_KEPT = 1_000_000
END_ID = 0
#: Letters, then signs that are neither letters, digits nor apostrophes, which could begin a contraction.
_PLAIN_WORD = regex.compile(r"(\p{L}+)([^\p{L}\p{N}\s\p{White_Space}'\0]*)")
SCHEMA = (
    "part int, before long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary,"
    " low_width int, low binary, high binary, every_256th binary"
)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with access by position."""

    STEP = 256

    def __init__(self, n: int, width: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.n, self.width = n, width
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(0, int(values[-1]) // n).bit_length() - 1 if n and values[-1] >= n else 0
        low = np.packbits((values[:, None] >> np.arange(width)) & 1) if width else np.zeros(0, np.uint8)
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, low.tobytes(), np.packbits(high).tobytes(), ones[:: cls.STEP].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The value at position ``i``, read from its sample on."""
        at, missing = int(self.samples[i // self.STEP]), i % self.STEP
        byte = at // 8
        bits = np.unpackbits(self.high[byte : byte + self.STEP // 8])
        bits[: at % 8] = 0
        while (ones := np.flatnonzero(bits)).size <= missing:
            missing -= ones.size
            byte += len(bits) // 8
            bits = np.unpackbits(self.high[byte : byte + self.STEP])
        top = 8 * byte + int(ones[missing]) - i
        first = i * self.width
        own = np.unpackbits(self.low[first // 8 : (first + self.width + 7) // 8])[first % 8 :][: self.width]
        return top << self.width | int(own @ (1 << np.arange(self.width)))

    def values(self) -> np.ndarray:
        top = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        own = np.unpackbits(self.low)[: self.n * self.width].reshape(self.n, self.width)
        return top << self.width | own @ (1 << np.arange(self.width))


class TextEncoder:
    """Ids by a tokenizer file; words between single spaces are encoded once and remembered.

    A byte-level tokenizer with a word pattern never joins what a single space
    separates, and the space belongs to the word after it. Texts with other
    white space beside a space go to the tokenizer as they are.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = self._pack([END_ID])
        # The same model behind a splitter that takes words apart where it is told to.
        self.words = Tokenizer.from_file(path)
        line_break = byte_characters()[ord("\n")]
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(line_break, "isolated"), pre_tokenizers.Split("\0", "removed")]
        )
        self.characters = {b: c for b, c in enumerate(byte_characters()) if b}
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes | None] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.id_bytes}").tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, words: set[str]) -> dict[str, bytes | None]:
        """Ids of new words, each with the space before it; None where they depend on the text around.

        Most are letters with or without punctuation after them. Their parts are
        plain to see, so they go to the model in one text, already in the
        model's characters, with a line break after each word.
        """
        found: dict[str, bytes | None] = dict.fromkeys(words)
        plain = [m for m in map(_PLAIN_WORD.fullmatch, words) if m]
        for at in range(0, len(plain), 10_000):
            part = plain[at : at + 10_000]
            text = "".join([f" {m[1]}\0{m[2]}\n" for m in part])
            text = text.encode("utf-8").decode("latin-1").translate(self.characters)
            ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.id_bytes}")
            ends = np.flatnonzero(ids == self.line_break)
            packed, start = ids.tobytes(), 0
            for m, end in zip(part, (ends * self.id_bytes).tolist()):
                found[m[0]] = packed[start:end]
                start = end + self.id_bytes
        others = words.difference(m[0] for m in plain)
        others = [w for w in others if w and not w[0].isspace() and not w[-1].isspace()]
        found.update(zip(others, self._encode([" " + w for w in others])))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """For each text its packed ids and the end id; a null text is empty."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        edges = split.offsets.to_numpy() - split.offsets[0].as_py()
        start = edges[:-1]
        words = split.flatten().dictionary_encode()
        distinct, at = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
        known = self.known
        new = self._new({w for w in distinct if w not in known})
        packed = [new[w] if w in new else known[w] for w in distinct]
        # Frequent words come early, so those that no longer fit are rare ones.
        if len(known) < WORDS_KEPT:
            known.update(new)
        # A text's first word has no space before it.
        opening = self._encode([distinct[k] for k in at[start]])
        whole = np.array([p is None for p in packed], bool)[at]
        whole = np.logical_or.reduceat(whole, start) if len(start) else whole
        for name in self.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        at[start] = len(packed) + np.arange(len(start))
        ids = pa.array(packed + opening, pa.large_binary()).take(pa.array(at))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[edges].tolist()
        data = ids.buffers()[2] or b""
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        for k in np.flatnonzero(whole).tolist():
            out[k] = self._encode([texts[k].as_py()])[0]
        return [bytes(ids) + self.end for ids in out]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    # A task has one core; threads of the library's own would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def write(documents: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the data set at ``path``, which must not exist yet.

    Every document ends with id 0; a null or empty text has only that. Rows with
    equal ids stay next to each other, null ids come first. Other columns are
    ignored. Every executor must be able to open ``tokenizer_file``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int | None] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // encoder.id_bytes
            index = EliasFano.of(ends)
            row = {
                "part": part,
                "before": before,
                "n_tokens": int(ends[-1]),
                "doc_ids": names,
                "id_bytes": encoder.id_bytes,
                "ids": b"".join(ids),
                "low_width": index.width,
                "low": index.low.tobytes(),
                "high": index.high.tobytes(),
                "every_256th": index.samples.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], _arrow_schema())

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for name, packed in zip(some.column(0).to_pylist(), encoder.encode(some.column(1))):
                    names.append(name)
                    ids.append(packed)
                    size += len(packed) // encoder.id_bytes
                    if size >= BLOCK_TOKENS:
                        yield block()
                        before += size
                        ids, names, size = [], [], 0
        if ids:
            yield block()

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SCHEMA.split(", "))])


def _read(spark: SparkSession, path: str, value: Callable[[np.ndarray], object], kind: str, arrow: pa.DataType) -> DataFrame:
    """``(doc_id, start, n_tokens, value)`` for each document, ``value`` made from its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                names = row["doc_ids"]
                ends = EliasFano(len(names), row["low_width"], row["low"], row["high"], row["every_256th"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                values = [value(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array(values, arrow),
                    ],
                    ["doc_id", "start", "n_tokens", "value"],
                )

    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each task that wrote blocks: small enough for a running total in one place and to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return placed.drop("part", "part_start", "before", "n_tokens").mapInArrow(
        run, f"doc_id long, start long, n_tokens long, value {kind}"
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: each document's place in the whole sequence and its ids."""
    return _read(spark, path, lambda ids: ids.astype(np.int32), "array<int>", pa.list_(pa.int32())).withColumnRenamed(
        "value", "ids"
    )


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``, the checksum taken over 32-bit little-endian ids."""
    return _read(spark, path, lambda ids: zlib.crc32(ids.tobytes()), "long", pa.int64()).withColumnRenamed(
        "value", "ids_crc32"
    )
