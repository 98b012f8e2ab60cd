"""Byte-pair encoding and decoding of documents with a given vocabulary.

Merges are applied to all distinct words of a batch at once. An index maps
every pair's rank to the positions where the pair occurs; the lowest rank that
still occurs is merged everywhere, and only the pairs beside each merge are
looked up again. Words repeat, so their ids are computed once per batch and
documents are assembled from them.

The vocabulary file is a tokenizers JSON file whose model works on lower-case
words with an end-of-word suffix and drops white space.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: UTF-8 bytes of text whose distinct words are encoded together.
BATCH_BYTES = 8 << 20
#: Up to this character, the last of Latin Extended-A, words are lower-cased and split without the library.
LAST_PLAIN = "\u017f"
_NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Vocabulary:
    """The ids, merge ranks and word pattern of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max([*ids.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + suffix] for c in byte_characters()], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        # Whether all rules with a merged token come after the rule that makes it.
        earliest = np.full(len(self.tokens), _NONE, np.int64)
        for half in (keys >> 32, keys & 0xFFFFFFFF):
            np.minimum.at(earliest, half, np.arange(len(keys)))
        self.in_order = earliest[self.merged] > np.arange(len(keys))
        order = np.argsort(keys)
        self.keys, self.rank_of_key = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, _NONE).astype(np.int32)
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(splitter["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or the largest integer where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], _NONE)

    def words(self, piece: bytes) -> list[bytes]:
        """The words of a run of text without ASCII white space, normalised and lower-cased."""
        text = piece.decode("utf-8")
        if not text.isascii() and max(text) > LAST_PLAIN:
            # Versions of Unicode differ in newer letters, so the library's own rules decide.
            text = self.library.normalizer.normalize_str(text)
            found = self.library.pre_tokenizer.pre_tokenize_str(text)
            return [bytes(map(self.byte_of.__getitem__, w)) for w, _ in found]
        text = text.lower()
        found = [text] if text.isalpha() else self.pattern.findall(text)
        return [w.encode("utf-8") for w in found]

    def pieces(self, text: str) -> list[bytes]:
        """Runs of text between white space; special tokens come out with a leading space, which no run has."""
        if not self.special_pattern or not self.special_pattern.search(text):
            return text.encode("utf-8").split()
        out: list[bytes] = []
        for k, part in enumerate(self.special_pattern.split(text)):
            out += [b" " + part.encode("utf-8")] if k % 2 else part.encode("utf-8").split()
        return out


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_words(vocab: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and where each word's ids end.

    Within a word the lowest rank is merged first and equal ranks from the left.
    All pairs of a rank are merged at once, but one at a time in each word if
    the merged token can be part of a pair of still lower rank.
    """
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size)
    total = int(end[-1])
    letters = np.frombuffer(b"".join(words), np.uint8)
    symbol = np.append(vocab.inner[letters], -1).astype(np.int32)
    symbol[end - 1] = vocab.last[letters[end - 1]]
    word = np.repeat(np.arange(len(words), dtype=np.int32), size)
    after = np.arange(1, total + 2, dtype=np.int32)
    before = np.arange(-1, total, dtype=np.int32)
    after[end - 1] = after[total] = total
    before[end - size] = total
    rank = np.full(total + 1, _NONE, np.int32)
    rank[:total] = vocab.ranks(symbol[:total], symbol[after[:total]])

    where: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(positions: np.ndarray) -> None:
        """Enter positions in the index under the rank of the pair that begins there."""
        found = rank[positions]
        known = found != _NONE
        positions, found = positions[known], found[known]
        if not len(found):
            return
        order = np.argsort(found, kind="stable")
        positions, found = positions[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        edges = [0, *cuts.tolist(), len(found)]
        for r, a, b in zip(found[edges[:-1]].tolist(), edges, edges[1:]):
            if r in where:
                where[r].append(positions[a:b])
            else:
                where[r] = [positions[a:b]]
                heapq.heappush(active, r)

    note(np.arange(total, dtype=np.int32))
    alive = np.ones(total, bool)
    while active:
        r = heapq.heappop(active)
        at = where.pop(r)
        at = np.unique(np.concatenate(at) if len(at) > 1 else at[0])
        at = at[rank[at] == r]
        if not len(at):
            continue
        if vocab.in_order[r]:
            # Of pairs that overlap, as in a run of equal letters, every other one is merged.
            apart = np.append(True, at[1:] != after[at[:-1]])
            start = np.flatnonzero(apart)
            at = at[(np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0]
        else:
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            if not first.all():
                where[r] = [at[~first]]
                heapq.heappush(active, r)
                at = at[first]
        gone = after[at]
        beyond = after[gone]
        symbol[at] = vocab.merged[r]
        after[at], before[beyond] = beyond, at
        left = before[at]
        alive[gone] = False
        rank[gone] = _NONE
        rank[at] = vocab.ranks(symbol[at], symbol[beyond])
        rank[left] = vocab.ranks(symbol[left], symbol[at])
        rank[total] = _NONE
        note(np.concatenate([at, left[left != total]]))
    return symbol[:total][alive], np.cumsum(np.bincount(word[alive], minlength=len(words)))


def encode_texts(vocab: Vocabulary, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
    """For each text its ids as little-endian 32-bit integers, and the decoded text of these ids."""
    split = [vocab.pieces(t) if t else [] for t in texts]
    pieces = dict.fromkeys(p for own in split for p in own)
    word_at: dict[bytes, int] = {}
    for p in pieces:
        if p[:1] != b" ":
            pieces[p] = [word_at.setdefault(w, len(word_at)) for w in vocab.words(p)]
    ids, ends = merge_words(vocab, list(word_at))
    tokens, raw = vocab.tokens[ids].tolist(), ids.astype("<i4").tobytes()
    edges = [0, *ends.tolist()]
    codes, decoded = {}, {}
    for p, own in pieces.items():
        if own is None:
            i = vocab.special[p[1:].decode("utf-8")]
            codes[p], decoded[p] = np.array([i], "<i4").tobytes(), vocab.tokens[i]
        else:
            codes[p] = b"".join([raw[4 * edges[w] : 4 * edges[w + 1]] for w in own])
            decoded[p] = " ".join([t for w in own for t in tokens[edges[w] : edges[w + 1]]])
    return (
        [b"".join(map(codes.__getitem__, own)) for own in split],
        [" ".join(filter(None, map(decoded.__getitem__, own))) for own in split],
    )


def _in_batches(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BATCH_BYTES`` of text."""
    lengths = np.array([len(t) if t else 0 for t in (v.as_buffer() if v.is_valid else b"" for v in column)], np.int64)
    group = np.cumsum(lengths) // BATCH_BYTES
    cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
    edges = [0, *cuts.tolist(), len(lengths)]
    yield from zip(edges, edges[1:])


def encode(documents: DataFrame, vocabulary_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: its token ids and the text they decode to.

    A null or empty text has no ids. Names of special tokens in a text become
    those tokens. Every executor must be able to open ``vocabulary_file``.
    Other columns of ``documents`` are ignored; repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(vocabulary_file)
        for batch in batches:
            for a, b in _in_batches(batch.column(1)):
                part = batch.slice(a, b - a)
                codes, decoded = encode_texts(vocab, part.column(1).to_pylist())
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(codes), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
                )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
