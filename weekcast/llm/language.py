"""Language identification with a sparse multinomial logistic regression.

Features are character sequences of one to three letters, hashed to a fixed
number of slots and weighted by how rare they are in the corpus. The weights are
learned with follow-the-regularised-leader updates under elastic-net penalties,
which leave most of them at exactly zero, and the probabilities are calibrated
with a temperature on documents kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled documents per language that weights are fitted on, chosen by a hash of their id.
SAMPLE = 600
SLOTS = 1 << 16
_LENGTHS = (1, 2, 3)
_CHARACTERS_AT_ONCE = 1 << 20
#: Learning rate, its delay, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-3, 1e-4
EPOCHS = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every character its lower-case form if it is a letter, else a space."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in points), np.uint32, 0x110000)


def _slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all character sequences of the text, some at a time."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    widest = max(_LENGTHS)
    for at in range(0, len(points), _CHARACTERS_AT_ONCE):
        part = _letters()[points[at : at + _CHARACTERS_AT_ONCE + widest - 1]]
        for n in _LENGTHS:
            # A sequence belongs to the part in which it begins.
            size = min(len(part) - n + 1, _CHARACTERS_AT_ONCE)
            if size <= 0:
                continue
            code = np.full(size, n, np.uint32)
            for k in range(n):
                code = (code ^ part[k : k + size]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            yield code % SLOTS


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's slots and the share of its sequences in each."""
    count = np.zeros(SLOTS, np.int64)
    for s in _slots(text):
        count += np.bincount(s, minlength=SLOTS)
    slots = np.flatnonzero(count)
    return slots, count[slots] / max(1, count.sum())


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    #: Weight of each slot for each language, the slots' rarity included.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined with 0 for a text without letters."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for s in _slots(text):
            total += self.weights[s].sum(axis=0, dtype=np.float64)
            n += len(s)
        chance = _softmax((total / n + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(min(1.0, chance[best]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], rarity: np.ndarray) -> Model:
    """Fit on the texts in the given order; every fifth one sets the temperature instead."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return Model((), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    code = {name: k for k, name in enumerate(languages)}
    rows = []
    for text, label in zip(texts, labels):
        slots, share = features(text)
        # The last slot is the bias.
        rows.append((np.append(slots, SLOTS), np.append(share * rarity[slots], 1.0), code[label]))
    kept = rows[::5] if len(rows) >= 10 * len(languages) else []
    fitted = [r for k, r in enumerate(rows) if k % 5] if kept else rows

    z, n = (np.zeros((SLOTS + 1, len(languages))) for _ in range(2))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA * 1e-3 + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for slots, x, label in fitted:
            w = weights(slots)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / ALPHA
            z[slots] += gradient - step * w
            n[slots] += gradient**2
    w = weights(slice(None))
    temperature = 1.0
    if kept:
        logits = np.array([x @ w[slots] for slots, x, _ in kept])
        truth = np.array([label for *_, label in kept])
        tried = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return Model(languages, (w[:SLOTS] * rarity[:, None]).astype(np.float32), w[SLOTS], temperature)


def _rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                own = np.zeros(SLOTS, bool)
                for s in _slots(t.as_py()):
                    own[s] = True
                seen += own
                texts += 1
        slots = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(seen[slots[:-1]], texts))], ["slot", "n"])

    found = documents.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    count = dict(zip(found["slot"], found["n"]))
    total = count.pop(-1, 0)
    seen = np.zeros(SLOTS)
    seen[list(count)] = list(count.values())
    return np.log((1 + total) / (1 + seen)) + 1


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> Model:
    """Learn from documents with a text and a language; others are ignored.

    Rarities come from all of these documents, weights from at most about
    ``SAMPLE`` of each language. A table without such documents gives a model
    that calls every text undetermined.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"), F.col(language).alias("language")
    )
    sizes = rows.groupBy("language").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = rows.join(F.broadcast(sizes), "language").where(place * F.col("size") < SAMPLE * (1 << 30))
    sample = sorted(chosen.select(place.alias("place"), "text", "language").collect())
    return train([r.text for r in sample], [r.language for r in sample], _rarity(rows.select("text")))


def predict(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text.

    A text that is null or has no letters is undetermined with score 0. Other
    columns are ignored; repeated rows are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
