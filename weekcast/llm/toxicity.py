"""Toxicity scores from compression distance.

One zstandard dictionary is trained on ordinary text. A second one also holds
the passages that toxic texts have and ordinary ones hardly ever. Trained on
whole toxic texts it would hold mostly ordinary words, of which they consist.
Windows of toxic text compress better with
the second. How many bytes it saves in windows of toxic and of ordinary
documents, measured on documents that neither dictionary has seen, turns the
savings of a document's windows into a probability.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a window and from one window's start to the next.
WINDOW, STEP = 96, 80
#: Labelled documents per label that a model is fitted on, chosen by a hash of their id.
SAMPLE = 2_000
THRESHOLD = 0.3
_DICTIONARY_BYTES = 8 << 10
_MOST_SAVED = 12
_GRAM = 6
_BUCKETS = 1 << 22
#: A character sequence is typical if so many times more toxic than ordinary texts have it.
_LEAST_RATIO = 20
#: A passage is learned from so many toxic texts on, however many there are.
_ENOUGH_TEXTS = 12


@dataclass(frozen=True)
class Model:
    ordinary: bytes
    toxic: bytes
    #: Log odds that a window of a toxic text, rather than of an ordinary one, saves 0, 1, 2, ... bytes or more.
    evidence: tuple[float, ...] = (0.0,)
    #: How far the windows' evidence is trusted, and the log odds before any window.
    trust: float = 1.0
    prior: float = 0.0


class Scorer:
    """Scores texts with one model; compressors are made once."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.compressors = [_compressor(d) for d in (model.ordinary, model.toxic)]

    def savings(self, text: str | None) -> list[int]:
        """For each window the bytes saved by the toxic dictionary."""
        data = (text or "").lower().encode("utf-8")
        ordinary, toxic = (c.compress for c in self.compressors)
        windows = [data[i : i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STEP), STEP)]
        return [len(ordinary(w)) - len(toxic(w)) for w in windows]

    def evidence(self, savings: list[int]) -> float:
        known = self.model.evidence
        return sum(known[min(max(s, 0), len(known) - 1)] for s in savings)

    def score(self, text: str | None) -> float:
        odds = self.model.prior + self.model.trust * self.evidence(self.savings(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Tables as large as the dictionary, so that all of it is found.
    log = len(dictionary).bit_length()
    # A thorough search for matches of four bytes on, so that adding to a dictionary hardly ever costs bytes.
    search = zstandard.ZstdCompressionParameters(
        window_log=max(17, log),
        hash_log=max(15, log),
        chain_log=max(16, log + 1),
        search_log=6,
        min_match=4,
        target_length=64,
        strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    # Raw content: windows are too short for entropy tables to pay off.
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=search)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=search)


def _train(samples: list[bytes]) -> bytes:
    """Content that is frequent in the samples; all of it where there is too little to choose from."""
    whole = b"".join(samples)
    if len(whole) <= _DICTIONARY_BYTES:
        return whole
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return whole[-_DICTIONARY_BYTES:]


def _gram_buckets(data: bytes) -> np.ndarray:
    """A bucket for the bytes from each position on."""
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(0, len(b) - _GRAM + 1)
    code = np.zeros(n, np.uint64)
    for k in range(_GRAM):
        code = code << np.uint64(8) | b[k : k + n]
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)


def _typical_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Passages of the toxic texts made of character sequences that ordinary texts hardly have."""
    counts = []
    for texts in (toxic, ordinary):
        count = np.zeros(_BUCKETS, np.int32)
        for t in texts:
            count[np.unique(_gram_buckets(t))] += 1
        counts.append(count)
    # With few texts fewer are enough: they have fewer sequences in common by chance.
    often = min(_ENOUGH_TEXTS, 4 + len(toxic) // 50)
    rate = (counts[1] + 0.5) / (len(ordinary) + 1)
    typical = (counts[0] >= often) & (counts[0] / max(1, len(toxic)) >= _LEAST_RATIO * rate)
    found: dict[bytes, set[bytes]] = defaultdict(set)
    for t in toxic:
        bucket = _gram_buckets(t)
        marked = np.concatenate([[False], typical[bucket], [False]])
        edges = np.flatnonzero(marked[1:] != marked[:-1])
        for a, b in zip(edges[::2], edges[1::2]):
            # Leave out the neighbours that come along only now and then.
            own = counts[0][bucket[a:b]]
            core = a + np.flatnonzero(own >= 0.5 * own.max())
            found[t[core[0] : core[-1] + _GRAM]].add(t[max(0, core[0] - 2 * _GRAM) : core[0]])
    return _without_overlaps(sorted(found, key=lambda p: (-len(found[p]), p)), toxic, often)


def _without_overlaps(passages: list[bytes], texts: list[bytes], often: int) -> list[bytes]:
    """The passages that the texts have often enough where no earlier passage covers half of them."""
    whole = b"\0".join(texts)
    covered = np.zeros(len(whole), bool)
    chosen: list[bytes] = []
    for p in passages:
        if any(p in c for c in chosen):
            continue
        places = [m.start() for m in re.finditer(re.escape(p), whole)]
        free = [i for i in places if 2 * np.count_nonzero(covered[i : i + len(p)]) < len(p)]
        # Copies of one text repeat a passage with the same text before it, which counts once.
        if len({whole[max(0, i - 2 * _GRAM) : i] for i in free}) >= often:
            chosen.append(p)
            for i in places:
                covered[i : i + len(p)] = True
    return chosen


def fit(texts: list[str], labels: list[int]) -> Model:
    """Train on labelled texts; every third text calibrates and is kept from the dictionaries."""
    data = [t.lower().encode("utf-8") for t in texts]
    trained = [i for i in range(len(data)) if i % 3]
    toxic, ordinary = ([data[i] for i in trained if bool(labels[i]) == kind] for kind in (True, False))
    base = _train([t[i : i + 4 * WINDOW] for t in ordinary for i in range(0, len(t), 4 * WINDOW)])
    passages = _typical_passages(toxic, ordinary)
    model = Model(base, base + b"".join(passages))
    scorer = Scorer(model)
    seen = [(scorer.savings(texts[i]), bool(labels[i])) for i in range(0, len(texts), 3)]
    share = {True: np.full(_MOST_SAVED + 1, 0.1), False: np.full(_MOST_SAVED + 1, 0.1)}
    for savings, kind in seen:
        # Every document counts alike, however long it is.
        share[kind] += np.bincount(np.clip(savings, 0, _MOST_SAVED), minlength=_MOST_SAVED + 1) / len(savings)
    odds = np.log(share[True] / share[True].sum()) - np.log(share[False] / share[False].sum())
    # Saving more never speaks against toxicity.
    model = replace(model, evidence=tuple(np.maximum.accumulate(odds).tolist()))
    scorer = Scorer(model)
    judged = np.array([(scorer.evidence(savings), 1 if kind else -1) for savings, kind in seen]).reshape(-1, 2)
    loss = {t: np.logaddexp(0, -t * judged[:, 0] * judged[:, 1]).sum() for t in (1.0, 0.8, 0.6, 0.4, 0.2, 0.1)}
    return replace(model, trust=min(loss, key=loss.get))


def fit_sample(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit on at most about ``SAMPLE`` labelled documents per label; null texts and labels are left out.

    The prior is the share of toxic documents among all labelled ones. Without
    documents of both labels every text scores the share of the label there is.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"),
        F.col(text).alias("text"),
        (F.col(label) != 0).cast("int").alias("label"),
    )
    size = {r.label: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for kind, n in size.items():
        chosen = chosen | ((F.col("label") == kind) & (place < (1 << 30) * min(1.0, SAMPLE / n)))
    sample = sorted(rows.where(chosen).collect()) if size else []
    toxic, ordinary = size.get(1, 0), size.get(0, 0)
    model = fit([r.text for r in sample], [r.label for r in sample])
    prior = math.log((toxic + 0.5) / (ordinary + 0.5))
    return replace(model, prior=prior)


def score(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every row, from its whole text.

    A null or empty text is one window that saves nothing. Other columns are
    ignored; repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
