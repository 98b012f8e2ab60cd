import random
import re

import numpy as np
import pytest

from weekcast.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = [False] * len(words), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        for k in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[k : k + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit[at : at + len(phrase)] = [True] * len(phrase)
                    found.add(str(name))
    return len(words), sum(hit), sorted(found), [w for w, h in zip(words, hit) if not h]


def tables():
    rng = random.Random(8)
    words = ["the", "Of", "ñu", "b2", "e", "日本", "x", "rare1", "rare2"]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice((" ", ", ", ".\n", " - ")) for _ in range(n))

    items = [(k, prose(rng.choice((1, 3, 9, 14, 40)))) for k in range(8, 14)] + [(20, None), (21, "?!"), (None, prose(12))]
    docs = [(1, None), (2, ""), (3, "...")]
    for i in range(80):
        parts = [prose(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(own))
            parts += [" ".join(own[a : a + rng.randrange(1, 30)]).upper(), prose(rng.randrange(5))]
        docs.append((i + 10, " ".join(parts)))
    return docs + [docs[-1]], items


@pytest.mark.parametrize(("window", "block"), [(10, 1 << 20), (4, 300), (1, 1 << 20)])
def test_same_hits_as_comparing_every_window(spark, monkeypatch, window, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 2_000)
    rows, items = tables()
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    named = [("" if i is None else i, t) for i, t in items]
    got = decontaminate.find_passages(docs, bench, window).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        n_words, n_hit, found, left = plain_search(texts[r.doc_id], named, window)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found), r
        assert WORD.findall(lower(r.cleaned)) == left
        if not n_hit:
            assert r.cleaned == texts[r.doc_id]


def test_index_counts_and_locates():
    text = np.array([1, 2, 1, 2, 1, 0, 2, 1, 3, 0, 1, 2, 0])
    index = decontaminate.FMIndex(text)
    low, high = index.search(np.array([[1, 2], [2, 1], [3, 1], [1, 9]]))
    assert (high - low).tolist() == [3, 3, 0, 0]
    assert sorted(index.locate(np.arange(low[0], high[0]))) == [0, 2, 10]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.find_passages(docs, none).collect()] == [0]
    assert decontaminate.find_passages(docs.where("false"), none).count() == 0
