import math
import random
import re
from collections import Counter

from weekcast.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_search(documents, items, size):
    """Every document's score for every item, the best ones listed."""
    found = [(i, terms(t)) for i, t in documents]
    lengths = [c.total() for _, c in found if c]
    n, total = len(lengths), sum(lengths)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found:
            m = 50 + 50 * c.total() * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms(text)
                if c[t]
            )
            scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:size], start=1) if s]
    return out


def corpus():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["é", "Ñandú", "the", "The", "x-y"]
    odds = [1 / (k + 1) for k in range(len(words))]
    documents = [(i, " ".join(rng.choices(words, odds, k=rng.choice((1, 8, 40, 200))))) for i in range(900)]
    documents += [(i + 1000, documents[i % 7][1]) for i in range(90)] + [(3000, None), (3001, ""), (3002, ".,;"), (3003, "the " * 400_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice((1, 5, 30))))) for k in range(12)]
    items += [(20, None), (21, "unknown"), (22, " ".join(words + [f"v{k}" for k in range(100)]))]
    return documents, items


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    documents, items = corpus()
    given = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    for size in (1, 50):
        got = search.best_documents(given, queries, size).collect()
        assert sorted(map(tuple, got)) == plain_search(documents, items, size)
    monkeypatch.setattr(search, "PART_BYTES", 200)
    assert sorted(map(tuple, search.best_documents(given, queries, 50).collect())) == plain_search(documents, items, 50)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "one two"), ("a", "three")], "item_id string, text string")
    assert search.best_documents(none, queries).collect() == []
    some = spark.createDataFrame([(None, "one"), (5, "three"), (5, "three"), (6, "four")], "doc_id long, text string")
    assert search.best_documents(some, queries.limit(0)).collect() == []
    assert [(r.rank, r.doc_id) for r in search.best_documents(some, queries).orderBy("rank").collect()] == [(1, None), (2, 5), (3, 5)]
