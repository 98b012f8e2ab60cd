import random

import xxhash
from pyspark.sql import functions as F

from weekcast.llm import simhash
from weekcast.llm.components import connected_components


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest id reachable over links, by comparing every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def corpus():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice((60, 300)))) for _ in range(12)]
    texts = []
    for text in base:
        texts.append(text)
        for _ in range(9):
            parts = text.split()
            for _ in range(rng.choice((0, 1, 1, 2))):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    texts += ["", None, " \t\n", "One", "one", "ONE two three", "é è " * 30, "a b c d " * 5000]
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_components_match_comparing_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    for distance in (0, 1, 4):
        got = simhash.near_duplicates(docs, 4, distance).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
        assert {r.doc_id: r.component_id for r in got} == plain_components(prints, distance)


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    rng = random.Random(5)
    prints = {i: rng.getrandbits(12) | 0x5A5A << 40 for i in range(300)}
    nodes = spark.createDataFrame([(p, i) for i, p in prints.items()], "fingerprint long, node long")
    monkeypatch.setattr(simhash, "BLOCK", 16)
    for distance in (1, 2, 4):
        found = {r.node: r.component for r in connected_components(simhash._links(nodes, distance)).collect()}
        assert {i: found.get(i, i) for i in prints} == plain_components(prints, distance)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    got = sorted(simhash.near_duplicates(docs).select(F.coalesce("doc_id", F.lit(-1)), "component_id").collect(), key=str)
    assert [r[1] for r in got if r[0] == 1] == [1, 1]
    assert sorted((r[1] or -1) for r in got if r[0] == -1) == [-1, 1]


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(path + star + [(3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
