import random

import pytest

from weekcast.llm import repeats


def plain_repeats(rows, length):
    """Kept bytes and spans by looking every string up among the earlier documents."""
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for k in range(len(data) - length + 1):
            s = data[k : k + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and gone[k])]
        out.append((i, list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choice(("a", "é", "no ", "ti", "ra. ", "lo", "x\n")) for _ in range(n))

    passages = [prose(k) for k in (20, 30, 45, 60, 200)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randrange(5)):
            parts.append(prose(rng.randrange(60)))
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2) if rng.random() < 0.5 else 0
            parts.append(p[a : a + rng.randrange(20, 200)])
        rows.append((i * 3 % 91, "".join(parts)))
    rows += [(200 + k, rows[5][1]) for k in range(4)] + [(300, "ab" * 400), (301, "ba" * 300), (302, None), (303, "")]
    return rows


@pytest.mark.parametrize("length", [16, 50, 77])
def test_same_spans_as_looking_up_every_string(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "PACK_BYTES", 3_000)
    monkeypatch.setattr(repeats, "_SLICE", 700)
    rows = corpus(length)
    docs = spark.createDataFrame([(i, t, f"p{i}", 1) for i, t in rows], "doc_id long, text string, pack string, kept int")
    found = repeats.remove_repeats(docs.repartition(3), length).collect()
    assert all(r.pack == f"p{r.doc_id}" for r in found)
    got = [(r.doc_id, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found]
    assert sorted(got) == plain_repeats(rows, length)


def test_repeated_and_missing_ids(spark):
    text = "some passage that is well over fifty bytes long, repeated word for word."
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (0, 0), (1, len(text)), (1, len(text)), (2, 0)]


def test_tables_without_repeats_or_rows(spark):
    docs = spark.createDataFrame([(1, "short"), (2, "x" * 49), (3, "x" * 49)], "doc_id long, text string")
    assert all(not r.spans for r in repeats.remove_repeats(docs).collect())
    assert repeats.remove_repeats(docs.where("false")).count() == 0
