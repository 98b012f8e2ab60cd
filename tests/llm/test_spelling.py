import random

from weekcast.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio):
    """Form, root and neighbours of every word by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    counts = {}
    for base in ("aaaaaaa", "abababab", "committee", "necessary", "éÀéÀéÀéÀ", "mississippi"):
        counts[base] = rng.choice((40, 400, 2000))
        for _ in range(60):
            word = list(base)
            for _ in range(rng.choice((1, 1, 2, 3))):
                at = rng.randrange(len(word))
                word[at : at + rng.choice((0, 1))] = rng.choice(("", "a", "b", "s", "é", "ÿ"))
            if len(word) >= 7:
                counts.setdefault("".join(word), rng.choice((2, 3, 4, 40)))
    long = "".join(rng.choices("xyz", k=3000))
    counts |= {long: 30, long[:1500] + long[1501:]: 3, long + "a": 2}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [("seldomly", None), ("short", None), ("short", None), (None, None)]
    words = spark.createDataFrame(rows, "word string, form string").repartition(5)
    got = {tuple(r) for r in spelling.group_variants(words).collect()}
    assert got == plain_variants(counts, 10)


def test_words_of_documents(spark):
    rows = [(1, "Ünusual UNUSUAL words, and co-operation x1letters2"), (2, None), (3, ""), (None, "Español_Español")]
    got = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "Ünusual"), (1, "unusual"), (1, "operation"), (1, "letters"), (None, "español"), (None, "español")], key=repr
    )


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
