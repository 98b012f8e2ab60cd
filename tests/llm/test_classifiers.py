import random

from weekcast.llm import language, toxicity

SOUNDS = {
    "xa": ("ba", "do", "ti", "mu"),
    "xb": ("dé", "ñu", "ti", "kö"),
    "xc": ("sch", "pf", "ei", "ung"),
}


def text_in(rng, name, words):
    return " ".join("".join(rng.choices(SOUNDS[name], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text_in(rng, name, rng.choice((3, 40, 200))), name) for i, name in enumerate(list(SOUNDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 5 != 1"))
    assert (model.weights == 0).mean() > 0.9
    got = {r.doc_id: r for r in language.predict(docs.where("doc_id % 5 = 1"), model).collect()}
    right = [got[i].lang_pred == name for i, _, name in rows if i % 5 == 1]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_of_odd_texts(spark):
    rows = [(1, None, "xa"), (2, "", "xa"), (3, "12 !? \n", None), (4, "b", "xa"), (5, "b" * 3_000_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, language.fit(docs)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4] == got[5] == ("xa", 1.0)
    unlabelled = language.fit(docs.where("lang is null"))
    assert {r.lang_pred for r in language.predict(docs, unlabelled).collect()} == {"und"}


def test_sequences_across_parts_of_a_long_text(monkeypatch):
    text = text_in(random.Random(2), "xc", 300)
    whole = language.features(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    parts = language.features(text)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def labelled(rng, n):
    """Made-up texts; every fourth has one of three made-up insults now and then."""
    rows = []
    for i in range(n):
        toxic = int(i % 4 == 0)
        words = text_in(rng, "xa", rng.choice((20, 150))).split()
        for at in range(0, len(words) if toxic else 0, 15):
            words.insert(at, rng.choice(("zorgwump", "quixblat", "fnordhead")))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_of_held_out_texts(spark):
    rows = labelled(random.Random(3), 600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sample(docs.where("doc_id % 3 != 1"))
    got = {r.doc_id: r for r in toxicity.score(docs.where("doc_id % 3 = 1"), model).collect()}
    truth = {i: toxic for i, _, toxic in rows if i % 3 == 1}
    found = sum(got[i].predicted for i, toxic in truth.items() if toxic)
    wrong = sum(got[i].predicted for i, toxic in truth.items() if not toxic)
    assert found > 0.9 * sum(truth.values()) and wrong < 0.05 * len(truth)


def test_toxic_passages_with_the_same_ending_are_all_learned():
    rng = random.Random(4)
    # Made up for the test.
    insults = ["zorgwumper", "quixblater", "fnordheader"]
    texts, labels = [], []
    for i in range(600):
        words = text_in(rng, "xa", 40).split()
        if i % 2:
            words[20:20] = [rng.choice(insults)]
        texts.append(" ".join(words))
        labels.append(i % 2)
    scorer = toxicity.Scorer(toxicity.fit(texts, labels))
    plain = text_in(rng, "xa", 10)
    assert all(max(scorer.savings(f"{plain} {w} {plain}")) > 3 for w in insults)


def test_toxic_passages_of_few_texts_are_learned():
    rng = random.Random(6)
    # Made up for the test; each is in about one of fifty toxic texts.
    insults = ["".join(rng.choices("zgwkxfqvy", k=9)) for _ in range(50)]
    texts, labels = [], []
    for i in range(2700):
        words = text_in(rng, "xa", 30).split()
        if i % 2:
            words[15:15] = [insults[i // 6 % 50]]
        texts.append(" ".join(words))
        labels.append(i % 2)
    scorer = toxicity.Scorer(toxicity.fit(texts, labels))
    plain = text_in(rng, "xa", 10)
    assert all(max(scorer.savings(f"{plain} {w} {plain}")) > 3 for w in insults)


def test_ordinary_texts_are_trained_on_whole():
    text = text_in(random.Random(7), "xa", 200) + " the very end"
    model = toxicity.fit([text] * 3, [0, 0, 0])
    assert b"the very end" in model.ordinary


def test_toxicity_of_odd_texts(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "x", None), (3, "x", None), (None, "é " * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for model in (toxicity.fit_sample(docs), toxicity.fit_sample(docs.where("false"))):
        got = toxicity.score(docs, model).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
