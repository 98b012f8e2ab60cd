import os
import random

import corpus_pipeline
from tokenizers import Tokenizer


def prose(rng, n):
    """Made-up prose with enough function words to pass for English."""
    words = ["".join(rng.choices(("ka", "lo", "mi", "ré", "tu", "sen"), k=rng.randint(2, 5))) for _ in range(n)]
    return " ".join(w if k % 4 else "the" for k, w in enumerate(words))


def folder(spark, path):
    rng = random.Random(4)
    clean = [prose(rng, 900) for _ in range(6)]
    leak, shared = prose(rng, 14), prose(rng, 60)
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [
        (10, clean[0]),
        (11, clean[1] + " end"),
        (20, "# | # | " * 30),
        (21, None),
        (22, ""),
        (30, f"{prose(rng, 80)}\n{leak}\n{prose(rng, 80)}"),
        (40, f"{prose(rng, 80)}\n{shared}\n{prose(rng, 80)}"),
        (41, f"{prose(rng, 90)}\n{shared}\n{prose(rng, 90)}"),
        (None, prose(rng, 100)),
    ]
    table = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return docs, dict(rows), leak, shared


def test_each_stage_removes_its_share_and_nothing_else(spark, tmp_path):
    docs, texts, leak, shared = folder(spark, str(tmp_path))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    everything = {0, 1, 2, 3, 4, 5, 10, 11, 30, 40, 41, None}
    assert set(seen["quality rules"]) == everything
    assert set(seen["near duplicates"]) == everything - {10, 11}
    cut = seen["repeated passages"]
    assert shared in cut[40] and shared not in cut[41] and len(cut[41]) < len(texts[41]) - len(shared) + 3
    assert leak in cut[30] and leak not in seen["benchmark passages"][30]
    for i in (0, 1, 2, 3, 4, 5, 40, None):
        assert seen["benchmark passages"][i] == texts[i]


def test_whole_run_gives_token_ids(spark, tmp_path):
    _, texts, *_ = folder(spark, str(tmp_path))
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert got[0] == library.encode(texts[0], add_special_tokens=False).ids and len(got) == 10


def test_texts_under_one_id_are_judged_separately_and_other_columns_are_kept(spark, tmp_path):
    rng = random.Random(5)
    a, b, c = (prose(rng, 300) for _ in range(3))
    rows = [(1, a), (5, a + " end"), (5, b), (5, b), (6, c), (6, c + " end"), (7, c)]
    extra = "kept string, n_words string, items string, spans string, cleaned string, document string, dropped_id string"
    docs = spark.createDataFrame(
        [(i, t, len(t), *"abcdefg") for i, t in rows], f"doc_id long, text string, n_chars long, {extra}"
    )
    spark.createDataFrame([(1, b[:100])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == before and all(tuple(r)[3:] == tuple("abcdefg") for r in docs.collect())
    left = sorted((r.doc_id, r.text) for r in docs.collect())
    assert [i for i, _ in left] == [1, 5, 6] and left[0][1] == a and left[1][1] in b and left[2][1] in (c, c + " end")
