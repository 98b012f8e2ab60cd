import re

from weekcast.llm import exact


def plain_copies(rows):
    """Each row's group by comparing normalised texts, and the row that stays."""
    groups = {}
    for place, (i, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, place))
    out = []
    for group in groups.values():
        keep = rows[min(group)[3]][0]
        out += [(rows[g[3]][0], keep, len(group), g is min(group)) for g in group]
    return out


def by_text(rows):
    return sorted(rows, key=repr)


def test_copies_match_grouping_by_text(spark):
    texts = ["a b", "ab", "a  b", "A b", None, "", " \t\n", "é x", "éx", "x" * 100_000, "x" * 99_999 + " x", "once"]
    rows = [(i, texts[i % len(texts)]) for i in range(60)] + [(i + 100, f"only {i}") for i in range(300)] + [(None, "ab"), (None, None)]
    documents = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, kept string")
    got = exact.find_copies(documents).collect()
    assert by_text((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == by_text(plain_copies(rows))


def test_one_of_several_equal_rows_stays(spark):
    documents = spark.createDataFrame([(1, "same")] * 5 + [(None, "none")] * 3, "doc_id long, text string")
    got = exact.find_copies(documents).where("kept").collect()
    assert by_text((r.doc_id, r.group_size) for r in got) == by_text([(1, 5), (None, 3)])


def test_a_full_filter_only_shuffles_more(spark, monkeypatch):
    monkeypatch.setattr(exact, "MAX_POSITIONS", 1 << 6)
    rows = [(i, f"text {i % 700}") for i in range(1000)]
    got = exact.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert by_text((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == by_text(plain_copies(rows))


def test_no_documents(spark):
    assert exact.find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
