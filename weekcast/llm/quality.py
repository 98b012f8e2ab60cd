"""Rule-based quality filtering of documents.

The rules are a table of thresholds over simple text statistics. The table is
compiled into column expressions, so filtering is one pass over the documents
inside the JVM: no user functions, no shuffle.

Words are runs of characters other than ASCII white space. A null text counts
as a text without words. Repeated ids are judged row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of languages in Latin script: English, French, German and Spanish, then Italian, Portuguese,
#: Dutch, Polish, Czech, Turkish, Swedish, Danish, Finnish, Hungarian, Romanian, Indonesian and Vietnamese.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du",
    "der", "die", "und", "den", "das", "von", "zu", "mit", "ist", "auf",
    "que", "el", "los", "se", "las", "por", "con", "para", "una", "no",
    "il", "di", "che", "non", "per", "sono", "della", "del", "gli", "anche",
    "os", "um", "uma", "não", "com", "da", "do", "dos", "em", "mais",
    "het", "een", "van", "niet", "op", "te", "zijn", "voor", "met", "dat",
    "nie", "się", "na", "jest", "że", "jak", "ale", "od", "przez", "oraz",
    "je", "že", "ve", "jako", "pro", "jsou", "které", "byl", "podle", "nebo",
    "bir", "bu", "için", "ile", "çok", "daha", "gibi", "ama", "olarak", "sonra",
    "och", "att", "det", "som", "på", "är", "av", "för", "inte", "till",
    "og", "af", "til", "ikke", "er", "har", "jeg", "fra", "ved", "eller",
    "ja", "on", "ei", "että", "oli", "hän", "mutta", "kun", "ovat", "myös",
    "az", "és", "hogy", "nem", "egy", "meg", "csak", "volt", "vagy", "mint",
    "și", "nu", "cu", "să", "este", "pe", "care", "din", "sau", "mai",
    "yang", "dan", "ini", "itu", "dengan", "untuk", "tidak", "dari", "pada", "adalah",
    "và", "của", "là", "có", "không", "được", "những", "trong", "một", "cho",
)
#: Words that can be function words of a language without a list.
SHORT_WORD = r"^\p{L}{1,4}$"


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= metric <= high``; an open end is None.

    Texts of fewer than ``from_words`` words pass: ratios say little about them.
    So do those for which the statistic ``unless`` is true.
    """

    name: str
    metric: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    unless: str | None = None

    def passes(self) -> Column:
        value = F.col(self.metric)
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        if self.unless:
            ok = ok | F.col(self.unless)
        return ok | (F.col("n_words") < self.from_words) if self.from_words else ok


#: A document that breaks one of these is rejected whatever the other rules say.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=10),
    Rule("repeats_itself", "repeat_word_percent", high=20),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02, from_words=50, unless="other_language"),
    Rule("repeated_lines", "dup_line_ratio", high=0.4),
)


def _repeated_words(words: Column, windows: Column, ordered: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in the text."""
    twice = F.filter(
        ordered,
        lambda e, i: (F.get(ordered, i - 1)["h"].eqNullSafe(e["h"]))
        | (F.get(ordered, i + 1)["h"].eqNullSafe(e["h"])),
    )
    starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    covered = F.aggregate(
        starts,
        start,
        lambda acc, p: F.struct(
            (acc["total"] + p + WINDOW - F.greatest(acc["end"], p)).alias("total"),
            (p + WINDOW).alias("end"),
        ),
        lambda acc: acc["total"],
    )
    return F.when(ordered.isNull(), 0).otherwise(covered)


def _other_language(text: Column, words: Column, stop_words: Column) -> Column:
    """Whether a text with few stop words seems to be in a language that ``STOP_WORDS`` does not cover.

    Most of its letters are not Latin, or short words recur in it as function words do.
    """
    latin, letters = (F.regexp_count(text, F.lit(p)) for p in (r"\p{IsLatin}", r"\p{L}"))
    short = F.transform(F.filter(words, lambda x: x.rlike(SHORT_WORD)), F.lower)
    recurring = F.size(short) - F.size(F.array_distinct(short))
    few = stop_words < 0.05 * F.size(words)
    return F.when(few, (2 * latin < letters) | (recurring >= 0.05 * F.size(words))).otherwise(False)


def _per_word(value: Column) -> Column:
    return F.when(F.col("n_words") > 0, value / F.col("n_words")).otherwise(0.0)


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to; existing columns of those names are replaced.

    Windows of five words are compared by their 64-bit hash within one text.
    """
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    kept = [c for c in documents.columns if c not in _STATISTICS]
    w, h = F.col("_words"), F.col("_windows")
    hashes = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW))),
    )
    ordered = F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
    )
    staged = (
        documents.select(*(F.col(f"`{c}`") for c in kept), words.alias("_words"), lines.alias("_lines"))
        .withColumn("_windows", hashes)
        .withColumn("_ordered", ordered)
        .withColumn("_stop_words", F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))))
    )
    n_words = F.size(w)
    counted = staged.select(
        *(F.col(f"`{c}`") for c in kept),
        n_words.cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        _repeated_words(w, h, F.col("_ordered")).cast("long").alias("n_repeat_words"),
        F.col("_stop_words").cast("long").alias("n_stop_words"),
        _other_language(F.coalesce(F.col(text), F.lit("")), w, F.col("_stop_words")).alias("other_language"),
    )
    # Always true. A filter on the statistics would otherwise be moved ahead of them and compute them again, several
    # times over: the optimizer leaves filters behind columns that are not deterministic.
    counted = counted.withColumn("n_words", F.when(F.monotonically_increasing_id() >= 0, F.col("n_words")))
    return counted.withColumns(
        {
            "mean_word_chars": _per_word(F.col("word_chars")),
            "symbols_per_word": _per_word(F.col("n_symbols")),
            "stop_word_ratio": _per_word(F.col("n_stop_words")),
            "repeat_word_percent": _per_word(100 * F.col("n_repeat_words")),
            "dup_line_ratio": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")).otherwise(0.0),
        }
    )


_STATISTICS = frozenset(
    "n_words word_chars n_symbols n_dup_lines n_lines n_repeat_words n_stop_words mean_word_chars symbols_per_word"
    " stop_word_ratio repeat_word_percent dup_line_ratio base_failed broken_rules kept"
    " other_language _words _lines _windows _ordered _stop_words".split()
)


def judge(
    documents: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    text: str = "text",
) -> DataFrame:
    """Add statistics, the names of the broken rules and the verdict ``kept`` to every document."""
    broken = F.array_compact(F.array(*(F.when(~r.passes(), F.lit(r.name)) for r in base_rules + rules)))
    return (
        text_statistics(documents, text)
        .withColumn("base_failed", ~_all_pass(base_rules))
        .withColumn("broken_rules", broken)
        .withColumn("kept", _all_pass(base_rules + rules))
    )


def _all_pass(rules: tuple[Rule, ...]) -> Column:
    ok = F.lit(True)
    for r in rules:
        ok = ok & r.passes()
    return ok
