import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weekcast.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(2)
    letters = "abcdeé'.,!19  \n\t日\xa0\x1c\x85😀"
    return [
        None,
        "",
        " ",
        " a b",
        "a  b",
        "a \n b\n",
        "don't it's",
        "x <|endoftext|> y",
        "word and word " * 20_000,
        *("".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(300)),
    ]


def test_round_trip(spark, tokenizer_file, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    rows = list(enumerate(texts(), start=3))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    token_files.write(docs, str(tmp_path / "ids"), tokenizer_file)
    got = token_files.read(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    library, start, by_id = Tokenizer.from_file(tokenizer_file), 0, dict(rows)
    for r in got:
        want = library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want), repr(by_id[r.doc_id])[:60]
        start += len(want)


def test_words_beyond_the_remembered_ones(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_KEPT", 5)
    encoder = token_files.TextEncoder(tokenizer_file)
    library = Tokenizer.from_file(tokenizer_file)
    for text in ["a b c d e f", "g h a b", "a b c d e f g h i j", "z a"] * 2:
        want = library.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(encoder.encode(pa.array([text]))[0], "<u2").tolist() == want


@pytest.mark.parametrize("top", [0, 3, 1_000, 10**7])
def test_elias_fano_sequence(top):
    values = np.sort(np.random.default_rng(4).integers(0, top + 1, 3_000))
    packed = token_files.EliasFano.of(values)
    assert (packed.values() == values).all()
    assert [packed[i] for i in range(0, 3_000, 7)] == values[::7].tolist()
    bits = 8 * (len(packed.low) + len(packed.high))
    assert bits <= 3_000 * (3 + max(0, top / 3_000).__ceil__().bit_length())


def test_empty_table(spark, tokenizer_file, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write(docs, str(tmp_path / "none"), tokenizer_file)
    assert token_files.checksums(spark, str(tmp_path / "none")).count() == 0
