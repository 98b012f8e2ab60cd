import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from weekcast.llm import bpe


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(1)
    letters = "abcdeéñßü'.,!-#19 \n\tΣσİ日本́\xa0　\x1c\x85😀"
    return [
        None,
        "",
        " \n ",
        "<|endoftext|> a<|startoftext|>b <|endof",
        "ΟΔΟΣ İstanbul I'LL don't '''s",
        "aaaa aaaaaaa abababab !!!!!!!!!!!",
        "é ́x",
        "word " * 30_000,
        "x" * 5_000,
        *("".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(400)),
    ]


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary_file):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode(docs, vocabulary_file).collect()}
    library = Tokenizer.from_file(vocabulary_file)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want, repr(text)[:80]
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)


def test_small_batches_give_the_same_ids(vocabulary_file, monkeypatch):
    vocab = bpe.vocabulary(vocabulary_file)
    texts = [t for t in odd_texts() if t]
    together = bpe.encode_texts(vocab, texts)
    alone = [bpe.encode_texts(vocab, [t]) for t in texts]
    assert together[0] == [a[0][0] for a in alone]
    assert hashlib.sha256("".join(together[1]).encode()).digest() == hashlib.sha256(
        "".join(a[1][0] for a in alone).encode()
    ).digest()


def test_empty_table(spark, vocabulary_file):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file).count() == 0


def test_every_character_is_encoded_as_the_library_does(vocabulary_file):
    characters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a".join(["", *characters[at : at + 500], ""]) for at in range(0, len(characters), 500)]
    texts += [" ".join(characters[at : at + 500]) for at in range(0, len(characters), 500)]
    codes, _ = bpe.encode_texts(bpe.vocabulary(vocabulary_file), texts)
    library = Tokenizer.from_file(vocabulary_file)
    for text, found, want in zip(texts, codes, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(found, "<i4").tolist() == want.ids, repr(text)[:80]


def test_long_words(vocabulary_file):
    rng = random.Random(6)
    library = Tokenizer.from_file(vocabulary_file)
    texts = ["a" * 20_000, "ab" * 10_001, "".join(rng.choices("aeinrst", k=20_000)), "=" * 9_999, "a" * 1_000_000]
    codes, _ = bpe.encode_texts(bpe.vocabulary(vocabulary_file), texts)
    for text, found in zip(texts, codes):
        assert np.frombuffer(found, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
