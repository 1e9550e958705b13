import hashlib
import os
import random

import pytest
import sentencepiece

from tidewater.llm.piece_tokenizer import PieceTokenizer, round_trip

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  ", "a", " a  b ", "\n", "a\n\n b", "▁x▁▁y", "<s> </s> <0x41> <unk>", "é̂ 𝒳 漢字 ☃", " " * 5000,
       "x" * 3000, "\t\r\x00\x0b", "ab" * 2000, "don't stop—believing", "​zero", "﻿bom"]


def texts():
    rng = random.Random(9)
    words = ["the", "tion", "Straße", "über", "année", "niño", "\n", " ", "  ", "1234", "-->", "漢", "🙂", "ing", "er", "un", "th"]
    return ODD + ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(1500)] + [
        "".join(chr(rng.choice([rng.randint(97, 122), rng.randint(32, 591)])) for _ in range(40)) for _ in range(1500)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


def test_same_as_the_library(library):
    with open(FILE, "rb") as f:
        own = PieceTokenizer(f.read())
    for text in texts():
        ids = library.encode(text)
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids), text


def test_long_texts_without_and_with_many_spaces(library):
    with open(FILE, "rb") as f:
        own = PieceTokenizer(f.read())
    rng = random.Random(10)
    long = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz,.=漢") for _ in range(500_000))
    indented = "".join(" " * rng.randint(0, 40) + rng.choice(["the", "x", "1", "漢", "\n", "def", "ing"]) for _ in range(20_000))
    for text in (long, indented, " " * 300_000, "a" * 300_000):
        assert own.encode(text) == library.encode(text), text[:40]


def test_documents(spark, library):
    rows = [(n, t, "x") for n, t in enumerate([None, *texts()[:200]])]
    found = round_trip(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string"), FILE).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for n, text, _ in rows:
        ids = library.encode(text or "")
        expected.append((n, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, found)) == expected
