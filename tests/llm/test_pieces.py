"""Piece encoding against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from brandpulse.llm import pieces
from tests.conftest import data_dir

# Texts made up to be awkward: blanks, controls, scripts without blanks, repeats.
ODD = [
    None, "", " ", "   ", "a", " a  b ", "a\tb\n", "▁a ▁", "<s> x </s>", "<0x0A>", "\x00", "ﬁ ½ 　 \xa0",
    "é \U0001f600\U0001f468‍\U0001f469", "aaaaaaaaaaaaaaaaaaaaa" * 30, "abcabcabd" * 200, "漢字かな交じり文" * 300,
    "the" * 1000, " " * 5000, "-" * 777, "1234567890" * 20, "\n\n\n", "inging ingingin nginging",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(pieces.default_model())


def same(vocabulary, library, texts):
    ids, lengths = pieces.ChunkMemory(vocabulary).encode(texts)
    decoded = vocabulary.decode(ids, lengths)
    start = 0
    for text, n, back in zip(texts, lengths, decoded):
        want = library.encode(text or "", add_eos=True)
        assert ids[start : start + n].tolist() == want, text
        assert back == library.decode(want)
        start += n


def test_odd_texts(vocabulary, library):
    same(vocabulary, library, ODD)


def test_random_texts(vocabulary, library):
    rng = random.Random(5)
    letters = ["in", "g", "th", "e", "a", "é", "ß", "q", " ", "  ", "\n", ".", "р", "中", "0", "7", "ab", "tion"]
    same(vocabulary, library, ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(1500)])


def test_decode_any_ids(vocabulary, library):
    rng = random.Random(6)
    lists = [[rng.choice([1, 2, *range(100, 32000)]) for _ in range(9)] for _ in range(200)] + [[259, 200, 13]]
    got = vocabulary.decode(np.array([i for x in lists for i in x]), np.array([len(x) for x in lists]))
    assert got == [library.decode(x) for x in lists]


def test_every_document(spark, library):
    folder = data_dir("sf0.001")
    got = {r.doc_id: r for r in pieces.token_digests(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(got) == len(rows)
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert got[row.doc_id].n_tokens == len(ids)
        assert got[row.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", 3), (1, None, 4)], "doc_id long, text string, token_ids int")
    rows = pieces.encode_documents(docs, pieces.default_model()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded_text, r.token_ids[-1]) for r in rows] == [(None, "a b", 2), (1, "", 2)]
    assert pieces.encode_documents(docs.limit(0), pieces.default_model()).count() == 0
