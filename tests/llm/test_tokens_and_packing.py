"""SentencePiece ids, word ids and packing against the libraries and plain recounts."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from helpers import documents, prose

from wardlens.llm.sentencepiece_table import encode_texts
from wardlens.llm.sequence_packing import fill_one, pack_sequences
from wardlens.llm.word_tokens import WordTokenizer, token_pieces

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SIGNS = " ▁  aeént.,'<>|0①\n\t\x00\x1c\xa0ΣİßLl"


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(5)
    odd = [None, "", " ", "   a", "a  b ", "<s></s><0x41>", "<|endoftext|> x", "it's", "x" * 5000, " " * 100, prose(1, 3000)]
    return odd + ["".join(chosen.choices(SIGNS, k=chosen.randint(1, 50))) for _ in range(400)] + ["same text"] * 3


def test_sentencepiece_ids_equal_the_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = encode_texts(documents(spark, texts), PIECES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "")
        assert r.ids == expected
        assert r.decoded == library.decode(expected)
        assert r["size"] == 7


def test_pieces_hold_the_ids_of_the_tokenizer(spark, texts):
    library = tokenizers.Tokenizer.from_file(WORDS)
    found = {}
    for r in token_pieces(documents(spark, texts), WORDS, length=64).collect():
        assert r.length == len(r.ids) // 4 and r.start == 64 * r.piece
        found.setdefault(r.doc_id, {})[r.piece] = np.frombuffer(r.ids, np.uint32).tolist()
    for i, text in enumerate(texts):
        pieces = [found[i][k] for k in sorted(found[i])]
        assert all(len(p) == 64 for p in pieces[:-1])
        assert sum(pieces, []) == library.encode(text or "", add_special_tokens=False).ids + [0]


def test_few_words_need_the_whole_tokenizer(monkeypatch):
    """Its steps before the merge model take several times as long as the model itself. The words are made up for the test."""
    tokenizer = WordTokenizer(open(WORDS, encoding="utf-8").read())
    words = ["Éaôn", "thoûre,", "anque", "ONTI###", "ÿŸßŒž.&%", "dogs'", "ŉa"]
    directly, asked = tokenizer.encode_directly, []
    expected = [directly(w) for w in words]
    monkeypatch.setattr(tokenizer, "encode_directly", lambda text: asked.append(text) or directly(text))
    assert [tokenizer.encode(w) for w in words] == expected
    assert sorted(asked) == ["###", "'", ",", ".&%"]


def test_new_words_of_many_texts_are_encoded_in_one_call(monkeypatch):
    """A call for each word takes longer than encoding it."""
    tokenizer = WordTokenizer(open(WORDS, encoding="utf-8").read())
    made_up = [prose(seed, 200) for seed in range(20)] + ["", "Éaôn thoûre,"]
    calls, learn = [], tokenizer.learn_letters
    monkeypatch.setattr(tokenizer, "learn_letters", lambda words: calls.append(words) or learn(words))
    for _ in range(2):
        assert list(tokenizer.encode_all(made_up)) == [tokenizer.encode_directly(t) for t in made_up]
    assert len(calls) == 1 and len(calls[0]) == len(set(calls[0])) > 1


def test_smallest_document_gives_way_to_two_that_fit_better():
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = [1, 1, 2]
    assert sorted(fill_one(left, 10)) == [2, 2, 6]


def test_sequences_are_gapless_and_nearly_full(spark):
    chosen = random.Random(2)
    lengths = [min(100, int(chosen.expovariate(1 / 30)) + 1) for _ in range(3000)] + [100] * 50 + [7] * 400
    rows = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "doc_id long, length int, offset string")
    packed = pack_sequences(rows, ["doc_id"], capacity=100).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == list(enumerate(lengths))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.01 * sum(lengths) / 100 + 1


def test_no_documents_and_impossible_lengths(spark):
    empty = documents(spark, [])
    assert encode_texts(empty, PIECES).count() == 0
    assert pack_sequences(token_pieces(empty, WORDS), ["doc_id", "piece"]).count() == 0
    with pytest.raises(Exception, match="must be between"):
        pack_sequences(spark.createDataFrame([(1, 0)], "doc_id long, length int"), ["doc_id"]).collect()
