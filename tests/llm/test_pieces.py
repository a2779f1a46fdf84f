"""The piece search agrees with the SentencePiece library and restores every text."""

import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from strata.llm.pieces import Vocabulary, default_model, encode_documents

TEXTS = [
    "The quick brown fox", "", None, " ", "  two  spaces and more    ", "line\nbreak\tand tab\r\n",
    "Ünïcödé, 漢字 and 🎉 emoji", "a" * 5000, "marker ▁ inside", "x", "\n", "zero\x00byte",
    "same same same", "Żółć gęślą jaźń", "def f(x):\n        return x + 1",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(default_model())


def unigram_library(vocabulary: Vocabulary) -> SentencePieceProcessor:
    """The same pieces and scores as a unigram model of the library."""
    with open(default_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.score, strict=True):
        piece.score = float(score)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_agrees_with_library(vocabulary):
    library = unigram_library(vocabulary)
    texts = [t for t in TEXTS if t and "▁" not in t and "\x00" not in t]
    for text, ids in zip(texts, vocabulary.encode(pa.array(texts)).to_pylist(), strict=True):
        expected = library.encode(text)
        score = lambda x: sum(vocabulary.score[i] for i in x)
        assert ids == expected or abs(score(ids) - score(expected)) < 1e-3, text


def test_restores_every_text(vocabulary):
    ids = vocabulary.encode(pa.array(TEXTS))
    assert vocabulary.decode(ids).to_pylist() == [t or "" for t in TEXTS]
    assert ids.to_pylist()[1] == [] and ids.to_pylist()[2] == []


def test_keeps_clashing_columns(spark, vocabulary):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    result = encode_documents(docs, vocabulary).select("row.*", "restored").collect()
    assert len(result) == len(rows)
    assert all(r.restored for r in result)
    assert {r.pieces for r in result} == {"mine", None}


def test_rejects_pieces_across_words():
    with pytest.raises(ValueError):
        Vocabulary(["<unk>", "a▁b"], [0.0, -1.5], [True, False])


def test_model_path_is_a_parameter():
    assert default_model("/models") == os.path.join("/models", "piece_bpe_32k.model")
