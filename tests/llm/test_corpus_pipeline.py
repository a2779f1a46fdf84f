"""The whole pipeline on a small corpus. All texts and addresses are made up for the test."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from strata.llm.pieces import Vocabulary, default_model

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"
LABELS = "doc_id long, quality int, toxic int"


def passage(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklm", k=6)) for _ in range(n)]


def write(spark, tables: str, texts: list, labels: list, benchmark: list) -> None:
    rows = [(i, t, "en", None, len(t or ""), "mine") for i, t in texts]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("labels", labels, LABELS),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tables}/{name}.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    story, item = passage(100, 1), passage(30, 2)
    near = [*story[:50], "other", *story[51:]]
    contact = " ".join([*passage(40, 3), "write to jo@example.org", *passage(40, 4)])
    texts = [
        (1, " ".join(story)), (2, " ".join(story)), (3, " ".join(near)),     # one of the three stays
        (4, None), (5, ""), (6, "too short"),                                # rejected: under 20 words
        (7, "the same five words again " * 40),                              # rejected: repeats itself
        (8, " ".join([*passage(40, 5), *item, *passage(40, 6)])),            # contains a benchmark item
        (9, contact),
        (10, " ".join(passage(60, 7))), (10, " ".join(passage(60, 7))),      # a repeated row stays repeated
        (11, " ".join(passage(30_000, 8))),
        (None, " ".join(passage(60, 9))),
    ]
    labels = [(1, 1, 0), (9, 1, None), (10, 1, 0), (7, 0, 0), (None, 0, 0), (6, None, 1)]
    write(spark, str(tmp_path), texts, labels, [(1, " ".join(item)), (2, None), (3, "")])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in result) == [
        (False, 1), (False, 9), (False, 10), (False, 10), (False, 11), (True, 0)]
    assert all(r.restored for r in result)

    pieces = {r.doc_id: r.pieces for r in result}
    decoded = Vocabulary.read(default_model()).decode(pa.array([pieces[9], pieces[11]])).to_pylist()
    assert decoded == [contact.replace("jo@example.org", "[EMAIL]"), dict(texts)[11]]


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]], ids=["empty table", "texts without words"])
def test_nothing_is_left(spark, tmp_path, texts):
    write(spark, str(tmp_path), texts, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
