"""Lexical search against plain scoring of every document. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from strata.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(docs, queries, most=10):
    counts = {i: Counter(terms(t)) for i, t, _ in docs}
    n_docs, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n_docs // length
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            scores += [(-score, i)] if score else []
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(result)


def some_texts():
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.choice([1, 2, 3]))) for _ in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([2, 10, 40]))) for _ in range(500)]
    texts += [None, "", " -- ", "UPPER-case, and 漢字!", texts[3], texts[3], texts[3].upper(), "ab " * 40_000]
    docs = [(3 * i, t, "mine") for i, t in enumerate(texts)]
    pick.shuffle(docs)
    queries = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 5, 40])))) for i in range(30)]
    return docs, queries + [(40, texts[3]), (41, "漢字 Upper"), (42, None), (43, ""), (44, "neverseen"), (45, " ".join(vocabulary))]


@pytest.mark.parametrize("block_documents", [1000, 1 << 14])
def test_best_documents_of_every_query(spark, monkeypatch, block_documents):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block_documents)
    monkeypatch.setattr(lexical_search, "STEP_CELLS", 64)
    docs, queries = some_texts()
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(table, items).collect())) == plain_search(docs, queries)
    assert lexical_search.search(table.limit(0), items).count() == 0
    assert lexical_search.search(table, items.limit(0)).count() == 0


def test_many_blocks_of_queries_and_documents(spark, monkeypatch):
    blocks = lexical_search.query_blocks
    monkeypatch.setattr(lexical_search, "query_blocks", lambda queries: blocks(queries, 50))
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 1)
    docs = [(i, f"term{i % 50} common", "mine") for i in range(4000)]
    queries = [(i, f"term{i} common common {'filler ' * 9}") for i in range(20)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").coalesce(1)
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(table, items).collect())) == plain_search(docs, queries)
