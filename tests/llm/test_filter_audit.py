"""Filter interactions against a document-by-document version. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from strata.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_documents():
    pick = random.Random(11)
    texts = [None, "", " \n", "A b", "é" * 3 + " Ä"]
    for _ in range(120):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.choice([3, 250]))]
        words = words * pick.choice([1, 3]) + [pick.choice(["x", "#", "AAAAAAAAAAAA" * 5])]
        texts.append(" ".join(words))
    rows = [(i, pick.choice(texts), pick.choice(["web", "Book", None, ""]), "mine") for i in range(300)]
    return rows + [(900, "long " * 50_000, "web", "mine"), (None, "A b", "late", "mine")]


def plain_outcomes(docs, labels):
    """Run every document through every order, one filter after the other."""
    first = {}
    for i, text, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        first.setdefault(text or "", i)
    fails = []
    for i, text, source, _ in docs:
        t = text or ""
        w = WORD.findall(t)
        fails.append((source or "", i, {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] != i}))
    result = {}
    for part in {f[0] for f in fails}:
        mine = [(i, f) for p, i, f in fails if p == part]
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                removed_by[name] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in result.items()}


def test_every_step_of_every_order(spark):
    docs = some_documents()
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, 300, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(5)
    label_rows = [(i, *v) for i, v in labels.items()] + [(None, 1, 1), (4, None, None)]
    known = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    result = filter_audit.interactions(table, known)
    found = {tuple(r[:3]): tuple(r[3:]) for r in result.collect()}
    assert found == plain_outcomes(docs, labels)
    assert filter_audit.interactions(table.limit(0), known).count() == 0


def test_fields_hold_large_counts():
    counts = filter_audit.unpacked(sum((1 << 55) * packed for packed in filter_audit.PACKED))
    assert counts.sum(axis=1).tolist() == [31 << 55] * 120
