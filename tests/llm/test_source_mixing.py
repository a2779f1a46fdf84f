"""Source mixing against a plain version on small tables made for the tests."""

import random
import re
from collections import Counter

from strata.llm import source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, source string, text string, size string"


def some_documents():
    pick = random.Random(3)
    rows = [(i, f"s{i % 7}", "w " * pick.choice([1, 5, 20, 80, 300])) for i in range(700)]
    rows += [(1000 + i, "tiny", "one two\tthree") for i in range(4)] + [(1010, None, " a b\n")]
    rows += [(1020, "s1", None), (1021, "s1", ""), (1022, "s1", " \n "), (1023, "empty", ""), (None, "s2", "x y")]
    rows += [(5, "s5", "again and again")] * 3 + [(1030, "s6", "long " * 30_000)]
    return [(*row, "mine") for row in rows]


def plain_targets(sizes):
    """Share by weight, stop at three times the size, and share what is over again until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not above:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        free -= above
    return targets


def test_targets_sizes_and_copies(spark):
    docs = some_documents()
    sizes = Counter()
    for _, source, text, _ in docs:
        sizes[source] += len(WORD.findall(text or ""))
    targets = plain_targets(sizes)
    table = spark.createDataFrame(docs, DOCS)
    rows = source_mixing.document_copies(table).collect()
    assert Counter((r.row.doc_id, r.size) for r in rows) == Counter((i, len(WORD.findall(t or ""))) for i, _, t, _ in docs)
    taken, largest = Counter(), Counter()
    for r in rows:
        source = r.row.source
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6
        assert 0 <= r.copies <= 3
        taken[source] += r.copies * r.size
        largest[source] = max(largest[source], r.size)
    for source, target in targets.items():
        small = largest[source] * 10 < sizes[source]
        assert abs(taken[source] - target) <= (sizes[source] / 50 if small else largest[source]), source
    assert taken["tiny"] == 3 * sizes["tiny"] and taken["empty"] == 0


def test_same_mix_in_any_partitioning(spark):
    table = spark.createDataFrame(some_documents(), DOCS)
    results = [Counter(map(tuple, source_mixing.mixed(t).collect())) for t in (table.coalesce(1), table.repartition(13, "text"))]
    assert results[0] == results[1]
    other = Counter(map(tuple, source_mixing.mixed(table, seed=5).collect()))
    assert other != results[0]
    assert source_mixing.mixed(table.limit(0)).columns == ["doc_id", "source", "text", "size"]
    assert source_mixing.mixed(table.limit(0)).count() == 0


def test_slices_of_a_large_source_join_up(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SLICE_DOCUMENTS", 10)
    docs = spark.createDataFrame([(i, "ab"[i % 5 == 0], "w " * 10) for i in range(2000)], "doc_id long, source string, text string")
    taken = Counter()
    for r in source_mixing.document_copies(docs).collect():
        taken[r.row.source] += r.copies * r.size
    assert abs(taken["b"] - 3 * 4000) == 0 and abs(taken["a"] - 8000) <= 10
