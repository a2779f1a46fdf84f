"""Corpus operators against brute-force versions on small tables. All texts, addresses,
numbers and secrets are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (decontamination, host_reputation, near_duplicates, personal_data,
                        quality_classifier, quality_rules, token_files, web_archive)
from strata.llm.text_stats import statistics

DOCS = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def changed(source, share, seed):
    pick = random.Random(seed)
    return [w if pick.random() > share else f"x{pick.random():.6f}" for w in source]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(120, 0)
    texts = [None, "", "  \n", "one two", "One TWO", "é ß 漢字", " ".join(base), " ".join(base), " ".join(base).upper()]
    texts += [" ".join(changed(base, share, k)) for k, share in enumerate([0.01, 0.02, 0.03, 0.05, 0.1] * 6)]
    texts += [" ".join(words(60, k)) for k in range(10, 30)] + [" ".join(words(30_000, 99))]
    return [(i, t, "mine") for i, t in enumerate(texts)]


def shingle_set(text):
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates(spark, docs):
    sets = {i: shingle_set(t) for i, t, _ in docs}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    table = spark.createDataFrame(docs, DOCS)
    result = near_duplicates.near_duplicate_components(table).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in result} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_components(table.limit(0)).count() == 0


def test_pairs_in_a_crowd_with_one_template_are_found(spark):
    template = words(330, 1)
    texts = []
    for k in range(120):  # both share 350 of 458 shingles, any other two 326 of 482
        own = words(78, 1000 + k)
        texts += [" ".join(template + own), " ".join(template + own[:24] + words(54, 5000 + k))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(table).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_statistics_of_odd_texts():
    text = "a b c d e f g h\na b c d e f g h\n### !!\n\n"
    stats = statistics(pa.array([None, "", text]))[0].to_pylist()
    assert set(stats[0].values()) == set(stats[1].values()) == {0}
    assert (stats[2]["n_words"], stats[2]["n_dup_lines"], stats[2]["n_repeat_words"], stats[2]["n_symbols"]) == (18, 1, 16, 3)


def labelled(spark):
    good = [(i, " ".join(words(50, i)), 1) for i in range(150)]
    bad = [(i, " ".join(w + "###" for w in words(50, i)), 0) for i in range(150, 200)]
    rows = spark.createDataFrame([*good, *bad, (None, None, None)], "doc_id long, text string, quality int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "quality")


def test_rules_and_scores_separate_symbol_spam(spark):
    texts, labels = labelled(spark)
    kept = {r.doc_id for r in quality_rules.keep_good(texts, labels).collect()}
    assert kept == set(range(150))
    scores = {r.doc_id: r for r in quality_classifier.score_documents(texts, labels).collect()}
    assert {i for i, r in scores.items() if i is not None and r.predicted} == set(range(150))
    assert quality_rules.keep_good(texts, labels.limit(0)).count() == 200
    assert {r.score for r in quality_classifier.score_documents(texts, labels.limit(0)).collect()} == {0.5}


def test_reordered_passages_are_found(spark):
    item = words(40, 1)
    texts = [item, item[20:] + words(9, 2) + item[:20], item[:15], words(50, 3)]
    rows = [(i, " ".join(t), "mine") for i, t in enumerate(texts)] + [(None, None, None), (9, "", "")]
    table = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.tiles) for r in decontamination.leaked_items(table, benchmark).collect()}
    assert found == {(0, 7, 1), (1, 7, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()} == {2, 3, None, 9}


def test_protected_values_match_plain_patterns():
    pick = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(pick.choices("a1.@-+ é2", weights=[3, 4, 5, 2, 1, 1, 1, 1, 2], k=30))
        expected = sorted([(m.start(), 0, m.end()) for m in email.finditer(text)]
                          + [(m.start(), 1, m.end()) for m in ip.finditer(text)
                             if all(int(part) <= 255 for part in m[0].split("."))])
        assert [s for s in personal_data.protected_spans(text) if s[1] < 2] == expected, text
    found = personal_data.protected_spans("é 4111 1111 1111 1111, +1 (555) 010-9999 and 999.1.1.1" + "9" * 5000)
    assert found == [(2, 2, 21), (23, 3, 40)]


def test_terms_that_disclose_a_value_are_removed(spark):
    near = [f"{' '.join(words(6, k))} Zorblatt writes from z@example.org {' '.join(words(6, -k - 1))}" for k in range(12)]
    copies = ["rare words here q@example.org in every copy"] * 12
    rows = [(i, t, "mine") for i, t in enumerate([*near, *copies, "Ask Zorblatt today", "clean text", None, ""])]
    rows += [(100 + k, f"writes from {' '.join(words(8, 500 + k))}", "mine") for k in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitised(spark.createDataFrame(rows, DOCS)).collect()}
    assert "z@example.org" not in clean[0] and "[EMAIL]" in clean[0]
    assert clean[24] == "Ask  today" and clean[25] == "clean text" and clean[26] is None
    assert clean[12] == "rare words here [EMAIL] in every copy"


def test_names_far_from_a_value_and_in_signatures_are_removed(spark):
    far = [f"Quimbly {' '.join(words(40, k))} f@example.org" for k in range(12)]
    signed = [f"{' '.join(words(40, 100 + k))} {'regards ' * 8}Vexford s@example.org {'regards ' * 8}" for k in range(12)]
    rows = [*far, *signed, *(" ".join(words(40, 200 + k)) for k in range(100))]
    clean = personal_data.sanitised(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert not any("Quimbly" in r.text or "Vexford" in r.text for r in clean)


def test_host_reputation_and_rules(spark):
    pages = [(i, f"http://{host}.example.net/p{i}") for i, host in enumerate(["good"] * 40 + ["bad"] * 40 + ["new"])]
    pages += [(90, "HTTP://A.Example.ORG/es/1?x"), (91, "http://x.com/de/"), (92, None), (93, "nothing")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 40) for i in range(80)], "page_id long, good boolean")
    result = {r.page_id: r for r in host_reputation.judge_urls(table, outcomes).collect()}
    assert len(result) == len(pages)
    assert [result[i].verdict for i in (0, 40, 80, 90, 91)] == ["allow", "block", "allow", "block", "block"]
    assert (result[90].host, result[90].path, result[90].rule) == ("a.example.org", "/es/1", "example.org/es/")
    assert result[92].host == result[93].path == ""


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(tmp_path, bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 2 * token_files.BLOCK_IDS + 77, dtype=np.uint64)
    with token_files.new_file(str(tmp_path), "ids") as file:
        writer = token_files.PackedWriter(file, bits)
        writer.write(ids[:1000])
        writer.write(ids[1000:])
        writer.finish()
    reader = token_files.PackedReader(token_files.open_file(str(tmp_path), "ids"))
    for start, n in ((0, len(ids)), (65_530, 20), (len(ids) - 3, 3), (5, 0)):
        assert (reader.read(start, n) == ids[start:start + n]).all()


def test_special_tokens_in_texts_keep_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    texts = ["end <|endoftext|> next", "a<|startoftext|>b <|end", None]
    ids, counts = token_files.WordEncoder(model).encode(next(token_files.text_blocks(pa.array(texts))))
    whole = [Tokenizer.from_str(model).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(w) for w in whole]
    assert whole[0] == [806, 49407, 1131]


def test_token_files_match_the_plain_library(spark, docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    tokenizer, start, expected = Tokenizer.from_str(model), 0, {}
    for i, text, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    folder = f"{tmp_path}/files"
    index = token_files.write_token_files(spark.createDataFrame(docs, DOCS), model, 1, folder)
    assert {r[0]: tuple(r[1:]) for r in token_files.read_token_files(index, folder).collect()} == expected


def test_archives_name_the_first_copy(spark, tmp_path):
    pages = [(3, "u", "same"), (1, "u\nv", "same"), (2, None, None), (4, "u", ""), (None, "u", "x"), (5, "u", "é\r\n\r\n")]
    folder = f"{tmp_path}/archives"
    records = web_archive.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    result = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(records, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in result.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2),
        5: ("response", None), None: ("response", None)}
    assert result[5].payload_bytes == 6 and result[3].payload_digest == result[1].payload_digest
    assert len(result[3].payload_digest) == len(hashlib.sha1().digest()) * 8 // 5


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    folder = f"{tmp_path}/archives"
    pages = spark.createDataFrame([(k, "u", f"page {k}") for k in range(80)], "page_id long, url string, html string")
    records = web_archive.resolve_revisits(pages).repartition(8)
    read = web_archive.read_archives(web_archive.write_archives(records, folder), folder)
    by_task = read.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in by_task) == 80 and len(by_task) >= 3
