"""Personal data in texts: protected values, and terms that give them away.

E-mail addresses, IP addresses, payment cards, phone numbers and secrets are
protected values. Words that share documents with one value again and again disclose it
even where the value itself is gone, as a name does that always comes with the
same address. How much a term tells about a value is their pointwise mutual
information over the corpus, relative to the value's own information content:
1 means that the term occurs only where the value does. Terms above the
threshold are generalised where a more general word is known and removed
otherwise.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.near_duplicates import shingles
from strata.llm.rows import add_from_text
from strata.llm.storage import stored
from strata.llm.wordhash import mix, text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "term")

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|api_?key)\b\s{0,3}[=:]\s{0,3}[\"']?)"
                     r"([A-Za-z0-9+/_-]{16,})")
_WORD = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*")

MIN_CONTEXTS = 3.0
MIN_DISCLOSURE = 0.8
TERM_BLOCK = 500_000
CONTEXT_ORDERS = 4

Span = tuple[int, int, int]  # start, index of the kind in KINDS, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def protected_spans(text: str) -> list[Span]:
    """Protected values in a text by start, then kind; ends are exclusive.

    Each kind is read from left to right without overlaps; a match that fails
    its test (parts of an IP address above 255, a wrong number of digits, a wrong
    check digit) is dropped and not tried again from a later start.
    """
    spans, done = [], 0
    for m in _EMAIL_DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    for m in _SECRET.finditer(text) if "AKIA" in text or "=" in text or ":" in text else ():
        spans.append((m.start(1) if m[1] else m.start(), 4, m.end()))
    return sorted(spans)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _free_words(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """The words of a text that don't touch its protected values, which are in order of their start."""
    k, covered = 0, 0
    for m in _WORD.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            covered = max(covered, spans[k][2])
            k += 1
        if covered <= m.start():
            yield m


def _terms(text: str, spans: list[Span]) -> set[str]:
    """The distinct words of a text outside its protected values."""
    if not spans:
        return {word.lower() for word in set(_WORD.findall(text))}
    return {m[0].lower() for m in _free_words(text, spans)}


def _contexts(text: str) -> list[int]:
    """The smallest hashes of a text's shingles in several orders, which near copies share."""
    _, value = shingles(next(text_blocks(pa.array([text]))))
    return [int(mix(value + np.uint64(k << 48)).min().view(np.int64)) if len(value) else 0 for k in range(CONTEXT_ORDERS)]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Protected values, terms and contexts of every document that has a protected value."""
    for batch in batches:
        rows = []
        for number, text in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if spans := protected_spans(text or ""):
                values = {_hash(f"{KINDS[kind]}:{text[start:end].lower()}") for start, kind, end in spans}
                rows.append((number, list(values), list(_terms(text, spans)), _contexts(text)))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                              names=["number", "values", "terms", "contexts"])


def _term_blocks(terms: DataFrame) -> Iterator[frozenset[str]]:
    """The terms in blocks small enough to travel to every task."""
    block = []
    for (term,) in terms.select("term").distinct().toLocalIterator():
        block.append(term)
        if len(block) == TERM_BLOCK:
            yield frozenset(block)
            block = []
    if block:
        yield frozenset(block)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents contain each term, in parts that are still to be added up."""
    totals: Counter[str] = Counter()
    for batch in chain(batches, [None]):
        for text in batch.column("text").to_pylist() if batch else ():
            totals.update(_terms(text or "", protected_spans(text or "")))
            if len(totals) >= TERM_BLOCK:
                yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                                      names=["term", "n"])
                totals = Counter()
    yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                          names=["term", "n"])


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that disclose a protected value: ``term`` and its highest ``disclosure``.

    Term and value count together wherever they share a document. A term needs
    several independent documents with the same value. Their effective number
    is one over the chance that two of them have the same context, so that
    thousands of near copies of one text count as one or two.
    """
    texts = docs.select(F.col("text").cast("string"))
    numbered = texts.select(F.monotonically_increasing_id().alias("number"), "text")
    mentions = stored(numbered.mapInArrow(
        _mentions, "number long, values array<long>, terms array<string>, contexts array<long>"), "mentions")
    values = mentions.select("number", F.explode("values").alias("value"))
    repeated = stored(values.groupBy("value").agg(F.count("*").alias("with_value"))
                      .where(F.col("with_value") >= MIN_CONTEXTS), "repeated-values")
    most = repeated.agg(F.max("with_value")).first()[0]
    if most is None:
        return docs.sparkSession.createDataFrame([], "term string, disclosure double")
    n_docs = docs.count()

    def rare_enough(with_value: Column) -> Column:
        """Whether a term can reach the threshold even if it stands beside every copy of the value."""
        reach = F.pow(F.lit(float(n_docs)), 1 - MIN_DISCLOSURE) * F.pow(with_value, F.lit(MIN_DISCLOSURE))
        return F.col("with_term") <= reach * (1 + 1e-9)

    counted = stored(texts.mapInArrow(_count_terms, "term string, n long").groupBy("term")
                     .agg(F.sum("n").alias("with_term"))
                     .where((F.col("with_term") >= MIN_CONTEXTS) & rare_enough(F.lit(float(most)))), "term-counts")
    valued = stored(values.join(repeated, "value"), "valued")
    terms = (mentions.join(valued.select("number").distinct(), "number", "left_semi")
             .select("number", F.explode("terms").alias("term")).join(counted, "term"))
    information = F.log(F.lit(n_docs) * F.col("with_both") / (F.col("with_value") * F.col("with_term")))
    content = F.log(F.greatest(F.lit(n_docs) / F.col("with_value"), F.lit(1.0 + 1e-9)))
    together = stored(valued.join(terms, "number").where(rare_enough(F.col("with_value"))), "together")
    telling = stored(together.groupBy("value", "term", "with_value", "with_term").agg(F.count("*").alias("with_both"))
                     .where(F.col("with_both") >= MIN_CONTEXTS)
                     .select("value", "term", (information / content).alias("disclosure"))
                     .where(F.col("disclosure") >= MIN_DISCLOSURE), "telling")

    count = F.col("n")
    independent = (together.join(telling, ["value", "term"]).join(mentions.select("number", "contexts"), "number")
                   .select("value", "term", "disclosure", F.posexplode("contexts").alias("order", "context"))
                   .groupBy("value", "term", "disclosure", "order", "context").agg(F.count("*").alias("n"))
                   .groupBy("value", "term", "disclosure", "order")
                   .agg(F.sum("n").alias("all"), F.sum(count * count).alias("alike"))
                   .where(F.col("all") * F.col("all") >= MIN_CONTEXTS * F.col("alike")))
    return stored(independent.groupBy("term").agg(F.max("disclosure").alias("disclosure")), "disclosing-terms")


def with_spans(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every document as struct ``row`` with its ``spans``: protected values and
    disclosing terms, as ``kind:start:end`` in code points. NULL counts as empty."""
    blocks = list(_term_blocks(disclosing_terms(docs))) or [frozenset()]

    def find(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_label(all_spans(t or "", blocks)) for t in texts.to_pylist()], pa.list_(pa.string()))]

    return add_from_text(docs, find, "spans array<string>", carry=carry)


def all_spans(text: str, terms: list[frozenset[str]]) -> list[Span]:
    """Protected values, and the disclosing terms outside them."""
    spans = protected_spans(text)
    if any(terms):
        spans += [(m.start(), 5, m.end()) for m in _free_words(text, spans)
                  if any(m[0].lower() in block for block in terms)]
    return sorted(spans)


def _label(spans: list[Span]) -> list[str]:
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]


def redact(text: str, spans: list[Span], general: Mapping[str, str]) -> str:
    """The text with protected values replaced by their kind and terms by a more general
    word, or by nothing. Of overlapping values the first is named and all are removed."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], general.get(text[start:end].lower(), "") if kind == 5 else f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitised(docs: DataFrame, general: Mapping[str, str] | None = None) -> DataFrame:
    """The documents with personal data replaced in ``text``; other columns and texts
    without personal data stay as they are."""
    blocks, general = list(_term_blocks(disclosing_terms(docs))), dict(general or {})

    def clean(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([t and redact(t, all_spans(t, blocks), general) for t in texts.to_pylist()], pa.string())]

    return add_from_text(docs, clean, "clean string").select(
        *(F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    base = F.filter("spans", lambda span: F.substring_index(span, ":", 1).isin(*BASE_KINDS))
    return with_spans(docs, ["doc_id"]).select(
        "row.doc_id", *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.startswith(f"{kind}:"))).cast("long")
