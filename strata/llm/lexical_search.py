"""Ranked lexical search: the best documents for each query by weighted shared terms.

The score of a document sums a weight for every query term that it holds, higher for
rare terms, and times a saturating count of the term in the document that long
documents need more of (see ``search``).

Each task turns its documents, block after block, into one posting list per term. A
range-maximum sparse table over a list names the document in which the term counts
most, for any interval of documents. The maxima of a query's terms add up to a
bound for every document in the interval. The search starts with the whole block and
always goes on with the intervals of the highest bounds: each is split at the document
in which its strongest term counts most, that document is scored, and the intervals
to its left and right get bounds of their own. It ends when no bound reaches the
results found so far, which are kept from block to block. Nothing is left out: an
interval that is not opened can't hold a better document.

Queries are taken in blocks of ``BLOCK_TERMS`` terms, so what a task holds of
them is bounded; every block of queries is held against all documents.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.wordhash import TextBlock, Words, text_blocks

RESULTS = 10
LENGTH_PERCENT = 75
BLOCK_TERMS = 500_000
# Documents and postings whose lists are searched together.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 14, 1 << 20
# Intervals times terms that are split in one step.
STEP_CELLS = 1 << 12

# Letters, digits and everything beyond ASCII make up terms.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def terms(block: TextBlock) -> Words:
    """The terms of a block of texts, with A to Z in lower case."""
    return TextBlock(_TERM_BYTES[block.data], block.offsets, block.first).words(lower=True)


class Queries:
    """Some queries with their terms as numbers: the terms and repeats of query ``i``
    stand at ``first[i]:first[i + 1]`` in ``term`` and ``repeats``."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        self.ids, found = ids, []
        for block in text_blocks(pa.array(texts, pa.string())):
            words = terms(block)
            found += [np.unique(words.hash[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        self.vocabulary, self.term = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
        self.repeats = np.concatenate([n for _, n in found])
        self.first = np.concatenate([[0], np.cumsum([len(t) for t, _ in found])])

    def __len__(self) -> int:
        return len(self.ids)


def query_blocks(queries: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Read the queries in blocks of about ``most_terms`` terms. Rows with one id are one query with all their terms."""
    ids, texts, size = [], [], 0
    rows = queries.where("text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    for row in rows.toLocalIterator():
        ids, texts, size = [*ids, row.item_id], [*texts, row.text], size + len(row.text) // 4
        if size > most_terms:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries(ids, texts)


def matched_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n`` of every document that has any, and the ``terms`` of the
    vocabulary that it holds, each with its ``counts``."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = terms(block)
                at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[at] == words.hash
                keys, counts = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(block.size + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (keys % len(vocabulary), counts)]
                yield pa.record_batch([batch.column("doc_id").slice(block.first, block.size), pa.array(words.counts), *lists],
                                      names=["doc_id", "n", "terms", "counts"])

    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(match, schema).where("n > 0")


class Postings:
    """Posting lists of a block of documents, one after the other, ascending by term and document.

    ``keys`` are the term times ``size`` plus the document's place. ``strongest``
    answers from one sparse table for all lists: level ``k`` names the posting with
    the highest impact among ``2**k`` neighbours.
    """

    def __init__(self, size: int, keys: np.ndarray, impact: np.ndarray):
        order = np.argsort(keys)
        self.size, self.keys, self.impact = size, keys[order], impact[order]
        level = np.arange(len(keys), dtype=np.int32)
        levels, reach = [level], 1
        longest = np.bincount(keys // size).max(initial=1)
        while 2 * reach <= longest:
            near, far = level[:-reach], level[reach:]
            level = np.concatenate([np.where(self.impact[far] > self.impact[near], far, near), level[-reach:]])
            levels.append(level)
            reach *= 2
        self.table = np.concatenate(levels)

    def strongest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the highest impact in each range, which must not be empty."""
        level = np.frexp((end - begin).astype(np.float64))[1] - 1
        near = self.table[level * len(self.keys) + begin]
        far = self.table[level * len(self.keys) + end - (1 << level)]
        return np.where(self.impact[far] > self.impact[near], far, near)

    def bounds(self, term: np.ndarray, weight: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval of documents ``low`` to ``high`` (exclusive) the sum of the terms' highest
        scores, and the document in which the strongest term has it."""
        begin = np.searchsorted(self.keys, term * self.size + low[:, None])
        end = np.searchsorted(self.keys, term * self.size + high[:, None])
        row, column = np.nonzero(end > begin)
        score, place = np.zeros(begin.shape, dtype=np.int64), np.zeros(begin.shape, dtype=np.int64)
        best = self.strongest(begin[row, column], end[row, column])
        score[row, column] = self.impact[best] * weight[column]
        place[row, column] = self.keys[best] % self.size
        return score.sum(axis=1), place[np.arange(len(low)), score.argmax(axis=1)]


def search_block(postings: Postings, doc_ids: np.ndarray, term: np.ndarray, weight: np.ndarray,
                 found: list[tuple[int, int]], most: int) -> None:
    """Add the best documents of a block to ``found``, at most ``most`` pairs of negative score and
    id in ascending order. ``doc_ids`` ascend, so equal scores go to the smaller id."""
    low, high = np.zeros(1, dtype=np.int64), np.full(1, postings.size)
    bound, split = postings.bounds(term, weight, low, high)
    step = max(STEP_CELLS // len(term), 1)
    while True:
        worst, last = found[-1] if len(found) == most else (0, -1 << 63)
        open_ = (bound > -worst) | ((bound == -worst) & (doc_ids[np.minimum(low, postings.size - 1)] < last))
        low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        if not len(low):
            return
        order = np.argpartition(-bound, step) if len(bound) > step else np.arange(len(bound))
        now, later = order[:step], order[step:]
        at = split[now]
        scores, _ = postings.bounds(term, weight, at, at + 1)
        for entry in zip((-scores).tolist(), doc_ids[at].tolist()):
            if len(found) < most or entry < found[-1]:
                insort(found, entry)
                del found[most:]
        new_low, new_high = np.concatenate([low[now], at + 1]), np.concatenate([at, high[now]])
        new_bound, new_split = postings.bounds(term, weight, new_low, new_high)
        low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
        bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _best_of_tasks(index: DataFrame, queries: Queries, weights: np.ndarray, documents: int, all_terms: int,
                   most: int) -> DataFrame:
    """Every task's best documents for each query: ``item_id``, ``doc_id`` and ``score``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                piece = batch.slice(start, 1000)
                waiting, size = [*waiting, piece], size + len(piece.column("terms").flatten())
                if size >= BLOCK_POSTINGS or 1000 * len(waiting) >= BLOCK_DOCUMENTS:
                    yield pa.Table.from_batches(waiting)
                    waiting, size = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for block in blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()
            terms_, counts = (block[c].combine_chunks() for c in ("terms", "counts"))
            place = np.repeat(np.arange(len(block)), terms_.value_lengths().to_numpy())
            term, count = (x.flatten().to_numpy().astype(np.int64) for x in (terms_, counts))
            if not len(term):
                continue
            needed = 100 - LENGTH_PERCENT + LENGTH_PERCENT * block["n"].to_numpy() * documents // all_terms
            impact = 1_000_000_000 * count // (1000 * count + 8 * needed[place])
            postings = Postings(len(block), term * len(block) + place, impact)
            present = np.zeros(len(weights), dtype=bool)
            present[term] = True
            doc_ids = block["doc_id"].to_numpy()
            for i, results in enumerate(found):
                mine = slice(queries.first[i], queries.first[i + 1])
                here = present[queries.term[mine]]
                if here.any():
                    asked = queries.term[mine][here]
                    search_block(postings, doc_ids, asked, weights[asked] * queries.repeats[mine][here], results, most)
        rows = [(queries.ids[i], doc, -score) for i, results in enumerate(found) for score, doc in results]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item_id", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(
        run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents for each query.

    With N documents that have a term, L terms in all of them, n in this one, and df documents
    that hold a term, the term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and tf
    occurrences of it score w (10**9 tf div (1000 tf + 8 m)), where m = 25 + 75 n N div L.
    Repeated terms of a query count repeatedly. Equal scores rank by ``doc_id``; documents
    with score 0 are no results. NULL and empty texts have no terms: such queries find nothing.
    Documents without an id count in N, L and df but are not returned; repeated rows are
    documents of their own.
    """
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    for block in query_blocks(queries):
        if not len(block.vocabulary):
            continue
        index = stored(matched_terms(docs, block.vocabulary), "matched-terms")
        documents, all_terms = index.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        weights = np.full(len(block.vocabulary), floor(1000 * log(2 * documents + 2)), dtype=np.int64)
        for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
        best = _best_of_tasks(index, block, weights, documents, all_terms, most)
        results = results.union(best.withColumn("rank", place).where(F.col("rank") <= most)
                                .select("item_id", "rank", "doc_id", "score"))
    return results


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, items)
