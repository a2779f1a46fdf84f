"""Benchmark passages inside documents, found by greedy string tiling.

Five-word windows that a document shares with a benchmark item are the seeds.
Runs of seeds are matches; the longest match that overlaps no earlier one
becomes a tile, again and again, until no match of five words is left. The
share of the item's words under tiles is its coverage, so an item is found
even if its sentences stand in another order or apart from each other.

The benchmark is the stated query set: its words travel to the documents in
blocks of bounded size, and every document is scanned where it lies, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import add_from_text
from strata.llm.wordhash import text_blocks

TILE_WORDS = 5
MIN_COVERAGE = 0.5
# Seeds that a task makes at once.
PIECE_SEEDS = 2_000_000
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 8_000_000
LEAKS = "leaks array<struct<item_id: long, coverage: double, tiles: int, longest: int>>"


class Passages:
    """Benchmark items with their seeds sorted by hash."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        item, at, seed, self.sizes, first = [], [], [], [], 0
        for block in text_blocks(pa.array(texts, pa.string())):
            words = block.words(lower=True)
            start, hashes = words.windows(TILE_WORDS)
            item.append(words.text[start] + first)
            at.append(start - words.first[words.text[start]])
            seed.append(hashes)
            self.sizes.extend(words.counts.tolist())
            first += block.size
        item, at, seed = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (item, at, seed))
        order = np.argsort(seed, kind="stable")
        self.item, self.at, self.seed = item[order], at[order], seed[order].astype(np.uint64)
        self.known = np.zeros(1 << 22, dtype=bool)
        self.known[self.seed >> np.uint64(42)] = True

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """The items that each text contains, in the order of the benchmark."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            words = block.words(lower=True)
            at, hashes = words.windows(TILE_WORDS)
            maybe = self.known[hashes >> np.uint64(42)]
            at, hashes = at[maybe], hashes[maybe]
            low, high = (np.searchsorted(self.seed, hashes, side) for side in ("left", "right"))
            hit = high > low
            text, item, item_at, text_at, length = self._matches(words.text, at[hit], low[hit], (high - low)[hit])
            cuts = np.flatnonzero(np.diff(text) | np.diff(item)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(text)]) if len(text) else []:
                k = int(item[a])
                tiles = greedy_tiles(item_at[a:b], text_at[a:b], length[a:b])
                coverage = sum(tiles) / self.sizes[k]
                if coverage >= MIN_COVERAGE:
                    found[block.first + int(text[a])].append(
                        {"item_id": self.ids[k], "coverage": coverage, "tiles": len(tiles), "longest": max(tiles)})
        return found

    def _matches(self, text_of: np.ndarray, at: np.ndarray, low: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Matches in order of text and item: text, item, first word in the item and in the text, number of seeds.

        A word repeated many times in text and item gives a seed for every two places, but only
        one match for every distance between them. So seeds are made piece by piece.
        """
        total = np.cumsum(repeats)
        pieces = np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PIECE_SEEDS))[1:])
        matches = []
        for part in np.split(np.arange(len(at)), pieces):
            n = repeats[part]
            entry = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            text_at = np.repeat(at[part], n)
            matches.append(_joined(np.stack([text_of[text_at], self.item[entry], self.at[entry], text_at,
                                             np.ones(len(entry), np.int64)])))
        return matches[0] if len(matches) == 1 else _joined(np.concatenate(matches, axis=1))


def _joined(matches: np.ndarray) -> np.ndarray:
    """Sort matches and make one of those that continue each other."""
    text, item, item_at, text_at, length = matches
    order = np.lexsort((text_at, text_at - item_at, item, text))
    text, item, item_at, text_at, length = matches = matches[:, order]
    goes_on = ((np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(text_at) == length[:-1])
               & (np.diff(item_at) == length[:-1]))
    start = np.flatnonzero(np.concatenate([[True], ~goes_on])[:len(length)])
    joined = matches[:, start]
    if len(start):
        joined[4] = np.add.reduceat(length, start)
    return joined


def greedy_tiles(item_at: np.ndarray, text_at: np.ndarray, length: np.ndarray) -> list[int]:
    """Lengths in words of the tiles that matches form, longest first.

    A match has its first word at ``item_at`` and ``text_at`` and holds ``length`` seeds. Of equally long
    ones the one that comes first in the text is marked, then the one that comes last in the item.
    """
    tiles = []
    while len(length):
        longest = np.flatnonzero(length == length.max())
        best = longest[np.lexsort((-item_at[longest], text_at[longest]))[0]]
        size, marked = int(length[best]) + TILE_WORDS - 1, (item_at[best], text_at[best])
        tiles.append(size)
        for side in (0, 1):  # cut the marked words out of all matches
            begin = (item_at, text_at)[side]
            before = np.clip(marked[side] - TILE_WORDS + 1 - begin, 0, length)
            after = np.clip(marked[side] + size - begin, 0, length)
            item_at, text_at = np.concatenate([item_at, item_at + after]), np.concatenate([text_at, text_at + after])
            length = np.concatenate([before, length - after])
            item_at, text_at, length = item_at[length > 0], text_at[length > 0], length[length > 0]
    return tiles


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each small enough to travel to every task."""
    ids, texts, chars = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        if ids and (len(ids) >= BLOCK_ITEMS or chars + len(text or "") > BLOCK_CHARS):
            yield Passages(ids, texts)
            ids, texts, chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        chars += len(text or "")
    yield Passages(ids, texts)


def _find(docs: DataFrame, passages: Passages, carry: list[str] | None) -> DataFrame:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()),
                               ("tiles", pa.int32()), ("longest", pa.int32())]))
    return add_from_text(docs, lambda texts: [pa.array(passages.leaks(texts), kind)], LEAKS, carry=carry)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which it contains half the words or more.

    Columns: ``doc_id``, ``item_id``, ``coverage`` (share of the item's words),
    ``tiles`` and ``longest`` (words of the longest tile). Items and documents
    of fewer than five words, empty or NULL ones have no seeds and never
    match. Repeated rows each give their own result.
    """
    results = [_find(docs, passages, ["doc_id"]) for passages in _blocks(benchmark)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.select("row.doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    for passages in _blocks(benchmark):
        docs = _find(docs, passages, None).where(F.size("leaks") == 0).select("row.*")
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of them."""
    return leaked_items(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"),
                        spark.read.parquet(f"{tables}/benchmark.parquet"))
