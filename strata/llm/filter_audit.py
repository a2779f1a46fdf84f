"""How filters interact: what each removes at every step of every order.

A document that fails some of the filters is removed by the first of them in
an order, so the set of filters that it fails, its mask, settles its fate in
all orders at once. Each mask therefore stands for one wide integer with a field
of 64 bits for every step of every order, 1 where a document with this mask is
removed. The integers of all documents of a part add up to one whose fields
count the removals of all 600 steps; a field would overflow beyond 2**64 documents.

Documents with the same text form one group for the copy filter. All but the
first of a group fail it, so documents are counted as copies and the first of each
group is moved from there; no document is joined with its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.wordhash import TextBlock, distinct_per_text, text_blocks

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = b"#$%&*|"
# Few words, repeated words, capitals, markup, a copy of another text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
FIELD_BYTES = 8


def packed_removals(mask: int) -> int:
    """The wide integer of a mask: for each order, the field of the first filter in ``mask`` is 1."""
    total = 0
    for k, order in enumerate(ORDERS):
        failing = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        if failing:
            total += 1 << 8 * FIELD_BYTES * (k * len(FILTERS) + failing[0])
    return total


PACKED = [packed_removals(mask) for mask in range(1 << len(FILTERS))]


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of wide integers: one row for each order, one column for each step."""
    fields = np.frombuffer(total.to_bytes(FIELD_BYTES * len(STEPS), "little"), dtype="<u8")
    return fields.astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def failed_filters(block: TextBlock) -> np.ndarray:
    """Mask of the filters that each text of a block fails by itself."""
    words, data = block.words(), block.data

    def per_text(found: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(found, dtype=np.int64)])
        return total[block.offsets[1:]] - total[block.offsets[:-1]]

    distinct = np.bincount(distinct_per_text(words.text, words.hash)[0], minlength=block.size)
    fails = {
        "A": words.counts < MIN_WORDS,
        "B": 100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
        "C": 100 * per_text((data >= 65) & (data <= 90)) > MAX_CAPITAL_PERCENT * per_text((data & 0xC0) != 0x80),
        "D": per_text(np.isin(data, np.frombuffer(MARKUP, dtype=np.uint8))) > 0,
    }
    return sum(fails[name].astype(np.int32) << FILTERS.index(name) for name in fails)


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` and a digest of the text of every document."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ends = block.offsets.tolist()
                digests = [hashlib.blake2b(block.data[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:])]
                rows = batch.select(["doc_id", "part"]).slice(block.first, block.size)
                yield pa.record_batch([*rows.columns, pa.array(failed_filters(block)), pa.array(digests, pa.binary())],
                                      names=["doc_id", "part", "mask", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, ``mask``, and label: ``good`` and ``toxic``.

    Of the rows with one text, the one with the smallest ``doc_id`` is no copy; NULL ids come
    last. NULL is the empty text. A document labelled twice is good or toxic if one label says so.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(judged(docs).join(known.where("good OR toxic"), "doc_id", "left").na.fill(False, ["good", "toxic"]), "judged")
    kind = ["part", "mask", "good", "toxic"]
    first = (rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first"))
             .groupBy(*(f"first.{c}" for c in kind)).agg(F.count("*").alias("n")))
    as_copy = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    copies = rows.groupBy("part", as_copy, "good", "toxic").agg(F.count("*").alias("n"))
    moved = first.select("part", as_copy, "good", "toxic", (-F.col("n")).alias("n"))
    return copies.union(moved).union(first).groupBy(*kind).agg(F.sum("n").alias("n"))


def _outcomes(part: pd.DataFrame) -> pd.DataFrame:
    """The 600 rows of one part from its few mask counts."""
    def removals(rows: pd.DataFrame) -> np.ndarray:
        return unpacked(sum(int(n) * PACKED[mask] for mask, n in zip(rows["mask"], rows["n"])))

    removed, good, toxic = removals(part), removals(part[part["good"]]), removals(part[part["toxic"]])
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter that comes first removes all that fail it, one that comes last those that fail no other.
    fails, only, shapley = (np.zeros(len(FILTERS), dtype=np.int64) for _ in range(3))
    fails[filters[:, 0]], only[filters[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, filters, removed)
    columns = {
        "kept": part["n"].sum() - removed.cumsum(axis=1), "removed": removed, "redundant": fails[filters] - removed,
        "unique_fails": only[filters], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[filters],
    }
    orders, steps = zip(*STEPS)
    return pd.DataFrame({"part": part["part"].iloc[0], "filter_order": orders, "step": np.array(steps, dtype=np.int32) + 1,
                         **{name: values.ravel() for name, values in columns.items()}})


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (the source), order of the filters and ``step`` (from 1).

    ``kept`` after the step, ``removed`` by it, ``redundant`` failures of documents removed
    earlier, ``unique_fails`` of its filter alone, ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what its filter removes over all orders. Without documents
    there is no part and no row.
    """
    fields = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in fields)}"
    return mask_counts(docs, labels).groupBy("part").applyInPandas(_outcomes, schema)


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from every source at each step of all their orders."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return interactions(docs, labels)
