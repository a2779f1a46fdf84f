"""Near-duplicate documents by MinHash with odd sketches.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a component is everything reachable over links.

1. Every document is read once and becomes a MinHash signature of 28 bands of
   four values, an odd sketch and a key of its whole set. Documents with equal
   sets are copies; only the smallest id of each set goes on.
2. Documents that share a band meet in a bucket. A bucket links each member to
   two hubs, so its pairs grow with its members, not with their square. One hub
   is the member that meets most others over all bands, the centre of a group of
   copies; the other differs from bucket to bucket. Buckets of two and three bands together
   split the crowded ones, so that two similar documents meet without their
   crowd (see ``BAND_GROUPS``).
3. The odd sketches estimate the similarity of a pair: a sketch is a bitmap in
   which each MinHash value toggles one bit, so the bits in which two sketches
   differ count the values that differ. Pairs well below the threshold go.
4. The others are confirmed on the full shingle sets. First each document is
   compared with one of its likely partners; then all pairs are that those
   links have not joined already. A pair inside one component cannot change
   the result, so every pair that met is decided exactly.
5. Members of one bucket that are still in different components are compared by
   their sketches inside the tasks, hub or not. Those with a partner that may be
   similar meet again with their full sets. Crowded buckets are cut into blocks for
   this, and every two blocks meet in some task.

Full sets are only made for documents that have a pair to confirm, and travel to each
piece of work once, not once a pair. A piece returns the links that join components, at
most one less than it has documents.

Links are never invented, but one can be missed: two documents just above the
threshold may share no band at all (a chance of 1 in 40,000 at the threshold).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil, exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.wordhash import TextBlock, distinct_per_text, mix, text_blocks
from strata.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 28, 4
SKETCH_BITS = 512
# A pair goes on to the exact test from this estimated similarity: four standard
# errors of the estimate below the threshold.
MIN_ESTIMATE = 0.57
LIKELY_ESTIMATE = 0.82
# Distances between the bands that form a bucket key together: single bands,
# pairs and triples. At a similarity of 0.75 two documents share 9 single bands,
# 8 pairs and 1 triple on average.
BAND_GROUPS = ((0,), (0, 1), (0, 2), (0, 3), (0, 1, 2))

# The second hub of a bucket comes first in one of so many orders of all documents.
# Few orders let the buckets of one group of near copies agree on their hubs.
HUB_ORDERS = 4

# Members of a bucket that are compared with each other in one piece of work.
BLOCK_MEMBERS = 1000
# Places in the bitmap of the documents whose sets are needed, 8 MB; a prime number.
ID_PLACES = 67_108_859
# Sketches of a pair that goes on to the exact test differ in so many bits at most.
MOST_DIFFERENT = ceil(SKETCH_BITS / 2 * (1 - exp(-4 * BANDS * ROWS * (1 - MIN_ESTIMATE) / SKETCH_BITS)))

_numbers = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_numbers[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_numbers[1::2] >> np.uint64(32)).astype(np.uint32)


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of the distinct shingles of a block, in order.

    Words ignore the case of A to Z. A text of one to four words has its whole
    word sequence as its only shingle; a text without words has none.
    """
    words = block.words(lower=True)
    text, value = [], []
    for width in range(1, SHINGLE_WORDS + 1):
        at, hashes = words.windows(width)
        if width < SHINGLE_WORDS:
            whole = words.counts[words.text[at]] == width
            at, hashes = at[whole], hashes[whole]
        text.append(words.text[at])
        value.append(hashes)
    return distinct_per_text(np.concatenate(text), np.concatenate(value))


def _signatures(block: TextBlock) -> pa.RecordBatch:
    text, value = shingles(block)
    n = np.bincount(text, minlength=block.size)
    filled = np.flatnonzero(n)
    signature = np.zeros((block.size, BANDS * ROWS), dtype=np.uint64)
    bits = np.zeros((block.size, SKETCH_BITS), dtype=bool)
    whole = np.zeros(block.size, dtype=np.uint64)
    if len(filled):
        starts = np.concatenate([[0], np.cumsum(n[filled])[:-1]])
        whole[filled] = np.add.reduceat(mix(value), starts)
        short = (value ^ (value >> np.uint64(20))).astype(np.uint32)
        for k in range(BANDS * ROWS):
            x = short * _FACTORS[k] + _SHIFTS[k]
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            least = np.minimum.reduceat(x, starts).astype(np.uint64)
            signature[filled, k] = mix(least + np.uint64(k << 32))
            bits[filled, signature[filled, k] % np.uint64(SKETCH_BITS)] ^= True
    bands = mix(signature.reshape(-1, ROWS) * _numbers[:ROWS]).reshape(block.size, BANDS, ROWS).sum(axis=2)
    sketch = np.packbits(bits, axis=1).view(np.int64)
    lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.view(np.int64).ravel())
             for x in (bands, sketch)]
    return pa.record_batch([pa.array(n, pa.int64()), pa.array(whole.view(np.int64)), *lists],
                           names=["n_shingles", "whole", "bands", "sketch"])


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the key ``whole`` of the set, ``bands`` and ``sketch`` of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                signed = _signatures(block)
                yield pa.record_batch([ids.slice(block.first, block.size), *signed.columns],
                                      names=["doc_id", *signed.schema.names])

    schema = "doc_id long, n_shingles long, whole long, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema)


def _marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all ``doc_id`` set; other ids can share a place."""
    place = F.pmod("doc_id", F.lit(ID_PLACES))
    words = ids.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(doc_id, {ID_PLACES}) % 64 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(ID_PLACES // 64 + 1, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id`` and the full shingle set of the documents in ``ids``.

    A bitmap of ``ids`` tells the tasks that read the texts which ones to leave out, so texts are
    not moved to be joined. In a corpus with far more than ``ID_PLACES`` documents to confirm
    it leaves out few, and the join after it takes longer.
    """
    bitmap = _marked(ids)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("doc_id").fill_null(0).to_numpy() % ID_PLACES
            batch = batch.filter(pa.array(bitmap[place // 8] >> (place % 8).astype(np.uint8) & 1 > 0))
            for block in text_blocks(batch.column("text")):
                text, value = shingles(block)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=block.size))]) * 8
                sets = pa.Array.from_buffers(pa.large_binary(), block.size,
                                             [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(value)])
                yield pa.record_batch([batch.column("doc_id").slice(block.first, block.size), sets.cast(pa.binary())],
                                      names=["doc_id", "shingles"])

    sets = texts.mapInArrow(collect, "doc_id long, shingles binary")
    return stored(sets.join(ids.select("doc_id").distinct(), "doc_id", "left_semi"), "shingle-sets")


def _bucket_keys(bands: str = "bands") -> Column:
    return F.array(*(F.xxhash64(*(F.col(bands)[(i + d) % BANDS] for d in group), F.lit(i))
                     for group in BAND_GROUPS for i in range(BANDS)))


def _band_members(signed: DataFrame, *columns: str) -> DataFrame:
    return signed.select("doc_id", *columns, F.posexplode("bands").alias("band", "value")).select(
        "doc_id", *columns, F.xxhash64("band", "value").alias("key"))


def meeting_documents(signed: DataFrame) -> DataFrame:
    """The documents that share a band with another one; ``met`` counts the members of their buckets."""
    members = _band_members(signed)
    shared = stored(members.groupBy("key").count().where("count > 1"), "shared-bands")
    met = members.join(shared, "key").groupBy("doc_id").agg(F.sum("count").alias("met"))
    return stored(signed.join(met, "doc_id"), "meeting")


def candidate_pairs(meeting: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents with different shingle sets, one of them the ``hub`` of a
    bucket with both, with the similarity ``estimate`` of their odd sketches."""
    buckets = meeting.select("doc_id", "met", F.explode(_bucket_keys()).alias("key"))
    rank = F.xxhash64("doc_id", F.pmod("key", F.lit(HUB_ORDERS)))
    central = F.col("met") + F.pmod(F.xxhash64("doc_id"), F.lit(1000)) / 1000
    hubs = (buckets.groupBy("key").agg(F.max_by("doc_id", central).alias("centre"),
                                       F.min_by("doc_id", rank).alias("other"), F.count("*").alias("n"))
            .where("n > 1").select("key", F.explode(F.array_distinct(F.array("centre", "other"))).alias("hub")))
    hubs = stored(hubs, "hubs")
    pairs = stored(buckets.join(hubs, "key").where("doc_id <> hub")
                   .groupBy(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
                   .agg(F.min("hub").alias("hub")), "pairs")

    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    apart = -SKETCH_BITS / 2 * F.log(F.greatest(1 - 2 * F.col("differ") / SKETCH_BITS, F.lit(1e-9)))
    return (pairs.join(meeting.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .join(meeting.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
            .withColumn("differ", differ).where(F.col("differ") <= MOST_DIFFERENT)
            .select("a", "b", "hub", (1 - apart / (2 * BANDS * ROWS)).alias("estimate")))


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join the batches of rows in order of ``work`` so that no piece of work is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting += [batch] if batch.num_rows else []
            if not waiting or waiting[0].column("work")[0] == waiting[-1].column("work")[-1]:
                continue
        elif not waiting:
            return
        rows = pa.Table.from_batches(waiting).combine_chunks()
        work = rows["work"].to_numpy()
        # The last piece of work may go on in the next batch.
        n = len(work) if batch is None else int(np.flatnonzero(work != work[-1])[-1]) + 1
        waiting = pa.Table.from_batches(rows.slice(n).to_batches(), rows.schema).combine_chunks().to_batches()
        yield rows.slice(0, n)


def _with_close_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each piece of work that have one in another component with a close sketch."""
    for rows in _whole_pieces(batches):
        work, root, side = (rows[c].to_numpy() for c in ("work", "root", "side"))
        sketch = np.frombuffer(rows["sketch"].combine_chunks().flatten().to_numpy(), np.uint64).reshape(len(work), -1)
        at, distance, close = np.arange(len(work)), 0, np.zeros(len(work), dtype=bool)
        while len(at):
            distance += 1
            at = at[at + distance < len(work)]
            at = at[work[at] == work[at + distance]]
            x = at[(root[at] != root[at + distance]) & ((side[at] < 0) | (side[at] != side[at + distance]))]
            x = x[np.bitwise_count(sketch[x] ^ sketch[x + distance]).sum(axis=1) <= MOST_DIFFERENT]
            close[x] = close[x + distance] = True
        yield from rows.select(PIECE).filter(pa.array(close)).to_batches()


PIECE = ["work", "side", "doc_id", "root"]


def members_apart(meeting: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents that share a band with one that may be similar but is in a different component.

    A bucket of more than ``BLOCK_MEMBERS`` is cut into blocks. Each two blocks
    are one piece of ``work``, and ``side`` tells them apart; within a single block it is -1.
    """
    placed = meeting.join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    divided = stored(_band_members(placed, "root").groupBy("key").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("n > 2 AND low <> high").select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks")), "divided")
    block = F.pmod(F.xxhash64("doc_id", "key"), F.col("blocks"))
    members = (_band_members(placed, "root", "sketch").join(divided, "key").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("doc_id", "root", "sketch",
                       F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("work"),
                       F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side")))
    return members.repartition("work").sortWithinPartitions("work").mapInArrow(
        _with_close_partners, "work long, side long, doc_id long, root long")


def _joining_links(doc: np.ndarray, root: np.ndarray, side: np.ndarray, sets: np.ndarray,
                   size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between the documents of one piece of work that join their components.

    Each document is compared at once with all later ones that are not joined with it yet.
    """
    component = np.unique(root, return_inverse=True)[1]
    shingle = np.unique(sets, return_inverse=True)[1]
    start = np.cumsum(size) - size
    is_mine = np.zeros(len(sets), dtype=bool)
    for x in range(len(doc) - 1):
        later = slice(x + 1, None)
        open_ = (component[later] != component[x]) & ((side[later] < 0) | (side[later] != side[x]))
        open_ &= 100 * np.minimum(size[later], size[x]) >= MIN_PERCENT * np.maximum(size[later], size[x])
        if not open_.any():
            continue
        mine = shingle[start[x]:start[x + 1]]
        is_mine[mine] = True
        common = np.add.reduceat(is_mine[shingle[start[x + 1]:]], start[later] - start[x + 1], dtype=np.int64)
        is_mine[mine] = False
        for y in np.flatnonzero(open_ & (100 * common >= MIN_PERCENT * (size[later] + size[x] - common))) + x + 1:
            if component[y] != component[x]:
                yield doc[x], doc[y]
                component[component == component[y]] = component[x]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_pieces(batches):
        work, *columns = (rows[c].to_numpy() for c in ("work", "doc_id", "root", "side"))
        sets = rows["shingles"].combine_chunks()
        size = pc.binary_length(sets).to_numpy().astype(np.int64) // 8
        begin = int(np.frombuffer(sets.buffers()[1], dtype=np.int32)[sets.offset])
        values = np.frombuffer(sets.buffers()[2], dtype=np.uint64, count=size.sum(), offset=begin)
        ends = np.concatenate([[0], np.cumsum(size)])
        edges = np.flatnonzero(np.concatenate([[True], work[1:] != work[:-1], [True]]))
        links = [link for a, b in zip(edges, edges[1:])
                 for link in _joining_links(*(c[a:b] for c in columns), values[ends[a]:ends[b]], size[a:b])]
        if links:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])


def links_within(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the components of documents in one piece of ``work``. Those with the same
    ``side`` are not compared, unless it is -1. Every link is confirmed on full shingle sets.

    The number of partitions is given because sets are large: merged ones would take a task too much memory.
    """
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.join(sets, "doc_id").repartition(partitions, "work").sortWithinPartitions("work", "side")
            .mapInArrow(_confirm, "a long, b long"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the ``pairs`` of a document and a hub: ``doc_id``, ``root``, ``hub``, ``hub_root``."""
    crowds = stored(pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks")), "crowds")
    work = F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias("work")
    placed = pairs.join(crowds, "hub")
    side = lambda number: F.lit(number).cast("long").alias("side")
    hubs = placed.select(work, side(0), F.col("hub").alias("doc_id"), F.col("hub_root").alias("root")).distinct()
    return links_within(hubs.union(placed.select(work, side(1), "doc_id", "root")), sets)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and only
    that document is ``kept``. Documents without words stand alone. Rows with
    the same ``doc_id`` count as one document; a row without an id is kept.
    """
    signed = stored(signatures(docs), "signatures")
    with_words = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = stored(with_words.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first")), "copies")
    copy_links = with_words.join(copies, ["whole", "n_shingles"]).where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = with_words.join(copies.select(F.col("first").alias("doc_id"), "whole"), ["doc_id", "whole"], "left_semi")

    meeting = meeting_documents(single)
    pairs = stored(candidate_pairs(meeting), "candidates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)

    order = F.struct(F.xxhash64("b"), "b")
    likely = pairs.where(F.col("estimate") >= LIKELY_ESTIMATE)
    likely = likely.select("a", "b").union(likely.select("b", "a"))
    first_tries = (likely.where(F.xxhash64("b") < F.xxhash64("a")).groupBy("a").agg(F.min(order).alias("to"))
                   .select(F.col("a").alias("doc_id"), F.col("a").alias("root"), F.col("to.b").alias("hub"),
                           F.col("to.b").alias("hub_root")))
    links = stored(confirmed(stored(first_tries, "first-tries"), sets), "confirmed")

    roots = stored(connected_components(links), "roots")
    apart = (pairs.select(F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("doc_id"), "hub")
             .join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
             .join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
             .select("doc_id", F.coalesce("root", "doc_id").alias("root"), "hub", F.coalesce("hub_root", "hub").alias("hub_root"))
             .where("root <> hub_root"))
    links = links.union(confirmed(stored(apart, "apart"), sets))

    roots = stored(connected_components(links), "roots")
    members = stored(members_apart(meeting, roots), "members-apart")
    links = roots.toDF("a", "b").union(links_within(members, _sets_of(members, texts))).union(copy_links)

    roots = stored(connected_components(links), "roots").select(F.col("node").alias("doc_id"), "root")
    component = F.coalesce("root", "doc_id")
    return signed.select("doc_id", "n_shingles").join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a kept near-duplicate stands for, unchanged."""
    extra = near_duplicate_components(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document under five-word shingle similarity of 0.75 or more."""
    return near_duplicate_components(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
