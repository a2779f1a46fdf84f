"""Mix sources of documents to target weights by systematic sampling.

Each source gets a target, a share of the words of all documents, and with it
every document an expected number of copies. The expected copies of a source's
documents are summed up in order of size, starting at a random offset, and a
document is taken once for every whole number that its part of the sum
crosses. So each document is taken as often as expected, rounded down or up,
and the rounding of one document is made up for by the next.

Documents that hold a large part of their source are placed first. What they
take beyond or below their share is left out of, or added to, the expected
copies of the smaller ones, which brings the words taken close to the target.

Sums run over whole numbers, 2**32 for one copy, so they do not depend on the
order in which tasks finish. A source is cut into slices of about
``SLICE_DOCUMENTS``; only the sums of slices are put in a row for the whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
COPY_BITS = 32
SLICE_DOCUMENTS = 50_000
# Documents above a tenth of their source are placed first, then those above a hundredth, then the rest.
LARGE_SHARES = (10, 100)


def n_words(text: str = "text") -> Column:
    """Number of runs of characters other than the space and the controls tab to carriage return; 0 for NULL."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.octet_length(F.translate(marked, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, a number for it, its documents, its ``source_size`` and its ``target``.

    ``sizes`` has ``source`` and ``size`` of every document. The sources in code point order, NULL
    last, take the weights in turn. A target stops at ``most`` times the size of its source, and
    the others share the excess by weight: in order of the weight at which they stop, the words
    left for a source and those after it, over their weights, are greatest where stopping ends.
    """
    in_turn = F.array(*map(F.lit, weights))[F.pmod(F.col("source_no") - 1, F.lit(len(weights)))]
    sources = (sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
               .withColumn("weight", in_turn).withColumn("stop", most * F.col("source_size")))
    ahead = Window.orderBy(F.col("stop") / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("stop").over(everything) + F.sum("stop").over(ahead)
    return (sources.withColumn("level", left / F.sum("weight").over(ahead))
            .withColumn("target", F.least(F.col("stop").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "documents", "source_size", "target"))


def _systematic(docs: DataFrame, share: Column, seed: int) -> DataFrame:
    """Add ``copies`` to documents whose expected number of copies is ``share``."""
    place = ["source_no", "magnitude", "slice"]
    docs = (docs.withColumn("expected", F.floor(F.coalesce(share, F.lit(0.0)) * (1 << COPY_BITS)))
            .withColumn("magnitude", F.length(F.bin("size")))
            .withColumn("slice", F.pmod("key", F.ceil(F.col("documents") / SLICE_DOCUMENTS))))
    part = F.pmod(F.col("expected"), F.lit(1 << COPY_BITS))
    before = Window.partitionBy("source_no").orderBy("magnitude", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << COPY_BITS))
    starts = (docs.groupBy(*place).agg(F.pmod(F.sum(part), F.lit(1 << COPY_BITS)).alias("part"))
              .select(*place, F.pmod(offset + F.coalesce(F.sum("part").over(before), F.lit(0)),
                                     F.lit(1 << COPY_BITS)).alias("start")))
    upto = F.sum("expected").over(Window.partitionBy(*place).orderBy("size", "key").rowsBetween(Window.unboundedPreceding, 0))
    crossed = lambda end: F.shiftright(end, COPY_BITS)
    return (docs.join(stored(starts, "slice-starts"), place).withColumn("end", F.col("start") + upto)
            .withColumn("copies", crossed(F.col("end")) - crossed(F.col("end") - F.col("expected")))
            .select("row", "size", "source_no", "source_size", "target", "copies"))


def document_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0,
                    carry: Sequence[str] | None = None) -> DataFrame:
    """How often the mix takes each document: the document as struct ``row``, its ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``copies``, at most ``most``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; with ``carry`` the struct holds only those
    columns. The same documents give the same copies in any order and partitioning. Every row
    counts, repeated ones too. Documents without words have size 0 and are taken as often as
    others; a source without any word is not taken.
    """
    rows = stored(docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"), "source",
                              n_words().alias("size"), F.xxhash64("doc_id", "text").alias("key")), "document-sizes")
    sources = stored(source_targets(rows, weights, most), "source-targets").withColumnRenamed("source", "name")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    placed = None
    for stratum, bound in enumerate((*LARGE_SHARES, None)):
        larger = F.lit(False) if not stratum else F.col("size") * LARGE_SHARES[stratum - 1] > F.col("source_size")
        now = rows.where(~larger if bound is None else ~larger & (F.col("size") * bound > F.col("source_size")))
        if placed is None:
            share = F.col("target") / F.nullif("source_size", F.lit(0))
        else:
            done = placed.groupBy("source_no").agg(F.sum("size").alias("done"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
            now = now.join(stored(done, "taken"), "source_no", "left").na.fill(0, ["done", "taken"])
            share = (F.col("target") - F.col("taken")) / F.nullif(F.col("source_size") - F.col("done"), F.lit(0))
        copies = _systematic(now, F.least(F.greatest(share, F.lit(0.0)), F.lit(float(most))), seed + stratum)
        if bound is not None:
            copies = stored(copies, "large-documents")
        placed = copies if placed is None else placed.union(copies)
    return placed


def mixed(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The documents of the mix, unchanged, each as often as it is taken."""
    return (document_copies(docs, weights, most, seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with the target of its source."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return document_copies(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
