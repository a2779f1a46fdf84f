"""Compaction of the raw table beside a running ingest.

Overlapping extracts and files that were loaded again leave records in the raw table more
than once. A compaction writes the table anew, each record once with the file and
time of its newest delivery, and lists the ingest batches that it holds. Readers take the newest
complete compaction and the batches that it does not list. The folders of the
ingest stay as they are: an ingest can go on meanwhile, knows every file it has loaded, and
steps that work batch by batch still find all of them. Folders listed by ``compacted_batches``
are not read any more and may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import players
from strata.sources.layers import list_versions, partition_values, publish_version, read_lines, write_lines
from strata.streaming.ingest import BATCH_COLUMN


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each delivered record once, with the load time and file name of its newest delivery. Records are
    the same when all landing columns are, NULLs included; older states of a player stay."""
    newest = F.max(F.struct("_loaded_at", "_file_name")).alias("newest")
    return raw.groupBy(*players.LANDING_COLUMNS).agg(newest).select(
        *players.LANDING_COLUMNS, "newest._file_name", "newest._loaded_at")


def _compactions(raw_table: str) -> str:
    return f"{raw_table.rstrip('/')}_compacted"


def compacted_batches(spark: SparkSession, raw_table: str) -> list[str]:
    """The ingest batches that the newest compaction holds."""
    versions = list_versions(spark, _compactions(raw_table))
    return read_lines(spark, f"{_compactions(raw_table)}/{versions[-1]}.batches") if versions else []


def read_deliveries(spark: SparkSession, raw_table: str, batches: list[str] | None = None) -> DataFrame:
    """The raw table: its newest compaction and all later batches, or those of ``batches``."""
    held = compacted_batches(spark, raw_table)
    later = sorted(set(partition_values(spark, raw_table, BATCH_COLUMN) if batches is None else batches) - set(held))
    rows = spark.read.parquet(raw_table).where(F.col(BATCH_COLUMN).isin(later)).select(*players.RAW_COLUMNS)
    if not held:
        return rows
    versions = list_versions(spark, _compactions(raw_table))
    return spark.read.parquet(f"{_compactions(raw_table)}/{versions[-1]}").unionByName(rows)


def compact(spark: SparkSession, raw_table: str) -> DataFrame:
    """Compact the batches that the raw table holds now; returns it as readers see it from then on."""
    table = _compactions(raw_table)
    batches = partition_values(spark, raw_table, BATCH_COLUMN)
    version = f"{len(list_versions(spark, table)) + 1:012d}"
    # The list is there before the version becomes current.
    write_lines(spark, f"{table}/v-{version}.batches", sorted({*batches, *compacted_batches(spark, raw_table)}))
    publish_version(distinct_records(read_deliveries(spark, raw_table, batches)), table, version)
    return read_deliveries(spark, raw_table)
