"""Streaming upsert of raw deliveries into the upserted player table.

Of each micro-batch, the stream types the deliveries loaded after the bookmark
(fixed when the stream starts) and reduces them to the newest per player.
``foreachBatch`` writes those rows to the micro-batch's own partition of a change
log (dynamic partition overwrite), so a micro-batch replayed after a restart
rewrites the same partition. A micro-batch costs work and memory in proportion to
its own rows: the log holds the players' changes, so no state store keeps them too.

The target is the starting table merged with the newest logged change per
player (merge on read), so an older late row never replaces a newer one in
whichever micro-batch it came; writing that merge out compacts the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedup import latest_per_key
from strata.operators.incremental import merge_upsert, rows_since
from strata.plans import players
from strata.sources.layers import exists, publish_version
from strata.streaming.ingest import stream_identity

KEY = "player_id"
# Partition column of the change log: one value per micro-batch.
LOG_BATCH = "_stream_batch"


def newest_changes(deliveries: DataFrame, mark) -> DataFrame:
    """Per player, the newest typed delivery loaded after ``mark``."""
    typed = players.to_state_rows(players.build_bronze(deliveries.select(*players.RAW_COLUMNS)))
    return latest_per_key(rows_since(typed, "_loaded_at", mark), [KEY], players.NEWEST_FIRST)


def change_log_writer(spark: SparkSession, log_table: str, checkpoint: str):
    """``foreachBatch``: append the players changed by a micro-batch to its own
    partition of the change log. Streams with different checkpoints can share a log."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_identity(spark, checkpoint)}-{batch_id:012d}"
        (batch.select(*players.STATE_COLUMNS).withColumn(LOG_BATCH, F.lit(tag))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOG_BATCH).parquet(log_table))

    return write_batch


def start_upsert_stream(spark: SparkSession, deliveries: DataFrame, log_table: str,
                        checkpoint: str, mark, batch_fn=None,
                        available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of raw deliveries; the bookmark is fixed at start."""
    fn = batch_fn or change_log_writer(spark, log_table, checkpoint)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        fn(newest_changes(batch, mark), batch_id)

    writer = deliveries.writeStream.foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def logged_changes(spark: SparkSession, log_table: str) -> DataFrame | None:
    """The newest logged change per player."""
    if not exists(spark, log_table):
        return None
    log = spark.read.parquet(log_table).select(*players.STATE_COLUMNS)
    return latest_per_key(log, [KEY], players.NEWEST_FIRST)


def compact(spark: SparkSession, base: DataFrame, log_table: str, target_table: str) -> str:
    """Write the merged target as a new version of ``target_table``; a stream
    restarted with that version as its starting table (and a new change log)
    no longer has to reduce the old log on every read."""
    return publish_version(current_target(spark, base, log_table), target_table)


def current_target(spark: SparkSession, base: DataFrame, log_table: str) -> DataFrame:
    """The upserted table now: the starting table with the logged changes merged in."""
    changes = logged_changes(spark, log_table)
    if changes is None:
        return base
    return merge_upsert(base, changes, [KEY]).select(*base.columns)
