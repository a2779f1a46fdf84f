"""The city mart kept current while raw deliveries stream in.

The stream folds each micro-batch into a keyed state holding every player's
newest delivery (so a later delivery moves a player between groups or out of
the dimension), then republishes the mart from that state. Mart, dimension
and staging are the batch plans applied to the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans import players
from strata.sources.layers import publish_version, read_current
from strata.streaming.ingest import stream_identity
from strata.streaming.state import LatestByKey, batch_number, version_name


def latest_state(spark: SparkSession, table: str) -> LatestByKey:
    return LatestByKey(spark, table, ["id"], players.NEWEST_FIRST)


def mart_from_latest(latest: DataFrame, as_of) -> DataFrame:
    staged = players.stage_latest(latest, as_of)
    return players.city_mart(players.player_dimension(staged, as_of))


def mart_batch_writer(spark: SparkSession, state_table: str, mart_table: str, checkpoint: str, as_of):
    state = latest_state(spark, state_table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = players.build_bronze(batch.select(*players.RAW_COLUMNS))
        number = batch_number(spark, state_table, stream_identity(spark, checkpoint), batch_id)
        latest = state.fold(typed, number)
        publish_version(mart_from_latest(latest, as_of), mart_table, version_name(number))

    return write_batch


def start_mart_stream(spark: SparkSession, deliveries: DataFrame, state_table: str,
                      mart_table: str, checkpoint: str, as_of, batch_fn=None,
                      available_now: bool = True) -> StreamingQuery:
    fn = batch_fn or mart_batch_writer(spark, state_table, mart_table, checkpoint, as_of)
    writer = deliveries.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_mart(spark: SparkSession, mart_table: str) -> DataFrame | None:
    return read_current(spark, mart_table)
