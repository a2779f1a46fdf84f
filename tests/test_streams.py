"""Streaming upsert and streaming mart against their batch results, with a
micro-batch that fails after writing and a restart from the checkpoint."""

import datetime as dt
from strata.plans import players
from strata.streaming import mart, upsert
from tests.compare import spark_rows

RAW_SCHEMA = (", ".join(f"{c} string" for c in players.LANDING_COLUMNS)
              + ", _file_name string, _loaded_at timestamp_ntz")


def delivery(pid, day, alias, city="Lima", verified="true", file="f",
             created="2026-01-01 00:00:00"):
    # made-up deliveries for the test
    values = {c: None for c in players.LANDING_COLUMNS}
    values.update(db="db1", id=pid, alias=alias, regulatory_status="ABIERTO", city=city,
                  birth_date="1990-01-01", created_date=created,
                  email=f"{alias}@x.com", national_id="1", currency="PEN", verified=verified)
    return tuple(values[c] for c in players.LANDING_COLUMNS) + (file, dt.datetime(2026, 1, day))


BATCHES = [
    [delivery("1", 2, "a"), delivery("2", 2, "b"), delivery(None, 2, "n1"),
     delivery("5", 2, "e", created="bad")],
    [delivery("1", 5, "a2", city="Cusco"), delivery("3", 3, "c"), delivery("0", 4, "s1"),
     delivery("0", 4, "s2", file="g")],
    [delivery("2", 1, "late"), delivery("1", 5, "a3", file="e"), delivery(None, 6, "n2"),
     delivery("4", 6, "d", verified="0"), delivery("5", 7, "e2", city="Cusco", created="bad")],
]


class FailAfter:
    def __init__(self, fn, n):
        self.fn, self.n = fn, n

    def __call__(self, batch, batch_id):
        self.fn(batch, batch_id)
        if batch_id == self.n:
            raise RuntimeError("made-up failure after writing a batch")


def land(spark, folder):
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def run_twice(start):
    first = start(True)
    try:
        first.awaitTermination()
    except Exception:
        pass
    start(False).awaitTermination()


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], RAW_SCHEMA)


def test_stream_mart_equals_batch_mart(spark, tmp_path):
    stream = land(spark, str(tmp_path / "in"))
    state, table, ckpt = (str(tmp_path / n) for n in ("latest", "mart", "ckpt"))
    as_of = "2027-01-01 00:00:00"

    def start(crash):
        fn = mart.mart_batch_writer(spark, state, table, ckpt, as_of)
        return mart.start_mart_stream(spark, stream, state, table, ckpt, as_of,
                                      batch_fn=FailAfter(fn, 1) if crash else fn)

    run_twice(start)
    staged = players.stage_players(players.build_bronze(all_rows(spark)), as_of)
    expected = players.city_mart(players.player_dimension(staged, as_of))
    got = mart.current_mart(spark, table)
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(expected), key=str)
    assert {(r.city, r.players) for r in got.collect()} == {("Lima", 5), ("Cusco", 2)}


def test_compacted_target_equals_merged_read(spark, tmp_path):
    base = players.to_state_rows(players.build_bronze(
        spark.createDataFrame([delivery("2", 1, "old")], RAW_SCHEMA)))
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    upsert.start_upsert_stream(spark, land(spark, str(tmp_path / "in")), log, ckpt,
                               "2026-01-01 00:00:00").awaitTermination()
    path = upsert.compact(spark, base, log, str(tmp_path / "target"))
    compacted = spark.read.parquet(path)
    assert sorted(spark_rows(compacted), key=str) == sorted(
        spark_rows(upsert.current_target(spark, base, log)), key=str)


def test_two_streams_keep_each_others_changes(spark, tmp_path):
    as_of, schema = "2027-01-01 00:00:00", RAW_SCHEMA
    log, state, table = (str(tmp_path / n) for n in ("log", "latest", "mart"))
    for k in range(2):
        folder = str(tmp_path / f"in{k}")
        spark.createDataFrame([delivery(f"{k}-{i}", 2, "a") for i in range(40)], schema).write.parquet(folder)
        rows = spark.readStream.schema(schema).parquet(folder)
        upsert.start_upsert_stream(spark, rows, log, f"{folder}-upsert", "2026-01-01 00:00:00").awaitTermination()
        mart.start_mart_stream(spark, rows, state, table, f"{folder}-mart", as_of).awaitTermination()
    assert upsert.logged_changes(spark, log).count() == 80
    assert [r.players for r in mart.current_mart(spark, table).collect()] == [80]


def test_upsert_stream_keeps_players_only_in_its_log(spark, tmp_path):
    log, ckpt = tmp_path / "log", tmp_path / "ckpt"
    upsert.start_upsert_stream(spark, land(spark, str(tmp_path / "in")), str(log), str(ckpt),
                               "2026-01-01 00:00:00").awaitTermination()
    assert (ckpt / "commits").exists() and not (ckpt / "state").exists()
    logged = spark.read.parquet(str(log)).groupBy(upsert.LOG_BATCH, upsert.KEY).count().collect()
    assert len(logged) == 11 and all(r["count"] == 1 for r in logged)
