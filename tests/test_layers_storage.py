"""Versioned tables: the newest committed version is current."""

import os

from pyspark.sql import functions as F

from strata.sources import layers


def test_newest_committed_version_is_current(spark, tmp_path):
    table = str(tmp_path / "t")
    first = layers.publish_version(spark.range(3), table, "000000000001")
    second = layers.publish_version(spark.range(5), table, "000000000002")
    assert layers.current_version(spark, table) == second
    assert layers.read_current(spark, table).count() == 5
    # a write that never committed (no _SUCCESS marker) is not a version
    os.makedirs(os.path.join(table, "v-000000000003"))
    assert layers.list_versions(spark, table) == ["v-000000000001", "v-000000000002"]
    # rewriting a version with the same name replaces its content
    layers.publish_version(spark.range(2), table, "000000000001")
    assert spark.read.parquet(first).count() == 2
    assert layers.current_version(spark, table) == second


def test_default_version_names_sort_in_write_order(spark, tmp_path):
    table = str(tmp_path / "t")
    paths = [layers.publish_version(spark.range(n), table) for n in (1, 2, 3)]
    assert layers.current_version(spark, table) == paths[-1]
    assert [f"{table}/{v}" for v in layers.list_versions(spark, table)] == paths


def test_partition_values_and_layer_paths(spark, tmp_path):
    table = str(tmp_path / "p")
    spark.range(4).withColumn("b", (F.col("id") % 2).cast("string")).write.partitionBy("b") \
        .parquet(table)
    assert layers.partition_values(spark, table, "b") == ["0", "1"]
    assert layers.layer_path("/x", "prod", "gold", "dim") == "/x/prod_gold/dim"
