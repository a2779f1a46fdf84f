"""Layer storage: tables per environment and layer, atomic replacement.

A layer table lives at ``<base>/<env>_<layer>/<name>``. Plain Parquet has no
transactions, so a table that must be replaced atomically is a folder of
immutable versions whose names sort in the order they were written; the
current version is the last one whose write committed (Spark writes the
``_SUCCESS`` marker last). A failed run leaves the previous version current,
a reader never sees a half-written table, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# The four layers of each environment.
LAYERS = ("raw", "bronze", "silver", "gold")


def layer_path(base: str, env: str, layer: str, name: str) -> str:
    """Every table resolves from the environment and layer, the raw source included."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{base.rstrip('/')}/{env}_{layer}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the current (newest committed) version, or None if there is none."""
    versions = list_versions(spark, table)
    return f"{table}/{versions[-1]}" if versions else None


def list_versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the committed version folders of a versioned table, sorted."""
    fs, hpath, _ = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("v-")
                  and fs.exists(_fs(spark, f"{table}/{n}/_SUCCESS")[1]))


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of a partition column present in a table, from its folder names
    (metadata only; one entry per partition, never per row)."""
    fs, hpath, _ = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    _write_text(spark, path, "\n".join(lines))


def publish_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a file of lines that appears under its name only when it is complete."""
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/_{name}-{uuid.uuid4().hex[:8]}"
    write_lines(spark, unfinished, lines)
    fs, target, jvm = _fs(spark, path)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(unfinished), target):
        raise OSError(f"could not write {path}")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, hpath, _ = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        out, line = [], reader.readLine()
        while line is not None:
            if str(line):
                out.append(str(line))
            line = reader.readLine()
        return out
    finally:
        stream.close()


def publish_version(df: DataFrame, table: str, version: str | None = None,
                    after_write=None) -> str:
    """Write ``df`` as a new version of ``table``; it becomes current once its
    write commits.

    ``version`` names the version (names must sort in write order within a
    table); by default the write time in nanoseconds is used. Passing the same
    name again (a replayed micro-batch or run) rewrites that version from the
    same inputs. ``after_write`` is called with the version's path once the
    data is written, for side files that describe the version."""
    name = f"v-{version or f'{time.time_ns():020d}-{uuid.uuid4().hex[:8]}'}"
    path = f"{table}/{name}"
    df.write.mode("overwrite").parquet(path)
    if after_write is not None:
        after_write(path)
    return path


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    path = current_version(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table in full and return it as stored. The table stays readable
    as it was until the new version is complete."""
    return df.sparkSession.read.parquet(publish_version(df, path))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a view that is evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_layer(spark: SparkSession, base: str, env: str, layer: str, name: str) -> DataFrame:
    """Scan a layer table; for a versioned table, its current version."""
    path = layer_path(base, env, layer, name)
    current = current_version(spark, path)
    return spark.read.parquet(current or path)
