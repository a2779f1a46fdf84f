"""Strata: PySpark operators and jobs that turn repeated extracts of an
operational player database into typed, deduplicated, checked tables.

Subpackages:

* ``functions`` - Column expressions (lenient parsing, code mappings, flags, dates).
* ``operators`` - generic DataFrame operators (latest row per key, upsert,
  type-2 history, data checks, profiles).
* ``sources`` - extract, CSV landing format, layer storage.
* ``plans`` - the player model: bronze, staging, gold tables, rule checks, daily run.
* ``streaming`` - Structured Streaming ingest, upsert and mart maintenance.
* ``jobs`` - entry points taking ``(spark, tables_root)``.
"""

__version__ = "0.1.0"
