"""Entry points of the form ``job(spark, tables_root)``.

``tables_root`` is a folder holding one ``<name>.parquet`` per table
(``player_data``, ``users``, ``landing_files``, ``player_state``,
``status_history``, ``check_rules``). Each job returns a DataFrame; jobs that
publish tables or land files also write them under the session's checkpoint
folder. Module-level ``*_SQL`` constants state, in DuckDB SQL over the same
tables, what a job returns; the test suite compares the two.
"""
