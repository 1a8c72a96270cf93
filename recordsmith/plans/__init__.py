"""Whole queries over a folder of landing tables.

Each query is a function (spark, tables) -> DataFrame, where `tables` is the
folder holding one Parquet table per landing file. Beside a query, a
`*_SQL` constant states the same result in plain SQL over the landing tables
(used to cross-check the Spark plan). Jobs in `recordsmith.plans.jobs` run
the queries and write their outputs.
"""
