"""recordsmith: batch and streaming jobs over text lines, daily stock prices,
patent records, lookup files and sensor logs, written as Spark DataFrame plans.

Layout:
  sources/    reading landing tables and delimited files, writing text outputs
  functions/  column expressions (parsing, tokenizing) shared by the operators
  operators/  DataFrame -> DataFrame building blocks (validation, joins, aggregates)
  plans/      whole queries: (spark, tables_folder) -> DataFrame, plus the jobs that write
  streaming/  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
