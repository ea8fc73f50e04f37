"""tallyho: survey cross-tabs, match upsets, user similarity and train/test splits on Spark.

Every operator takes and returns a DataFrame built from Spark's own column
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.

Layout:
  functions/  column expressions shared by the operators (parsing, rounding, text)
  sources/    readers for the stored tables and the raw text feeds, and writers
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      whole jobs: read a table folder, run operators, write results
  streaming/  Structured Streaming versions of the jobs that must stay current
"""

__version__ = "0.1.0"
