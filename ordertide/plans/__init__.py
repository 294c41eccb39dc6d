"""Named queries: each takes a SparkSession and a shop's data directory, and returns a DataFrame.

They connect the library's jobs and reports to the tables of `ordertide.sources.shop.Shop`. Queries that
stream or write use a new lake under `spark.checkpoint.dir`, block until completion and
return the stored result. The data directory is never modified.
"""
