"""tidytables: dependable tables from untidy landed data, on Spark.

The library turns landed API responses into raw record tables, cleans them
(placeholders to null, numbers written as text to typed columns), enriches
people with their homeworld planet, keeps current versions of records that
arrive in batches or as a stream, and gates submitted film tables behind a
column contract before loading each accepted one as a named partition.

Everything is expressed with DataFrame operations so that Catalyst plans the
work and it scales out with the cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
