"""Entry points that run each job on a directory of input tables, all with the signature ``(spark, data_dir)``.

Jobs write any output to a new workspace under the shared checkpoint directory, and streaming jobs consume
the backlog and stop. Where a result can be expressed in SQL, a constant next to the function holds a simple
DuckDB reference query, and the tests compare the Spark output against it.
"""
