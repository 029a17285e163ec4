"""Job and report entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Functions that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the
function holds a simple DuckDB reference query that the tests compare the function against.
"""
