"""Spark jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write tables or files also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file next to a job defines its expected result for the tests.
"""
