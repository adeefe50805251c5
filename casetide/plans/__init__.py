"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They only connect sources to operators and jobs. Queries that persist data write to a new directory
under ``spark.checkpoint.dir``; call the underlying job directly to choose the output path.
"""
