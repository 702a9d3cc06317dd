"""End-to-end queries over the tables in a landing zone directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that need files or a warehouse create them in a new folder under ``spark.checkpoint.dir``.
"""
