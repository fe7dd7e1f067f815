"""Jobs: read the tables of a landing folder, run operators, write results.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables
as ``<table>.parquet``; jobs that write also take an output folder, which
defaults to a folder under the shared ``spark.checkpoint.dir``.
"""
