"""End-to-end jobs: each takes ``(spark, tables_dir)`` and returns the job's DataFrame.

``tables_dir`` holds one Parquet table per name (``purchase_lines.parquet`` ...). Jobs that
must also write files or tables put them under the session's shared folder
(``spark.checkpoint.dir``) or its database, as documented on each job.
"""
