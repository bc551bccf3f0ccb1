"""Complete jobs over the data folders: each takes ``(spark, tables_dir)`` and
returns its result DataFrame, writing tables where the job's purpose is to
write them."""
