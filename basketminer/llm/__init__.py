"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on ``documents`` (doc_id, text, ...) or
``pages`` (page_id, url, html), with its own general interface, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
