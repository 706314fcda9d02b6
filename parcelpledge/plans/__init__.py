"""Predefined queries over a directory of tables.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``
files or directories, and returns a DataFrame. Queries that persist data use a new directory
under the session's checkpoint directory and never write to ``data_dir``.
"""
