"""Named jobs over a folder of landed topic tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame``, where
``data_dir`` holds the tables as ``<name>.parquet``.
"""
