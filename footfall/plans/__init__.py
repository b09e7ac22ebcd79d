"""Ready-to-run jobs over a folder of landed topic tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``: it reads the
topics it needs from ``tables_dir`` (one ``<topic>.parquet`` file or folder
per topic) and returns its result without collecting it.
"""
