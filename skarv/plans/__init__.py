"""Jobs: each reads its tables from a folder and returns one result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``.  Jobs that deliver files as well (text exports, model
tables, quarantines) take an output folder too.
"""
