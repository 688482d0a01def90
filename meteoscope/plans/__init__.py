"""End-to-end jobs and named queries over a folder of tables.

Every query function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.
"""
