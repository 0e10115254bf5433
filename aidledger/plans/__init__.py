"""Jobs over a folder of ledger tables: each takes ``(spark, root)``.

A job reads the tables it needs from ``root`` with their declared schemas,
runs one plan, and where its output is a table, writes it with Parquet to the
given ``output`` folder (by default a new folder under ``spark.checkpoint.dir``)
and returns the table read back.
"""
