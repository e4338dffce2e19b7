"""Runnable jobs: each takes a session and the folder of landed tables.

Every function here reads the landed Parquet tables it needs from
``tables_dir`` and returns a DataFrame; those that write (stages, reports,
streams) write under a fresh folder inside ``spark.checkpoint.dir``.
"""
