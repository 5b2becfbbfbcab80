"""Warehouse jobs as functions of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
``download_log``, ``repo_event_log``, ``download_extract`` and
``repo_activity_extract``.  Each function returns a DataFrame; jobs that store
tables write them under a fresh folder of the shared work root.
"""
