"""Runnable jobs: each reads its tables from a folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, pins the session to UTC, and builds one lazy
plan; nothing is collected to the driver.
"""
