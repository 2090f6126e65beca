"""End-to-end jobs over a folder of delivered tables.

Each public job takes ``(spark, tables_dir)`` and returns its result
DataFrame; jobs that write files or tables put them under the session's
shared work folder (see :mod:`tallyfold.plans.workspace`).
"""
