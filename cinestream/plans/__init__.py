"""The named jobs.  Each public job is a function of ``(spark, data_dir)`` that reads the tables
it needs from ``data_dir`` and returns its result as a DataFrame.  Constants ending in ``_SQL``
state the same result in plain SQL over the same tables, for cross-checking with another engine.
"""
