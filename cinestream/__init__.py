"""cinestream: batch and streaming jobs for a film-rating, member and post-feed platform.

The package is a library of plain functions over Spark DataFrames:

* ``sources``   readers and writers (parquet tables, text, CSV, JSON lines, delimited files).
* ``functions`` column expressions (tokenizers, strict integer parsing, keyword matching, cleaning).
* ``operators`` DataFrame-to-DataFrame building blocks (dedup, top-k, cubes, graphs).
* ``plans``     the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` Structured Streaming sources, sinks and jobs.
"""

__version__ = "0.1.0"
