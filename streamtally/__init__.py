"""Word counts and offset tracking for text and event streams, built on Spark DataFrames.

Subpackages:

* ``functions`` -- Column expressions (tokenisers, event parsing, UTF-8, intervals).
* ``sources``   -- typed readers for line feeds, landed files, topic archives and sharded sources.
* ``operators`` -- DataFrame-to-DataFrame building blocks (counts, windows, offsets, sketches).
* ``streaming`` -- Structured Streaming jobs, sinks and checkpoint handling.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
