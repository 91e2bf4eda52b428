"""Sales data marts on Spark.

The library loads denormalised product, order, staff and book-sales marts from
raw source tables, audits their keys, widths and references, applies keyed
partial updates, writes search-friendly Parquet layouts and answers
parameterised reports. Every job is a DataFrame plan of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans
and picks the join strategy from table sizes.

Layout:

* ``sources``    declared schemas of the raw tables and a reader for them
* ``functions``  column expressions with the text, money and date rules
* ``operators``  reusable table operators: latest row per key, dense keys,
                 audits, patches, connected components, snapshots
* ``plans``      the loads, reports, routines, audits and mart builds
* ``streaming``  the same jobs fed by Structured Streaming
* ``jobs``       one function per job taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
