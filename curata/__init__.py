"""curata: curation of annotated media datasets on Spark.

The package works on a store of computer-vision datasets kept as Parquet tables
(datasets, licenses, sensors, assets, label classes, annotations, splits, user
and import logs) plus the object store that holds the media.  Every job is a
Spark DataFrame program: tables in, tables out, with only schema-sized values
brought to the driver.

Layout:

* ``curata.schemas``    declared schemas of the tables
* ``curata.sources``    typed table I/O, JSON Lines export, object-store listing,
                        media fetch and ZIP packaging
* ``curata.functions``  column expressions (leaf paths, URI parts, geometry)
* ``curata.operators``  reusable operators (subset extraction, null pruning,
                        dedup, gapless ids, merges, retention, lineage ...)
* ``curata.plans``      the named jobs, each ``job(spark, root)``
* ``curata.streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
