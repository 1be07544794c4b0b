"""velostream: bike-share feeds, message streams and job-postings analytics on Spark.

The package is organised by layer:

* ``functions`` - column expressions (JSON field extraction, strict integer casts, time keys).
* ``sources`` - readers for message logs (batch and streaming) and files.
* ``operators`` - DataFrame -> DataFrame building blocks (snapshot flows, running totals, ...).
* ``sinks`` - partitioned tables, catalog registration and message publishing.
* ``streaming`` - Structured Streaming jobs with durable state and checkpoints.
* ``plans`` - end-to-end jobs taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
