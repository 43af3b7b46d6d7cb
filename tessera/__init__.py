"""tessera: DataFrame-first batch and streaming analytics jobs on Apache Spark.

The package is organised by layer:

* ``tessera.sources``   - declared schemas and readers for the input tables.
* ``tessera.functions`` - column expressions (tolerant parsing, signed amounts, seeded buckets).
* ``tessera.operators`` - reusable ``DataFrame -> DataFrame`` operators (aggregates, windows,
  joins, layout, data quality, sketches, machine learning).
* ``tessera.plans``     - the jobs themselves, one function per job taking ``(spark, data_dir)``.
* ``tessera.streaming`` - Structured Streaming versions of the event and log jobs.

Everything stays inside Spark's JVM engine; no job collects rows to the driver.
"""

__version__ = "0.1.0"
