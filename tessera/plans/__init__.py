"""Jobs over the input tables. Each public job function takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that publish tables write them under :func:`tessera.session.output_root`.

Reference SQL constants (DuckDB dialect, over views named like the input tables) sit beside
the jobs they describe and state what those jobs return.
"""
