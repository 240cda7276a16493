"""Jobs and reports, one package per domain.

Jobs take `Sources` and return or write DataFrames. In each package, `queries` holds predefined
queries with the signature `(spark, data_dir)`, and `sql` holds the DuckDB equivalents for tests.
"""
