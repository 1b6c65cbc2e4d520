"""tidemark: warehouse loading and analytics jobs written on Spark DataFrames.

Subpackages:

* ``functions`` - Column expressions (lenient typing, localised numbers, exact rounding).
* ``operators`` - reusable DataFrame operators (joins, aggregates, data quality, layout).
* ``sources`` - readers and writers (Parquet tables, delimited files, catalog tables,
  workbooks, JDBC).
* ``plans`` - the jobs: type-2 history loads, the promotion mart, lab screening and the
  people analytics.
* ``streaming`` - decoding of broker messages and windowed aggregation.
"""

__version__ = "0.1.0"
