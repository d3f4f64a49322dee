"""quarry: relational analytics on Spark DataFrames.

The package is split by role:

* ``quarry.sources``   - reading tables, declared schemas, file export and import.
* ``quarry.functions`` - column expressions (labels, money, time spans, JSON fields).
* ``quarry.operators`` - reusable DataFrame operators (joins, windows, quantiles,
  reshaping, hierarchies, bulk changes, constraint checks, nesting).
* ``quarry.plans``     - the order-management and star-schema jobs, each a function
  of ``(spark, base_dir)`` that binds operators to tables.
* ``quarry.streaming`` - incremental application of change batches.
"""

__version__ = "0.1.0"
