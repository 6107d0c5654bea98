"""Layered batch analytics on Spark.

Landing exports (CSV files, zipped CSV archives or an already landed table) are
loaded into a bronze layer with lineage, cleaned into a typed and deduplicated
silver layer, and published as two golden tables: an insert-only sales table
that is safe to rerun and a customer summary of order counts over trailing
windows.

Sub-packages:

* ``functions``  column expressions (strict date parsing, amounts, name pieces)
* ``operators``  ``DataFrame -> DataFrame`` transforms (dedupe, deltas, counts)
* ``sources``    readers and writers (CSV, Parquet, zipped CSV, save modes)
* ``plans``      the layer loads and the whole layered run
* ``streaming``  the same loads as Structured Streaming queries
* ``jobs``       ready-to-run jobs over a folder of landed tables
"""

__version__ = "0.1.0"
