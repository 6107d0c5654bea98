"""Ready-to-run jobs over a folder of landed tables.

Every job takes a ``SparkSession`` and the folder that holds the landed tables
as ``<name>.parquet`` (``order_lines_raw``, ``landing_archives``,
``golden_sales_prior``, ``load_runs``) and returns a ``DataFrame``. Jobs that
write layers write them to a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back from storage.
"""
