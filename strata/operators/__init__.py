"""``DataFrame -> DataFrame`` transforms that chain with ``df.transform``."""

from strata.operators.conform import (
    coerce_types,
    pad_partition_keys,
    rename_columns,
    select_columns,
    snake_case_columns,
)
from strata.operators.dedupe import dedupe_rows, distinct_projection
from strata.operators.delta import except_all, missing_rows, new_rows
from strata.operators.lineage import with_dataset_root, with_run_timestamp, with_source_file
from strata.operators.metrics import group_count, layer_row_counts, trailing_counts

__all__ = [
    "coerce_types",
    "dedupe_rows",
    "distinct_projection",
    "except_all",
    "group_count",
    "missing_rows",
    "new_rows",
    "pad_partition_keys",
    "rename_columns",
    "select_columns",
    "snake_case_columns",
    "trailing_counts",
    "with_dataset_root",
    "with_run_timestamp",
    "with_source_file",
]
