"""Readers and writers. Only this package touches storage."""

from strata.sources.readers import (
    TargetUnreadableError,
    read_by_format,
    read_csv,
    read_csv_raw,
    read_or_empty,
    read_partitioned,
    read_text_keys,
)
from strata.sources.writers import (
    SAVE_MODES,
    append_if_nonempty,
    write_table,
)

__all__ = [
    "SAVE_MODES",
    "TargetUnreadableError",
    "append_if_nonempty",
    "read_by_format",
    "read_csv",
    "read_csv_raw",
    "read_or_empty",
    "read_partitioned",
    "read_text_keys",
    "write_table",
]
