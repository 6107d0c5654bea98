"""The layer loads as Structured Streaming queries over a landing folder.

Files are picked up as they land (oldest first), and each micro-batch is
written exactly once: bronze through Spark's file sink, whose commit log hides
partial batches, and silver, sales and the customer summary through
``foreachBatch`` writers that compare each batch with what the table already
holds, so a batch replayed after a restart adds nothing twice.
"""

from strata.streaming.landing import (
    bronze_stream,
    landing_stream,
    start_bronze_stream,
)
from strata.streaming.writers import (
    CustomerSummaryWriter,
    SalesAppendWriter,
    SilverDedupeWriter,
)

__all__ = [
    "CustomerSummaryWriter",
    "SalesAppendWriter",
    "SilverDedupeWriter",
    "bronze_stream",
    "landing_stream",
    "start_bronze_stream",
]
