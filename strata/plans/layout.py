"""Where each layer's datasets live under a lake root."""

from __future__ import annotations

from dataclasses import dataclass


# Name under which a lake records the lineage of its datasets.
LAKE_NAME = "lake"


@dataclass(frozen=True)
class Layout:
    """Dataset paths of one lake: ``<root>/<layer>/<dataset>``.

    Golden rows record the silver dataset they came from as a path relative
    to the lake, ``<name>/silver/sales_dataset``, so the lineage stays the
    same wherever the lake is mounted and rows from earlier runs and new rows
    name the same dataset the same way.
    """

    root: str
    name: str = LAKE_NAME

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sales_dataset"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sales_dataset"

    @property
    def silver_lineage(self) -> str:
        """The silver dataset as golden rows record it."""
        return f"{self.name}/silver/sales_dataset"

    @property
    def sales(self) -> str:
        return f"{self.root}/golden/sales"

    @property
    def customer(self) -> str:
        return f"{self.root}/golden/customer"

    @property
    def erased_orders(self) -> str:
        """The list of orders that later loads leave out."""
        return f"{self.root}/erased/orders"

    def staging(self, name: str) -> str:
        """A folder for intermediate results of one step."""
        return f"{self.root}/_staging/{name}"
