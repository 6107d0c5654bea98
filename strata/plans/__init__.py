"""Layer loads: each stage is a ``DataFrame`` plan plus a function that writes it."""

from strata.plans.bronze import bronze_frame, load_bronze
from strata.plans.gold_customer import customer_summary, load_customer
from strata.plans.gold_sales import (
    load_gold_sales,
    sales_delta,
    shipment_candidates,
    shipment_tuples,
)
from strata.plans.layout import Layout
from strata.plans.silver import load_silver, silver_frame

__all__ = [
    "Layout",
    "bronze_frame",
    "customer_summary",
    "load_bronze",
    "load_customer",
    "load_gold_sales",
    "load_silver",
    "sales_delta",
    "shipment_candidates",
    "shipment_tuples",
    "silver_frame",
]
