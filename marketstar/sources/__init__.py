"""Readers for the six raw marketplace inputs, with their declared schemas."""

from marketstar.sources.raw import (
    RAW_TABLES,
    RawInputs,
    load_categories,
    load_customers,
    load_geolocation,
    load_order_items,
    load_orders,
    load_products,
    read_raw,
    read_raw_inputs,
)
from marketstar.sources.schemas import SCHEMAS
