"""Generic DataFrame operators the charging model is composed from."""

from chargeflow.operators.core import (
    add_null_columns,
    enrich,
    expand_by_quantity,
    explode_children,
    flatten_fields,
    latest_per_key,
    row_counts,
)

__all__ = [
    "add_null_columns", "enrich", "expand_by_quantity", "explode_children", "flatten_fields",
    "latest_per_key", "row_counts",
]
