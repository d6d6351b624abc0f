"""Data quality checks. Each takes a SparkSession and a folder, and returns a results DataFrame."""

from tallymart.quality.consistency import (
    check_order_timeline,
    check_postal_states,
    reconcile_payments,
)
from tallymart.quality.keys import (
    check_foreign_keys,
    check_source_references,
    check_unique_keys,
    unknown_key_counts,
)
from tallymart.quality.values import (
    check_code_domains,
    check_missing_values,
    check_value_bounds,
    check_value_formats,
)

__all__ = [
    "check_code_domains",
    "check_foreign_keys",
    "check_missing_values",
    "check_order_timeline",
    "check_postal_states",
    "check_source_references",
    "check_unique_keys",
    "check_value_bounds",
    "check_value_formats",
    "reconcile_payments",
    "unknown_key_counts",
]
