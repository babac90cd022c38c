"""Column expressions shared by the operators (all built-in Spark SQL, no UDFs)."""

from grovecart.functions.cells import (
    csv_fields,
    is_number,
    parse_number,
    six_places,
    strip_trailing_cr,
)
from grovecart.functions.split import hash_bucket, is_train_row

__all__ = [
    "csv_fields",
    "hash_bucket",
    "is_number",
    "is_train_row",
    "parse_number",
    "six_places",
    "strip_trailing_cr",
]
