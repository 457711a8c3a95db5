"""Reading raw extracts and publishing stored tables."""

from paymart.sources.extracts import (
    ExtractSpec,
    read_extract,
    read_extracts,
    read_manifest,
    require_columns,
)
from paymart.sources.warehouse import Warehouse, warehouse_for

__all__ = [
    "ExtractSpec",
    "Warehouse",
    "read_extract",
    "read_extracts",
    "read_manifest",
    "require_columns",
    "warehouse_for",
]
