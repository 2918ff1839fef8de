"""Column expressions: cell parsing, white-space handling, JSON payloads, slicers."""

from tessera.functions.cells import (
    blank_to_null,
    is_number,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    strip_text,
    trimmed,
    type_cell,
)
from tessera.functions.payload import canonical_payload, row_json
from tessera.functions.slicers import AGE_GROUPS, age_group, month_start

__all__ = [
    "AGE_GROUPS",
    "age_group",
    "blank_to_null",
    "canonical_payload",
    "is_number",
    "month_start",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_int",
    "row_json",
    "strip_text",
    "trimmed",
    "type_cell",
]
