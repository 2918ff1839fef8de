"""JSON payloads of audit rows.

A rejected row is stored as one JSON object with explicit nulls, dates as
yyyy-MM-dd and decimals as numbers. Payloads written by other runs may differ in
key order, spacing or number format, so comparisons go through a canonical form:
the payload parsed as a variant, which orders keys and normalizes numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from tessera import schemas as S

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}

# Parent date that a date rule adds to the payload of the rows it rejects.
PARENT_DATE = {"orders": "signup_date", "payments": "order_date", "delivery": "paymnt_date"}

#: A whole number written with a fraction of zeros, as the value of a field; inside a string the quote is escaped.
_WHOLE = r'(?<=[^\\]":)(-?[0-9]+)\.0+(?=[,}])'


def row_json(columns: list[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def canonical_payload(row_data: Column | str) -> Column:
    """One text per JSON value: keys sorted, numbers normalized, layout ignored.

    Text that is not JSON is kept as it is, so it still equals only itself.
    """
    rd = F.col(row_data) if isinstance(row_data, str) else row_data
    return F.coalesce(F.regexp_replace(F.to_json(F.try_parse_json(rd)), _WHOLE, "$1"), rd)


def payload_key(table_name: Column | str, row_data: Column | str) -> Column:
    """The value of the table's key field inside a payload."""
    tn = F.col(table_name) if isinstance(table_name, str) else table_name
    rd = F.col(row_data) if isinstance(row_data, str) else row_data
    out = None
    for table in S.ALL_TABLES:
        key = F.get_json_object(rd, f"$.{table.key}")
        out = F.when(tn == table.name, key) if out is None else out.when(tn == table.name, key)
    return out
