"""Column-level building blocks: typed parsing, timestamp repair, rounding."""

from basketry.functions.parsing import (
    mean_half_up,
    parse_decimal,
    parse_id,
    round_half_up,
    select_json_fields,
)
from basketry.functions.timestamps import calendar_columns, repair_timestamp

__all__ = [
    "calendar_columns",
    "mean_half_up",
    "parse_decimal",
    "parse_id",
    "repair_timestamp",
    "round_half_up",
    "select_json_fields",
]
