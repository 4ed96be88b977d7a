"""Column-level functions: parsing, cleaning and JSON helpers."""

from feedlens.functions.columns import (
    age_group,
    concat_names,
    decode_bytes,
    extract_year,
    null_if_in,
    pack_coordinates,
    parse_abbreviated_count,
    parse_timestamp,
    strip_marker,
)
from feedlens.functions.json import (
    base64_text,
    format_wall_clock,
    parse_json_records,
    row_struct,
    to_json_text,
)

__all__ = [
    "age_group",
    "base64_text",
    "concat_names",
    "decode_bytes",
    "extract_year",
    "format_wall_clock",
    "null_if_in",
    "pack_coordinates",
    "parse_abbreviated_count",
    "parse_json_records",
    "parse_timestamp",
    "row_struct",
    "strip_marker",
    "to_json_text",
]
