"""Scalar column expressions: text parsing, dates, null-aware arithmetic."""

from panelspark.functions.numeric import (
    allocate,
    deflate,
    effective_rw,
    finite,
    if_else,
    pct_to_fraction,
    ratio,
    risk_weight,
    round_even,
    safe_log,
)
from panelspark.functions.text import (
    composite_key,
    date_fiscal_parts,
    dayfirst_fiscal_parts,
    dayfirst_readable,
    fiscal_year,
    flag_since,
    method_family,
    name_key,
    normalize_country,
    parse_amount,
    parse_decimal,
    parse_share,
    remap_codes,
    strip_amount_text,
)

__all__ = [
    "allocate", "deflate", "effective_rw", "finite", "if_else", "pct_to_fraction", "ratio",
    "risk_weight", "round_even", "safe_log", "composite_key", "date_fiscal_parts",
    "dayfirst_fiscal_parts", "dayfirst_readable", "fiscal_year", "flag_since", "method_family",
    "name_key", "normalize_country", "parse_amount", "parse_decimal", "parse_share",
    "remap_codes", "strip_amount_text",
]
