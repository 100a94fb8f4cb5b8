"""Column expressions: text parsing, missing-value tests, recoding and rule lookups."""

from tabforge.functions.expressions import (DECIMAL_TEXT, as_col, decimal_from_text, flag,
                                            int_from_text, lookup_rules, missing, nan_to_null,
                                            present, recode, text_of, threshold)

__all__ = [
    "DECIMAL_TEXT", "as_col", "decimal_from_text", "flag", "int_from_text", "lookup_rules",
    "missing", "nan_to_null", "present", "recode", "text_of", "threshold",
]
