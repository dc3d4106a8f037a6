"""Column expressions shared by the operators; all are built-in Spark expressions."""

from itemwise.functions.numbers import (NUMBER_PATTERN, is_missing_marker, nan_to_null,
                                        strip_space, to_finite, to_number)
from itemwise.functions.text import (drop_suffix, item_label, rekey_citation, split_list,
                                     split_tags, split_variables)

__all__ = [
    "NUMBER_PATTERN", "is_missing_marker", "nan_to_null", "strip_space", "to_finite", "to_number",
    "drop_suffix", "item_label", "rekey_citation", "split_list", "split_tags",
    "split_variables",
]
