"""Column expressions used by the operators."""

from adplan.functions.split import bucket_of, is_test_column
from adplan.functions.text import (
    blank_non_ascii,
    blank_punctuation,
    blank_punctuation_keep_dots,
    clean_keyword,
    first_tab_field,
    lower_trim,
)

__all__ = [
    "blank_non_ascii",
    "blank_punctuation",
    "blank_punctuation_keep_dots",
    "bucket_of",
    "clean_keyword",
    "first_tab_field",
    "is_test_column",
    "lower_trim",
]
