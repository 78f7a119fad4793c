"""Column-level functions: every one returns a Spark Column built from built-in expressions,
so it stays inside whole-stage code generation and never calls back into Python."""

from dinerflow.functions.classify import (
    classify_bands,
    classify_keywords,
    cuisine_class,
    expected_rating_text,
    rating_colour,
)
from dinerflow.functions.text import (
    default_nulls,
    nonneg_int_or_null,
    normalize_text,
    to_number_or_null,
)
from dinerflow.functions.time import filedate_int, utc_date, utc_timestamp

__all__ = [
    "classify_bands",
    "classify_keywords",
    "cuisine_class",
    "default_nulls",
    "expected_rating_text",
    "filedate_int",
    "nonneg_int_or_null",
    "normalize_text",
    "rating_colour",
    "to_number_or_null",
    "utc_date",
    "utc_timestamp",
]
