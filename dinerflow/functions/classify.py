"""Rule-based classification of listings: cuisine class and rating colour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinerflow.functions.text import col_of, to_number_or_null
from dinerflow.schemas import INDIAN, INDIAN_KEYWORDS, RATING_BANDS, WORLD


def classify_keywords(c: str | Column, keywords: Sequence[str], hit: str, miss: str) -> Column:
    """`hit` when the text contains any keyword as a case-sensitive substring, else `miss`.

    `contains` compiles to a plain substring search: no regex and no UDF.
    """
    x = col_of(c)
    any_hit = reduce(lambda a, b: a | b, [x.contains(k) for k in keywords])
    return F.when(any_hit, F.lit(hit)).otherwise(F.lit(miss))


def cuisine_class(cuisines: str | Column = "cuisines") -> Column:
    return classify_keywords(cuisines, INDIAN_KEYWORDS, INDIAN, WORLD)


def classify_bands(
    value: Column, label: Column, bands: Sequence[tuple[float, float, str, str]]
) -> Column:
    """First band whose inclusive range holds `value` and whose label equals `label` exactly.

    There is no ELSE arm: a value outside every band, or a mismatched label, gives NULL.
    """
    out = None
    for lo, hi, text, result in bands:
        cond = value.between(F.lit(lo), F.lit(hi)) & (label == F.lit(text))
        out = F.when(cond, F.lit(result)) if out is None else out.when(cond, F.lit(result))
    return out


def rating_colour(rating: str | Column = "aggregate_rating", text: str | Column = "rating_text") -> Column:
    """Colour of a listing from its raw rating text and rating label."""
    return classify_bands(to_number_or_null(rating), col_of(text), RATING_BANDS)


def expected_rating_text(rating: str | Column = "aggregate_rating") -> Column:
    """The rating text that the numeric rating implies, NULL outside every band."""
    r = to_number_or_null(rating)
    out = None
    for lo, hi, text, _ in RATING_BANDS:
        cond = r.between(F.lit(lo), F.lit(hi))
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out
