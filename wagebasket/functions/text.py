"""String matching and normalisation for names."""

import operator
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_MARKS = r"[\u0300-\u036f]"
_WHITE_SPACE = r"[ \t\r\n\u00a0]+"


def contains_any(
    text: Column, terms: Iterable[str], case_sensitive: bool = False
) -> Column:
    """Check whether the text contains any of the terms. Matching is always accent-sensitive."""
    if not case_sensitive:
        text, terms = F.lower(text), [term.lower() for term in terms]
    return reduce(operator.or_, (text.contains(term) for term in terms), F.lit(False))


def is_empty_or_padded(text: Column) -> Column:
    """Check whether the text is empty or has a leading or trailing space."""
    return (text == "") | text.startswith(" ") | text.endswith(" ")


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace."""

    # Spark has no built-in Unicode normalisation.
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = F.regexp_replace(decompose(F.lower(text)), _COMBINING_MARKS, "")
    return F.trim(F.regexp_replace(unaccented, _WHITE_SPACE, " "))
