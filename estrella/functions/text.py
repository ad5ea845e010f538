"""Text helpers: placeholders for missing text, normalised descriptions, digit keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNSPECIFIED = "No especificado"


def fill_unspecified(text: Column, label: str = UNSPECIFIED) -> Column:
    """NULL or empty text becomes ``label``; any other text is kept as it is."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(label))


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark SQL has no built-in for it."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def normalize_description(text: Column) -> Column:
    """Canonical form of a free-text description.

    Unicode NFC (composed accents), lower case, no leading or trailing white
    space and inner runs of white space collapsed to one blank. Only the NFC
    step runs in Python (Arrow-batched); the rest is native.
    """
    composed = _nfc(text)
    return F.trim(F.regexp_replace(F.lower(composed), r"(?U)\s+", " "))


def digits_only(text: Column) -> Column:
    """Keep the digits 0-9 of a text; NULL when none remain."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))
