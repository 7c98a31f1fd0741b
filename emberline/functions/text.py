"""Text normal forms that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python functions by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form(value: str | None) -> str | None:
    """NFC, white space trimmed and inner runs made one space, lower case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@F.pandas_udf(T.StringType())
def name_normal_form(values: pd.Series) -> pd.Series:
    """Vectorized :func:`normal_form` (Arrow batches, one call per batch)."""
    return values.map(normal_form, na_action="ignore")


def plain_form(value: str | None) -> str | None:
    """Lower case letters and digits without accents, in words with one space between; null when none is left."""
    if value is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFKD", value.casefold()) if not unicodedata.combining(c))
    return " ".join("".join(c if c.isalnum() else " " for c in bare).split()) or None


@F.pandas_udf(T.StringType())
def text_plain_form(values: pd.Series) -> pd.Series:
    """Vectorized :func:`plain_form`."""
    return values.map(plain_form, na_action="ignore")
