"""Typing of raw rows: placeholders to null, strict casts, defaulted key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.cleaning import default_key, standardize_nulls, tokens_readable_as, typed_value
from emberline.spec import INCIDENTS, FeedSpec


def conformed_key(spec: FeedSpec = INCIDENTS) -> Column:
    """The typed key of a raw row."""
    return conformed_columns(replace(spec, raw_columns=(spec.key,)))[0]


def conformed_columns(spec: FeedSpec = INCIDENTS) -> list[Column]:
    """One expression per raw column, cleaned and typed, in raw order."""
    exprs = []
    for name in spec.raw_columns:
        type_name = spec.type_map.get(name, "string")
        # A placeholder can only survive a strict cast if it reads as the
        # type; when none does, the cast alone already gives null for it.
        if tokens_readable_as(type_name, spec.null_tokens, spec.date_format):
            cleaned = standardize_nulls(F.col(name), spec.null_tokens)
        else:
            cleaned = F.col(name)
        value = typed_value(cleaned, type_name, spec.date_format)
        if name == spec.key and spec.invalid_key is not None:
            value = default_key(value, spec.invalid_key)
        exprs.append(value.alias(name))
    return exprs


def conform_schema(raw: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Clean and type every raw row; one typed row per raw row.

    Placeholders become null, typed columns are read strictly, an unreadable
    or missing key becomes the shared invalid key, and ``file_name`` and
    ``line_no`` pass through.  A single projection keeps the whole step in one
    code-generated stage.
    """
    carried = [F.col(c) for c in (spec.file_column, spec.line_column) if c in raw.columns]
    return raw.select(*carried, *conformed_columns(spec))
