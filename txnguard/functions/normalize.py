"""Cleaning of inbound text: identifiers, categories and amounts.

Each function maps a Column to a Column and uses only built-in expressions, so
the whole cleaning step stays inside one generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's `$` also matches before a final newline; `\z` is the true end of input.
DIGITS_ONLY = r"^[0-9]+\z"
ONE_DECIMAL = r"^[0-9]+\.[0-9]\z"


def as_text(c: Column) -> Column:
    return c.cast("string")


def trim_spaces(c: Column) -> Column:
    """Remove ASCII spaces (U+0020 only) from both ends; tabs and newlines stay."""
    return F.trim(as_text(c))


def fold_lower(c: Column) -> Column:
    """Trim spaces, then lower-case with full Unicode case mapping."""
    return F.lower(trim_spaces(c))


def fold_upper(c: Column) -> Column:
    """Trim spaces, then upper-case with full Unicode case mapping."""
    return F.upper(trim_spaces(c))


def strip_currency(c: Column) -> Column:
    """Trim spaces, remove every comma, then one leading dollar sign."""
    no_commas = F.replace(trim_spaces(c), F.lit(","), F.lit(""))
    return F.regexp_replace(no_commas, r"^\$", "")


def pad_amount(stripped: Column) -> Column:
    """Bring whole numbers and one-decimal numbers to two decimals, never rounding."""
    return (
        F.when(stripped.rlike(DIGITS_ONLY), F.concat(stripped, F.lit(".00")))
        .when(stripped.rlike(ONE_DECIMAL), F.concat(stripped, F.lit("0")))
        .otherwise(stripped)
    )


def clean_amount(c: Column) -> Column:
    return pad_amount(strip_currency(c))


# How each event field is cleaned; fields not listed pass through unchanged.
CLEANERS = {
    "event_id": trim_spaces,
    "event_type": fold_lower,
    "source": fold_lower,
    "status": fold_upper,
    "account_id": trim_spaces,
    "amount": clean_amount,
}


def cleaned_columns(columns=None) -> dict[str, Column]:
    """Mapping of field name to its cleaned expression, for ``withColumns``."""
    names = CLEANERS if columns is None else [c for c in columns if c in CLEANERS]
    return {name: CLEANERS[name](F.col(name)) for name in names}
