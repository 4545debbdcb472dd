"""Cleaning rules for member records, as column expressions.

Values are never repaired: an out-of-range age or an unknown gender becomes
NULL, and the row stays.  No trimming, case folding or Unicode normalisation
is applied, so ``'Male'`` or ``'male '`` count as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cleaning rules of the feature job.
AGE_RANGE = (5, 100)  # stated ages kept, both bounds inclusive
GENDER_VALUES = ("male", "female")  # exact gender values kept


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_outside(col: str | Column, lo: int, hi: int) -> Column:
    """``col`` when ``lo <= col <= hi``, else NULL; values are not clamped."""
    c = _col(col)
    return F.when(c.between(lo, hi), c)


def null_unless_in(col: str | Column, values) -> Column:
    """``col`` when it equals one of ``values`` exactly, else NULL."""
    c = _col(col)
    return F.when(c.isin(*values), c)


def indicator(col: str | Column, value) -> Column:
    """1 when ``col`` equals ``value``, else 0; never NULL (a NULL input gives 0)."""
    return F.when(_col(col) == value, 1).otherwise(0)


def age_cleaned(bd: str | Column = "bd") -> Column:
    """The stated age when it lies in AGE_RANGE, else NULL."""
    return null_outside(bd, *AGE_RANGE)


def gender_cleaned(gender: str | Column = "gender") -> Column:
    """The gender when it is exactly one of GENDER_VALUES, else NULL."""
    return null_unless_in(gender, GENDER_VALUES)


def indicators(col: str | Column, values) -> dict[str, Column]:
    """One never-NULL ``is_<value>`` indicator per value of ``col``."""
    return {f"is_{v}": indicator(col, v) for v in values}


def with_indicators(df: DataFrame, col: str, values) -> DataFrame:
    """``df`` with an ``is_<value>`` indicator column for each of ``values``."""
    return df.withColumns(indicators(col, values))


def gender_indicators(gender_clean: str | Column = "gender_cleaned") -> dict[str, Column]:
    """``is_male`` and ``is_female`` from a cleaned gender column."""
    return indicators(gender_clean, GENDER_VALUES)
