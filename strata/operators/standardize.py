"""Standard spelling of text columns, and values that fit no use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_AT_SIGN = "^[^@ ]+@[^@ ]+$"  # for standardized text, whose only white space is the plain space


def standard_text(value: Column, lower: bool = False) -> Column:
    """``value`` without outer white space and with one space for each inner run of it, in lower case on
    request; NULL if nothing is left. White space is what Unicode calls so."""
    text = F.trim(F.regexp_replace(value, r"(?U)\s+", " "))
    text = F.lower(text) if lower else text
    return F.when(text != "", text)


def empty_unusable(df: DataFrame, rules: Sequence[tuple[str, Column]], rejected: str = "rejected") -> DataFrame:
    """Empties columns whose rule, true for usable values, is not met, and names them in ``rejected``, parted by
    commas in the order of the rules; NULL if there are none. NULL values are not rejected."""
    bad = {name: F.col(name).isNotNull() & ~usable for name, usable in rules}
    names = F.concat_ws(",", *(F.when(is_bad, F.lit(name)) for name, is_bad in bad.items()))
    return df.withColumns({rejected: F.when(names != "", names), **{name: F.when(~is_bad, F.col(name)) for name, is_bad in bad.items()}})
